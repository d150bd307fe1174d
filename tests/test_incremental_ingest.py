"""Incremental ingest: reruns load only new files; a run stopped before its commit leaves nothing."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from rateflow.schema import MANIFEST_SCHEMA, RAW_SCHEMA
from rateflow.session import checkpoint_root
from rateflow.sources import ingest


def _rows(spark):
    at = dt.datetime(2015, 1, 1)
    data = []
    for f, n in [("a.tsv", 3), ("b.tsv", 2), ("c.tsv", 4)]:
        for i in range(n):
            data.append(("US", 1, f"R{f}{i}", "P", 1, "t", "Books", "5", 0, 0, "N", "Y", "h", "b",
                         dt.date(2014, 1, 1), f, at))
    data.append(data[0])  # a repeated line within a file stays
    return spark.createDataFrame(data, RAW_SCHEMA)


def test_reruns_and_interrupted_run(spark):
    rows = _rows(spark)
    rows_of = ingest.rows_from_table(rows)
    root = f"{checkpoint_root(spark)}/test-ingest-{uuid.uuid4().hex}"
    m1 = spark.createDataFrame([("a.tsv",), (" a.tsv\r",)], MANIFEST_SCHEMA)
    assert ingest.ingest_new_files(spark, m1, rows_of, root) == ["a.tsv"]
    assert ingest.ingest_new_files(spark, m1, rows_of, root) == []
    m2 = spark.createDataFrame([("a.tsv",), ("b.tsv",), ("c.tsv",), ("gone.tsv",)], MANIFEST_SCHEMA)
    # Stopped after writing rows, before committing them.
    ingest.write_run(rows_of(ingest.pending_files(spark, m2, root)), root)
    assert ingest.loaded_table(spark, root).count() == 4
    assert ingest.ingest_new_files(spark, m2, rows_of, root) == ["b.tsv", "c.tsv"]
    table = ingest.loaded_table(spark, root)
    assert sorted(r.file_name for r in table.collect()) == ["a.tsv"] * 4 + ["b.tsv"] * 2 + ["c.tsv"] * 4
    assert ingest.ingest_new_files(spark, m2, rows_of, root) == []
    # A file that was listed before it landed is loaded once it is there.
    late = rows.limit(1).withColumn("file_name", F.lit("gone.tsv"))
    assert ingest.ingest_new_files(spark, m2, ingest.rows_from_table(rows.union(late)), root) == ["gone.tsv"]
    assert ingest.loaded_table(spark, root).count() == 11
