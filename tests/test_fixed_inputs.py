"""Manifests found by header, quartiles of odd numbers, half-written markers, and stores that follow their tables."""

import shutil

from pyspark.sql import functions as F

from rateflow.operators.profile import text_summary
from rateflow.plans import model
from rateflow.session import scratch_path
from rateflow.sources.tables import read_manifest_csv


def local(path: str) -> str:
    return path.removeprefix("file:")


def test_manifest_column_is_found_by_its_header(spark):
    path = scratch_path(spark, "manifest")
    spark.createDataFrame([(7, "a.tsv"), (8, "b.tsv")], "Size int, FileName string").write.csv(path, header=True)
    assert {r.file_name for r in read_manifest_csv(spark, path).collect()} == {"a.tsv", "b.tsv"}


def test_quartiles_leave_out_numbers_too_large_to_hold(spark):
    texts = spark.createDataFrame([("1",), ("2",), ("9" * 400,)], "t string")
    row = text_summary(texts, {"t": F.col("t")}).collect()
    assert "inf" not in str(row).lower()


def test_store_key_follows_the_tables(spark, data_root, tmp_path):
    for name in ("reviews", "review_manifest", "stop_words", "tuning_grid"):
        shutil.copyfile(data_root / "sf0.001" / f"{name}.parquet", tmp_path / f"{name}.parquet")
    before = model._model_key(spark, str(tmp_path))
    assert before == model._model_key(spark, str(tmp_path))
    shutil.copyfile(data_root / "sf0.01" / "reviews.parquet", tmp_path / "reviews.parquet")
    assert before != model._model_key(spark, str(tmp_path))
