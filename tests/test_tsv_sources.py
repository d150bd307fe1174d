"""Reading exported tab-separated review files through a manifest."""

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from rateflow.operators.cleaning import clean_reviews
from rateflow.schema import MANIFEST_SCHEMA, RAW_COLUMNS
from rateflow.session import scratch_path
from rateflow.sources.exports import load_new_exports, missing_exports, scan_manifest
from rateflow.sources.ingest import loaded_table

HEADER = "\t".join(
    ["marketplace", "customer_id", "review_id", "product_id", "product_parent", "product_title",
     "product_category", "star_rating", "helpful_votes", "total_votes", "vine", "verified_purchase",
     "review_headline", "review_body", "review_date"]
)

# Made-up review lines for the test, with an empty field, a short row, a body
# opening with an unmatched quote and a non-numeric rating.
FILE_A = [
    "US\t1\tR1\tP1\t10\tTitle\tBooks\t5\t1\t2\tN\tY\tGreat\tLoved it!\t2015-01-02",
    "US\t2\tR2\tP2\t20\t\tBooks\tfive\t0\t0\tN\tY\tMeh\tNot sure\t2015-01-03",
    "US\t3\tR3\tP3\t30\tTitle\tBooks\t4",
    "US\t4\tR4\tP4\t40\tTitle\tBooks\t3\t0\t0\tN\tN\tHm\t\"open quote body\t2015-02-01",
]
FILE_B = [
    "US\t1\tR1\tP1\t10\tTitle\tBooks\t5\t1\t2\tN\tY\tGreat\tLoved it!\t2015-01-02",
    "UK\t5\tR5\tP5\t50\tTitle\tToys\t 2\t3\t4\tN\tY\tBad\tBroke fast.\t2015-03-04",
]
FILE_C = ["US\t9\tR9\tP9\t90\tTitle\tToys\t5\t0\t0\tN\tY\tx\tunlisted\t2015-05-05"]


def _write(folder: Path, name: str, lines):
    (folder / name).write_text("\n".join([HEADER, *lines]) + "\n", encoding="utf-8")


def test_manifest_scan_reads_listed_files_once(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    _write(folder, "a.tsv", FILE_A)
    _write(folder, "b.tsv", FILE_B)
    _write(folder, "c.tsv", FILE_C)
    manifest = spark.createDataFrame([("a.tsv",), ("b.tsv \r",), ("a.tsv",)], MANIFEST_SCHEMA)
    raw = scan_manifest(spark, manifest, f"file://{folder}")
    assert raw.columns == RAW_COLUMNS
    rows = raw.collect()
    assert sorted(r.file_name for r in rows) == ["a.tsv"] * 4 + ["b.tsv"] * 2
    short = [r for r in rows if r.review_id == "R3"][0]
    assert short.helpful_votes is None and short.review_date is None
    assert [r for r in rows if r.review_id == "R2"][0].product_title is None
    cleaned = {r.review_id: r.star_rating for r in clean_reviews(raw).collect()}
    assert cleaned["R1"] == 5.0 and cleaned["R5"] == 2.0 and "R2" not in cleaned
    assert raw.where(F.col("ingested_at").isNull()).count() == 0


def test_exports_are_loaded_as_they_land(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    base, raw = f"file://{folder}", scratch_path(spark, "raw")
    manifest = spark.createDataFrame([("a.tsv",), ("b.tsv",), ("a.tsv\r",), ("never.tsv",), ("no rows.tsv",)], MANIFEST_SCHEMA)
    _write(folder, "a.tsv", FILE_A)
    _write(folder, "c.tsv", FILE_C)
    assert load_new_exports(spark, manifest, base, raw) == ["a.tsv"]
    _write(folder, "b.tsv", FILE_B)
    _write(folder, "no rows.tsv", [])
    assert load_new_exports(spark, manifest, base, raw) == ["b.tsv", "no rows.tsv"]
    assert load_new_exports(spark, manifest, base, raw) == []
    assert sorted(r.file_name for r in loaded_table(spark, raw).collect()) == ["a.tsv"] * 4 + ["b.tsv"] * 2
    assert [r.file_name for r in missing_exports(spark, manifest, base).collect()] == ["never.tsv"]
