"""Review exports: tab-separated files, named by a manifest, that land over time.

An export is a file in the landing folder, or a folder there that holds its parts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.schema import RAW_SCHEMA
from rateflow.sources.ingest import ingest_new_files
from rateflow.sources.manifest import manifest_names
from rateflow.sources.tables import read_review_files


def export_name(path: Column) -> Column:
    """The name of the export that a file belongs to."""
    return F.regexp_extract(path, r"([^/]+)(/part-[^/]*)?$", 1)


def landed_exports(spark: SparkSession, base_uri: str) -> DataFrame:
    """Names of the exports that have landed; lists the folder without opening a file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base_uri)
    return files.select(export_name(F.col("path")).alias("file_name")).distinct()


def missing_exports(spark: SparkSession, manifest: DataFrame, base_uri: str) -> DataFrame:
    """Listed names whose export hasn't landed."""
    return manifest_names(manifest).select("file_name").join(landed_exports(spark, base_uri), "file_name", "left_anti")


def exports_by_name(spark: SparkSession, base_uri: str, **options) -> Callable[[list[str]], DataFrame]:
    """Reads the exports with the given names: their rows, with file name and landing time."""

    def read(names: list[str]) -> DataFrame:
        if not names:
            return spark.createDataFrame([], RAW_SCHEMA)
        rows = read_review_files(spark, [f"{base_uri.rstrip('/')}/{name}" for name in names], **options)
        return rows.select(
            "*",
            export_name(F.col("_metadata.file_path")).alias("file_name"),
            F.col("_metadata.file_modification_time").alias("ingested_at"),
        )

    return read


def scan_manifest(spark: SparkSession, manifest: DataFrame, base_uri: str, **options) -> DataFrame:
    """Read every landed export that the manifest lists as one raw table.

    Names are trimmed and de-duplicated, so a file listed twice is read once.
    Listed files that haven't landed are left out; ``missing_exports`` names them.
    """
    names = manifest_names(manifest).select("file_name").join(landed_exports(spark, base_uri), "file_name", "left_semi")
    return exports_by_name(spark, base_uri, **options)([row.file_name for row in names.orderBy("file_name").collect()])


def load_new_exports(spark: SparkSession, manifest: DataFrame, base_uri: str, raw_root: str) -> list[str]:
    """Append the listed exports that have landed since the last run to a raw table; returns their names."""
    return ingest_new_files(spark, manifest, exports_by_name(spark, base_uri), raw_root, landed_exports(spark, base_uri))
