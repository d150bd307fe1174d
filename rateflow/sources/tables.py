"""Scans of the review tables, always with declared schemas.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet``: ``reviews``, ``review_manifest``, ``stop_words`` and
``tuning_grid``. Raw exports can also be read straight from their
tab-separated files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.schema import (
    MANIFEST_SCHEMA,
    RAW_SCHEMA,
    REVIEW_LINE_SCHEMA,
    STOP_WORDS_SCHEMA,
    TUNING_GRID_SCHEMA,
)


# Quotes in a quoted value are doubled; the CSV reader would expect a backslash.
EXPORT_DIALECT = {"quote": '"', "escape": '"'}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw review lines, 17 columns, with lineage (file_name, ingested_at)."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(tables_dir, "reviews"))


def read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest lines, one ``file_name`` per line, untrimmed."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(table_path(tables_dir, "review_manifest"))


def read_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(STOP_WORDS_SCHEMA).parquet(table_path(tables_dir, "stop_words"))


def read_tuning_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(TUNING_GRID_SCHEMA).parquet(table_path(tables_dir, "tuning_grid"))


def read_manifest_csv(spark: SparkSession, path: str, sep: str = ",", column: str = "FileName") -> DataFrame:
    """A manifest exported as delimited text; its header tells which column holds the file names."""
    return spark.read.csv(path, sep=sep, header=True).select(F.col(column).alias("file_name"))


def read_review_files(
    spark: SparkSession, paths: Sequence[str], sep: str = "\t", schema=REVIEW_LINE_SCHEMA, **options
) -> DataFrame:
    """Read exported review files (tab-separated, with header) as one table.

    Uses the declared 15-column line schema; an empty field reads as null and
    a short line is padded with nulls. Quotes within a quoted value are doubled,
    so a backslash is a character like any other. ``schema=None`` infers types instead,
    at the cost of an extra pass over the files. Extra reader options
    (``quote``, ``mode``...) pass straight through.
    """
    reader = spark.read.options(**EXPORT_DIALECT).options(**options)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(list(paths), sep=sep, header=True)


def with_file_lineage(rows: DataFrame) -> DataFrame:
    """Add ``file_name`` (base name of the source file) and ``ingested_at``
    (the file's modification time) from the scan's file metadata."""
    return rows.select(
        "*",
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("ingested_at"),
    )
