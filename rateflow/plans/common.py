"""Inputs shared by the jobs: listed rows, usable rows and cleaned rows.

Every job starts from a tables folder and resolves the raw rows through the
manifest, so rows of unlisted files never enter a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rateflow.operators.cleaning import clean_reviews, usable_rows
from rateflow.session import spread_narrow_input
from rateflow.sources.manifest import listed_rows
from rateflow.sources.tables import read_manifest, read_reviews


def listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of manifest-listed files, all 17 columns, repeats kept.

    The semi join is narrow (the manifest side is broadcast); an input with
    fewer splits than cores is then spread so cleaning runs on all of them.
    """
    reviews = read_reviews(spark, tables_dir)
    return spread_narrow_input(listed_rows(reviews, read_manifest(spark, tables_dir)), reviews)


def usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed rows with a readable rating, a body and a date (rating as double)."""
    return usable_rows(listed(spark, tables_dir))


def cleaned(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned table, computed from the listed rows, with the raw columns in ``keep``."""
    return clean_reviews(listed(spark, tables_dir), keep)
