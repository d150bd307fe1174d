"""Jobs that resolve, load, validate and de-duplicate the raw review lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateflow.operators import profile, versions
from rateflow.operators.cleaning import (
    cleaned_condition,
    usable_condition,
    with_quarantine_reason,
)
from rateflow.plans.common import listed
from rateflow.session import scratch_path
from rateflow.sources.manifest import listed_names, manifest_names, reconcile
from rateflow.sources.sinks import write_parquet
from rateflow.sources.tables import read_manifest, read_reviews
from rateflow.streaming.current import CurrentReviews


def load_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trimmed file names of the manifest and how often each is listed."""
    return manifest_names(read_manifest(spark, tables_dir))


def reconcile_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed names against files present: loaded, listed_empty or unlisted."""
    return reconcile(read_manifest(spark, tables_dir), read_reviews(spark, tables_dir))


def store_listed_files(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Write the rows of every listed file, unchanged, as one Parquet table.

    Fails if ``target`` exists. Returns the stored table.
    """
    write_parquet(listed(spark, tables_dir), target)
    return spark.read.parquet(target)


def ingest_listed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every listed file into a fresh raw table under the checkpoint folder."""
    return store_listed_files(spark, tables_dir, scratch_path(spark, "raw_reviews"))


def dedupe_raw_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed rows without exact duplicate lines (15 review columns)."""
    return versions.dedupe_lines(listed(spark, tables_dir))


def conflicting_review_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review ids listed with two or more differing versions."""
    return versions.conflicting_versions(listed(spark, tables_dir))


def upsert_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every listed review id, merged into a fresh target table."""
    target = CurrentReviews(scratch_path(spark, "current_reviews"))
    target.merge(listed(spark, tables_dir), batch_id=0)
    return target.read(spark)


def split_valid_and_quarantined(listed_df: DataFrame, target: str) -> DataFrame:
    """Write all rows once, in one folder per outcome, and return them: ``reason`` is null for passing rows.

    Readers of one outcome open only its folder.
    """
    with_quarantine_reason(listed_df).write.partitionBy("reason").mode("errorifexists").parquet(target)
    return listed_df.sparkSession.read.schema(T.StructType([*listed_df.schema.fields, T.StructField("reason", T.StringType())])).parquet(target)


def quarantine_invalid_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed rows unusable for modelling, each with the first rule it fails; passing rows are stored beside them."""
    validated = split_valid_and_quarantined(listed(spark, tables_dir), scratch_path(spark, "validated_reviews"))
    return validated.where(F.col("reason").isNotNull()).select("review_id", "file_name", "reason")


def file_date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file present (listed or not): rows, date span, landing time, largest lag."""
    return profile.file_date_coverage(read_reviews(spark, tables_dir))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each stage, from raw lines to cleaned rows, in one pass.

    Raw rows are tagged as listed by a left join with the (size-checked,
    broadcast) manifest names, so a single aggregation counts every stage.
    """
    reviews = read_reviews(spark, tables_dir)
    names = listed_names(read_manifest(spark, tables_dir)).withColumn("is_listed", F.lit(True))
    tagged = reviews.join(names, on="file_name", how="left").withColumn(
        "is_listed", F.coalesce(F.col("is_listed"), F.lit(False))
    )
    is_listed = F.col("is_listed")
    return tagged.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(is_listed).alias("listed_rows"),
        F.count_if(is_listed & usable_condition()).alias("usable_rows"),
        F.count_if(is_listed & cleaned_condition()).alias("cleaned_rows"),
        F.countDistinct(F.when(is_listed, F.col("review_id"))).alias("listed_review_ids"),
    )
