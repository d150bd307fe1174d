"""Feature jobs: category indexes, one-hot encodings, assembled vectors, samples and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rateflow.operators import encoding
from rateflow.operators.sampling import sample_rows, split_by_key, split_label, with_uniform
from rateflow.plans.common import cleaned
from rateflow.plans.model import SPLIT_SEED, TRAIN_FRACTION, stored_features

SAMPLE_FRACTION = 0.25


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of each category and verified-flag value by descending frequency."""
    return encoding.category_index(cleaned(spark, tables_dir))


def one_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-last one-hot width and slot of each cleaned row's category and flag."""
    return encoding.one_hot_categories(cleaned(spark, tables_dir))


def one_hot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot width and slot of each cleaned row's helpful votes and word count."""
    return encoding.one_hot_counts(cleaned(spark, tables_dir))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero entries of each encodable row's assembled model features."""
    return encoding.assembled_entries(stored_features(spark, tables_dir).rows(spark))


def sample_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 25% Bernoulli sample of the cleaned rows."""
    return sample_rows(cleaned(spark, tables_dir), SAMPLE_FRACTION)


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned row assigned to train (70%) or test (30%) at random."""
    rows = with_uniform(cleaned(spark, tables_dir), SPLIT_SEED)
    return rows.select("review_id", "star_rating", split_label("u", TRAIN_FRACTION).alias("split"))


def split_by_review_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """70/30 split decided by an MD5 hash of the review id."""
    rows = split_by_key(cleaned(spark, tables_dir), "review_id", SPLIT_SEED, TRAIN_FRACTION)
    return rows.select("review_id", "star_rating", "u", "split")
