"""The exploratory job: counts, summaries, missing values, distributions and
correlations over the listed review rows, then the cleaned table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.operators import history, profile
from rateflow.operators.cleaning import clean_reviews as clean
from rateflow.operators.cleaning import usable_condition
from rateflow.plans.common import cleaned, listed, usable
from rateflow.session import scratch_path, stored
from rateflow.sources.sinks import write_parquet

MIN_YEAR = 2005

CORRELATED_COLUMNS = ["star_rating", "helpful_votes", "wordCount"]


def store_cleaned(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Clean the listed rows and write the cleaned table (fails if it exists)."""
    write_parquet(cleaned(spark, tables_dir), target)
    return spark.read.parquet(target)


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned table written to a fresh folder under the checkpoint root."""
    return store_cleaned(spark, tables_dir, scratch_path(spark, "cleaned_reviews"))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, stddev, min, quartiles, max of rating and votes (listed rows)."""
    return profile.numeric_summary(listed(spark, tables_dir), profile.raw_numeric_columns())


def text_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline and body summaries, raw and ASCII-only (listed rows)."""
    return profile.text_summary(listed(spark, tables_dir), profile.raw_text_columns())


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column, before ('listed') and after ('usable') the drop."""
    return profile.missing_profile(
        listed(spark, tables_dir), {"listed": F.lit(True), "usable": usable_condition()}
    )


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest review date among usable rows."""
    return profile.date_range(usable(spark, tables_dir))


def monthly_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable reviews per month from 2005 on, ascending."""
    return profile.monthly_counts(usable(spark, tables_dir), MIN_YEAR)


def monthly_rating_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable reviews per month and rating from 2005 on."""
    return profile.monthly_rating_mix(usable(spark, tables_dir), MIN_YEAR)


def rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable reviews per rating value, ascending."""
    return profile.value_counts(usable(spark, tables_dir), "star_rating")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations of rating, helpful votes and word count (cleaned rows)."""
    return profile.correlation_matrix(cleaned(spark, tables_dir), CORRELATED_COLUMNS)


def rating_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rating: cleaned reviews and the words they hold."""
    return profile.rating_word_totals(cleaned(spark, tables_dir))


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class balance of the target (rating above 3) over cleaned rows."""
    return profile.label_balance(cleaned(spark, tables_dir))


def category_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: cleaned reviews, mean rating, share rated above 3."""
    return profile.category_rating_summary(cleaned(spark, tables_dir))


def reviewer_rating_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: mean rating and share rated above 3 against all others, to see whether a few skew the labels."""
    return profile.reviewer_rating_bias(clean(listed(spark, tables_dir), keep=("customer_id",)))


def helpfulness_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rating among usable rows: helpful-vote frequency and helpful share of votes."""
    return profile.helpfulness_by_rating(usable(spark, tables_dir))


def profile_reports(listed_df: DataFrame, cleaned_df: DataFrame) -> dict[str, DataFrame]:
    """Every exploratory report over listed rows and the table cleaned from them.

    Counts and dates come from one small table, stored first, and correlations from the
    cleaned table; only the three summaries read the listed rows again.
    """
    path = scratch_path(listed_df.sparkSession, "review_counts")
    counts = stored(profile.counts_by_date_and_rating(listed_df, usable_condition()), path)
    usable_counts = counts.where("usable")
    return {
        "row_count": counts.agg(F.coalesce(F.sum("reviews"), F.lit(0)).alias("rows")),
        "numeric_summary": profile.numeric_summary(listed_df, profile.raw_numeric_columns()),
        "text_summary": profile.text_summary(listed_df, profile.raw_text_columns()),
        "missing_profile": profile.missing_profile(
            listed_df, {"listed": F.lit(True), "usable": usable_condition()}
        ),
        "date_range": profile.date_range(usable_counts),
        "monthly_review_counts": profile.monthly_counts(usable_counts, MIN_YEAR, held="reviews"),
        "rating_counts": profile.value_counts(usable_counts, "star_rating", held="reviews"),
        "correlation_matrix": profile.correlation_matrix(cleaned_df, CORRELATED_COLUMNS),
    }


def run_profile_job(listed_df: DataFrame, cleaned_target: str) -> DataFrame:
    """Write the cleaned table to ``cleaned_target`` and return every report.

    The reports come back as one long table of (report, row) pairs, each
    report row rendered as JSON, for printing or storing; all are small
    aggregates, computed when the caller acts on the result.
    """
    write_parquet(clean(listed_df), cleaned_target)
    reports = profile_reports(listed_df, listed_df.sparkSession.read.parquet(cleaned_target))
    outputs = [
        report.select(F.lit(name).alias("report"), F.to_json(F.struct("*")).alias("row"))
        for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, outputs)


def profile_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole exploratory job; returns its reports as (report, row)."""
    return run_profile_job(listed(spark, tables_dir), scratch_path(spark, "cleaned_reviews"))


def product_rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and mean rating per product and month, in the month and to date."""
    return history.product_rating_history(listed(spark, tables_dir))


def review_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review, how its reviewer had rated and how its product had been rated before that day."""
    return history.review_history_features(listed(spark, tables_dir))
