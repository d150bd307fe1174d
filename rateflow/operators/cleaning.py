"""Validation and cleaning of listed raw review lines.

*Usable* rows have a readable rating, a body and a date. *Cleaned* rows are
usable rows whose body is not empty text; they carry the normalised body and
its word count. Both are a single filter plus projection over the scan: no
shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.functions.text import clean_body, is_blank, parse_rating, word_count
from rateflow.schema import CLEANED_COLUMNS

# Reasons a listed row is unusable for modelling, in the order they are
# checked; a row gets the first that applies.
QUARANTINE_REASONS = ["missing_rating", "bad_rating", "missing_body", "empty_body", "missing_date"]


def usable_condition() -> F.Column:
    return (
        parse_rating("star_rating").isNotNull()
        & F.col("review_body").isNotNull()
        & F.col("review_date").isNotNull()
    )


def with_rating(rows: DataFrame) -> DataFrame:
    """Replace the raw ``star_rating`` text by its parsed double value."""
    return rows.withColumn("star_rating", parse_rating("star_rating"))


def usable_rows(listed: DataFrame) -> DataFrame:
    """Listed rows with a readable rating, a body and a date; rating as double."""
    return with_rating(listed.where(usable_condition()))


def cleaned_condition() -> F.Column:
    return usable_condition() & (F.col("review_body") != F.lit(""))


def clean_reviews(listed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned table, one row per kept listed row (repeats kept).

    Columns: review_id, clean_review_body, star_rating (double),
    verified_purchase, product_category, helpful_votes, wordCount, then those
    in ``keep``, unchanged.
    """
    body = clean_body("review_body")
    return (
        listed.where(cleaned_condition())
        .select(
            "review_id",
            body.alias("clean_review_body"),
            parse_rating("star_rating").alias("star_rating"),
            "verified_purchase",
            "product_category",
            "helpful_votes",
            *keep,
        )
        .withColumn("wordCount", word_count("clean_review_body"))
        .select(*CLEANED_COLUMNS, *keep)
    )


def quarantine_reason() -> F.Column:
    """The first failed rule of a listed row, or null if it passes all."""
    return (
        F.when(is_blank("star_rating"), F.lit("missing_rating"))
        .when(parse_rating("star_rating").isNull(), F.lit("bad_rating"))
        .when(F.col("review_body").isNull(), F.lit("missing_body"))
        .when(F.col("review_body") == F.lit(""), F.lit("empty_body"))
        .when(F.col("review_date").isNull(), F.lit("missing_date"))
    )


def with_quarantine_reason(listed: DataFrame) -> DataFrame:
    return listed.withColumn("reason", quarantine_reason())


def quarantined_rows(listed: DataFrame) -> DataFrame:
    """Failing listed rows (repeats kept): review_id, file_name, reason."""
    return (
        with_quarantine_reason(listed)
        .where(F.col("reason").isNotNull())
        .select("review_id", "file_name", "reason")
    )
