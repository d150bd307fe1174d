"""Profiling reports over review rows.

Each report is one aggregate. Column-wise summaries are computed as a single
global aggregation (partial aggregates per task, one tiny final merge) and
then unpivoted with ``stack``, so there is one pass over the data per report
and no shuffle of rows. Grouped reports (per month, rating, category, file)
use hash aggregation with map-side combine, so a hot key (one product with a
third of all rows) only ever sends one partial row per task.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.functions.text import (
    DECIMAL_NUMBER_PATTERN,
    binary_label,
    is_nan_text,
    parse_rating,
    strip_non_ascii,
    trim_space,
    utc_date,
    year_month,
)

# Relative accuracy of approximate quartiles: 1/ACCURACY of the row count.
QUANTILE_ACCURACY = 10_000

QUARTILES = [0.25, 0.5, 0.75]


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _unpivot(wide: DataFrame, names: Sequence[str], fields: Sequence[str], key: str) -> DataFrame:
    """Turn a one-row frame with ``<name>__<field>`` columns into one row per name."""
    parts = []
    for n in names:
        parts.append(_sql_string(n))
        parts.extend(f"`{n}__{f}`" for f in fields)
    expr = f"stack({len(names)}, {', '.join(parts)}) as ({key}, {', '.join(fields)})"
    return wide.selectExpr(expr)


def numeric_summary(df: DataFrame, columns: dict) -> DataFrame:
    """Count, mean, sample stddev, min, quartiles and max of numeric columns.

    ``columns`` maps an output name to a numeric column expression. Nulls are
    ignored; every statistic is null for a column with no values, and the
    stddev is null with fewer than two values. Quartiles are approximate
    order statistics: a value present in the column, never interpolated.
    Each expression is evaluated once per row, in a projection below the
    aggregate.
    """
    df = df.select(*[expr.cast("double").alias(name) for name, expr in columns.items()])
    aggs = []
    for name in columns:
        v = F.col(name)
        q = F.percentile_approx(v, QUARTILES, QUANTILE_ACCURACY)
        aggs += [
            F.count(v).alias(f"{name}__count"),
            F.avg(v).alias(f"{name}__mean"),
            F.stddev_samp(v).alias(f"{name}__stddev"),
            F.min(v).alias(f"{name}__min"),
            q.alias(f"{name}__q"),
            F.max(v).alias(f"{name}__max"),
        ]
    wide = df.agg(*aggs)
    wide = wide.select(
        *[
            c
            for name in columns
            for c in (
                F.col(f"{name}__count"),
                F.col(f"{name}__mean"),
                F.col(f"{name}__stddev"),
                F.col(f"{name}__min"),
                F.col(f"{name}__q")[0].alias(f"{name}__q1"),
                F.col(f"{name}__q")[1].alias(f"{name}__median"),
                F.col(f"{name}__q")[2].alias(f"{name}__q3"),
                F.col(f"{name}__max"),
            )
        ]
    )
    fields = ["count", "mean", "stddev", "min", "q1", "median", "q3", "max"]
    return _unpivot(wide, list(columns), fields, "column_name")


def text_summary(df: DataFrame, columns: dict) -> DataFrame:
    """Count, byte-order min and max, and quartiles of numeric-looking texts.

    ``columns`` maps an output name to a string column expression. The
    quartiles cover only values that, trimmed, read as finite decimal numbers.
    """
    texts = df.select(*[expr.alias(name) for name, expr in columns.items()])
    number = lambda name: trim_space(name).try_cast("double")
    finite = lambda name: trim_space(name).rlike(DECIMAL_NUMBER_PATTERN) & (F.abs(number(name)) < float("inf"))
    numbers = texts.select("*", *[F.when(finite(name), number(name)).alias(f"{name}__number") for name in columns])
    aggs = []
    for name in columns:
        aggs += [
            F.count(name).alias(f"{name}__count"),
            F.min(name).alias(f"{name}__min"),
            F.max(name).alias(f"{name}__max"),
            F.percentile_approx(f"{name}__number", QUARTILES, QUANTILE_ACCURACY).alias(f"{name}__q"),
        ]
    wide = numbers.agg(*aggs).select(
        *[
            c
            for name in columns
            for c in (
                F.col(f"{name}__count"),
                F.col(f"{name}__min"),
                F.col(f"{name}__max"),
                F.col(f"{name}__q")[0].alias(f"{name}__q1"),
                F.col(f"{name}__q")[1].alias(f"{name}__median"),
                F.col(f"{name}__q")[2].alias(f"{name}__q3"),
            )
        ]
    )
    return _unpivot(wide, list(columns), ["count", "min", "max", "q1", "median", "q3"], "column_name")


def raw_text_columns() -> dict:
    """Headline and body, raw and with non-ASCII characters stripped."""
    return {
        "review_headline": F.col("review_headline"),
        "review_body": F.col("review_body"),
        "clean_review_headline": strip_non_ascii("review_headline"),
        "clean_review_body": strip_non_ascii("review_body"),
    }


def raw_numeric_columns() -> dict:
    """The parsed rating and both vote counts."""
    return {
        "star_rating": parse_rating("star_rating"),
        "helpful_votes": F.col("helpful_votes"),
        "total_votes": F.col("total_votes"),
    }


def missing_columns() -> dict:
    """Per profiled column, the test for a missing value.

    Text is missing when null or 'nan' in any case after trimming; numbers
    and dates only when null. The rating is missing when unreadable.
    """

    def text(c):
        return c.isNull() | is_nan_text(c)

    return {
        "product_title": text(F.col("product_title")),
        "product_category": text(F.col("product_category")),
        "star_rating": parse_rating("star_rating").isNull(),
        "helpful_votes": F.col("helpful_votes").isNull(),
        "total_votes": F.col("total_votes").isNull(),
        "vine": text(F.col("vine")),
        "verified_purchase": text(F.col("verified_purchase")),
        "clean_review_body": text(strip_non_ascii("review_body")),
        "clean_review_headline": text(strip_non_ascii("review_headline")),
        "review_date": F.col("review_date").isNull(),
    }


def missing_profile(df: DataFrame, stages: dict, columns: dict | None = None) -> DataFrame:
    """Missing values per column for several row subsets in one pass.

    ``stages`` maps a stage name to a boolean row filter (``F.lit(True)`` for
    all rows). Output: stage, column_name, missing.
    """
    columns = columns or missing_columns()
    flags = df.select(
        *[keep.alias(f"stage__{i}") for i, keep in enumerate(stages.values())],
        *[missing.alias(f"missing__{j}") for j, missing in enumerate(columns.values())],
    )
    aggs = []
    names = []
    for i, stage in enumerate(stages):
        for j, col_name in enumerate(columns):
            key = f"{stage}.{col_name}"
            names.append((stage, col_name, key))
            aggs.append(F.count_if(F.col(f"stage__{i}") & F.col(f"missing__{j}")).alias(key))
    wide = flags.agg(*aggs)
    parts = ", ".join(
        f"{_sql_string(stage)}, {_sql_string(col_name)}, `{key}`" for stage, col_name, key in names
    )
    return wide.selectExpr(f"stack({len(names)}, {parts}) as (stage, column_name, missing)")


def date_range(df: DataFrame, col: str = "review_date") -> DataFrame:
    """One row: earliest and latest date."""
    return df.agg(F.min(col).alias("earliest"), F.max(col).alias("latest"))


def from_year(df: DataFrame, min_year: int, col: str = "review_date") -> DataFrame:
    """Rows dated on or after 1 January of ``min_year``.

    Compares the date itself rather than its year, so the predicate reaches
    the Parquet scan as a pushed filter.
    """
    return df.where(F.col(col) >= F.lit(datetime.date(min_year, 1, 1)))


def rows_in_group(held: str | None) -> F.Column:
    """Rows of a group, or the sum of ``held`` where each row stands for that many."""
    return F.sum(held) if held else F.count(F.lit(1))


def counts_by_date_and_rating(listed: DataFrame, usable: F.Column) -> DataFrame:
    """Rows (reviews) per review_date, parsed star_rating and whether they are ``usable``.

    Small however many rows there are, so several reports can share one pass.
    """
    return listed.groupBy(
        "review_date", parse_rating("star_rating").alias("star_rating"), usable.alias("usable")
    ).agg(F.count(F.lit(1)).alias("reviews"))


def monthly_counts(
    df: DataFrame, min_year: int = 2005, col: str = "review_date", held: str | None = None
) -> DataFrame:
    """Rows per 'yyyy-MM' month from ``min_year`` on, ascending; empty months absent."""
    return (
        from_year(df, min_year, col)
        .groupBy(year_month(col).alias("review_month"))
        .agg(rows_in_group(held).alias("reviews"))
        .orderBy("review_month")
    )


def monthly_rating_mix(df: DataFrame, min_year: int = 2005, col: str = "review_date") -> DataFrame:
    """Rows per (month, rating) from ``min_year`` on."""
    return (
        from_year(df, min_year, col)
        .groupBy(year_month(col).alias("review_month"), F.col("star_rating"))
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def value_counts(df: DataFrame, col: str, count_name: str = "reviews", held: str | None = None) -> DataFrame:
    """Rows per distinct value of ``col``, ascending by value."""
    return df.groupBy(col).agg(rows_in_group(held).alias(count_name)).orderBy(col)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``.

    Uses rows where all columns are non-null. A cell is null when a column
    involved has zero variance or fewer than two rows remain; the diagonal is
    exactly 1.0 otherwise. One global aggregate of covariances and standard
    deviations, then a tiny unpivot. Incomplete rows are masked inside the
    aggregate rather than filtered out first: a filter on a derived column
    (word count) would be pushed below the projection that derives it and
    repeat the text cleaning.
    """
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    vals = {c: F.when(complete, F.col(c).cast("double")) for c in columns}
    aggs = [F.count_if(complete).alias("n")]
    for c in columns:
        aggs.append(F.stddev_samp(vals[c]).alias(f"sd__{c}"))
    for i, a in enumerate(columns):
        for b in columns[i + 1 :]:
            aggs.append(F.covar_samp(vals[a], vals[b]).alias(f"cov__{a}__{b}"))
    wide = df.agg(*aggs)

    def defined(c):
        return (F.col("n") >= F.lit(2)) & (F.col(f"sd__{c}") > F.lit(0.0))

    cells = []
    for a in columns:
        for b in columns:
            if a == b:
                value = F.when(defined(a), F.lit(1.0))
            else:
                x, y = (a, b) if columns.index(a) < columns.index(b) else (b, a)
                value = F.when(
                    defined(a) & defined(b),
                    F.try_divide(F.col(f"cov__{x}__{y}"), F.col(f"sd__{a}") * F.col(f"sd__{b}")),
                )
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), value.alias("corr")))
    return wide.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")


def rating_word_totals(cleaned: DataFrame) -> DataFrame:
    """Per rating: cleaned reviews and the sum of their word counts."""
    return cleaned.groupBy("star_rating").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("wordCount").cast("bigint").alias("words")
    )


def label_balance(cleaned: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Per label value present: reviews and their share of all cleaned rows."""
    label = binary_label("star_rating", threshold)
    wide = cleaned.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(label == F.lit(1.0)).alias("n1"),
    )
    rows = wide.select(
        F.explode(
            F.array(
                F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("n1")).alias("reviews"), F.col("n").alias("n")),
                F.struct(F.lit(1.0).alias("label"), F.col("n1").alias("reviews"), F.col("n").alias("n")),
            )
        ).alias("r")
    ).select("r.*")
    return rows.where(F.col("reviews") > 0).select(
        "label", "reviews", (F.col("reviews") / F.col("n")).alias("share")
    )


def category_rating_summary(cleaned: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Per product category: reviews, mean rating and share rated above the threshold."""
    return cleaned.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("star_rating").alias("mean_rating"),
        F.avg(binary_label("star_rating", threshold)).alias("positive_share"),
    )


def reviewer_rating_bias(cleaned: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Per reviewer: reviews, mean rating and share rated above the threshold, beside the overall figures.

    ``positive_share_without`` is the share among all other reviewers' rows, null if
    there are none. ``cleaned`` needs customer_id and star_rating. The overall figures
    are one row, summed from the reviewers' own sums.
    """
    reviewers = cleaned.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("star_rating").alias("ratings"),
        F.sum(binary_label("star_rating", threshold)).alias("positive"),
    )
    overall = reviewers.agg(*[F.sum(c).alias(f"all_{c}") for c in ("reviews", "ratings", "positive")])
    others = F.col("all_reviews") - F.col("reviews")
    return reviewers.crossJoin(F.broadcast(overall)).select(
        "customer_id",
        "reviews",
        (F.col("ratings") / F.col("reviews")).alias("mean_rating"),
        (F.col("positive") / F.col("reviews")).alias("positive_share"),
        (F.col("all_ratings") / F.col("all_reviews")).alias("overall_mean_rating"),
        (F.col("all_positive") / F.col("all_reviews")).alias("overall_positive_share"),
        F.when(others > 0, (F.col("all_positive") - F.col("positive")) / others).alias("positive_share_without"),
    )


def file_date_coverage(reviews: DataFrame) -> DataFrame:
    """Per file: rows, review-date span, landing time and the largest lag in days."""
    return (
        reviews.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("review_date").alias("earliest_review_date"),
            F.max("review_date").alias("latest_review_date"),
            F.min("ingested_at").alias("landed_at"),
        )
        .withColumn(
            "max_lag_days",
            F.datediff(utc_date("landed_at"), F.col("earliest_review_date")).cast("int"),
        )
    )


def helpfulness_by_rating(usable: DataFrame) -> DataFrame:
    """Per rating: how often reviews get helpful votes and what share of votes are helpful.

    reviews: rows with the rating; with_helpful_votes: rows with at least one
    helpful vote; helpful_share: that count over rows whose helpful_votes is
    known; mean_helpful_ratio: mean helpful_votes / total_votes over rows
    with 0 <= helpful_votes <= total_votes and total_votes > 0;
    inconsistent_votes: rows with more helpful than total votes, left out of
    the ratio.
    """
    helpful, total = F.col("helpful_votes"), F.col("total_votes")
    consistent = (total > 0) & (helpful >= 0) & (helpful <= total)
    return usable.groupBy("star_rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(helpful >= 1).alias("with_helpful_votes"),
        F.try_divide(F.count_if(helpful >= 1).cast("double"), F.count(helpful).cast("double")).alias("helpful_share"),
        F.avg(F.when(consistent, helpful / total)).alias("mean_helpful_ratio"),
        F.count_if(helpful > total).alias("inconsistent_votes"),
    )
