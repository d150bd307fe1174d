"""What was known about a product or a reviewer up to a month or a day.

Running figures are taken over sums per key and period, never over the reviews
themselves, so a product with a tenth of all reviews is a few hundred rows to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateflow.functions.text import binary_label, parse_rating, year_month
from rateflow.operators.cleaning import cleaned_condition
from rateflow.operators.versions import latest_versions


def product_rating_history(reviews: DataFrame) -> DataFrame:
    """Per product and month with reviews: their number and mean rating, in the month and to date.

    ``reviews`` are listed rows; each review counts once, in its current
    version, if that has a date and a readable rating.
    """
    current = latest_versions(reviews, ["product_parent", "review_date", "star_rating"])
    rated = current.withColumn("rating", parse_rating("star_rating")).where("review_date IS NOT NULL AND rating IS NOT NULL")
    monthly = rated.groupBy("product_parent", year_month("review_date").alias("review_month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("total")
    )
    to_date = Window.partitionBy("product_parent").orderBy("review_month").rowsBetween(Window.unboundedPreceding, 0)
    reviews_to_date = F.sum("reviews").over(to_date)
    return monthly.select(
        "product_parent",
        "review_month",
        "reviews",
        (F.col("total") / F.col("reviews")).alias("mean_rating"),
        reviews_to_date.alias("reviews_to_date"),
        (F.sum("total").over(to_date) / reviews_to_date).alias("mean_rating_to_date"),
    )


def with_earlier_ratings(rated: DataFrame, key: str, prefix: str) -> DataFrame:
    """Add number and mean of the ratings with the same ``key`` and an earlier ``review_date``."""
    daily = rated.groupBy(key, "review_date").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    before = Window.partitionBy(key).orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    number = F.coalesce(F.sum("n").over(before), F.lit(0))
    earlier = daily.select(
        key, "review_date", number.alias(f"{prefix}_reviews"), (F.sum("total").over(before) / number).alias(f"{prefix}_mean_rating")
    )
    return rated.join(earlier, [key, "review_date"])


def review_history_features(reviews: DataFrame) -> DataFrame:
    """For each review, what its reviewer and its product had been rated before that day.

    ``reviews`` are listed rows; each review counts once, in its current
    version, if the cleaning rules keep that.
    """
    known = reviews.withColumn("kept", cleaned_condition()).withColumn("rating", parse_rating("star_rating"))
    columns = ["review_id", "customer_id", "product_parent", "review_date", "rating", "kept"]
    rated = latest_versions(known, columns).where("kept")
    with_both = with_earlier_ratings(with_earlier_ratings(rated, "customer_id", "reviewer"), "product_parent", "product")
    return with_both.select(
        "review_id",
        binary_label("rating").alias("label"),
        "reviewer_reviews",
        "reviewer_mean_rating",
        "product_reviews",
        "product_mean_rating",
    )
