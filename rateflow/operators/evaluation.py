"""Evaluation of binary predictions: confusion matrix, classification metrics,
ROC curve and area under it.

Counting metrics are one global aggregate. ROC and AUC need running sums in
descending score order; an unpartitioned window would put every distinct
score in one task, so the running sums are taken in two levels instead:
distinct scores are cut into score ranges at approximate quantiles, each
range gets its offset from a tiny table of range totals, and running sums
run within each range in parallel.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateflow.functions.text import binary_label
from rateflow.operators.cleaning import cleaned_condition, with_rating
from rateflow.session import reliable_checkpoint

# Score ranges for the two-level running sums; each range is one window task.
# By default a range holds about SCORES_PER_RANGE distinct scores.
MIN_SCORE_RANGES = 64
MAX_SCORE_RANGES = 20_000
SCORES_PER_RANGE = 500_000


def score_ranges(distinct_scores: int) -> int:
    """How many score ranges to use for ``distinct_scores`` distinct scores."""
    wanted = math.ceil(distinct_scores / SCORES_PER_RANGE)
    return max(MIN_SCORE_RANGES, min(MAX_SCORE_RANGES, wanted))


def stand_in_predictions(listed: DataFrame) -> DataFrame:
    """Vote-based scores to exercise the evaluators without a model.

    Over the rows the cleaned table keeps, those with non-null, non-negative
    vote counts; label 1 if the rating is above 3; score = (helpful + 1) /
    (total + 2); prediction 1 if score > 0.5.
    """
    score = (F.col("helpful_votes") + F.lit(1)) / (F.col("total_votes") + F.lit(2))
    return with_rating(listed.where(cleaned_condition())).where(
        F.col("helpful_votes").isNotNull()
        & F.col("total_votes").isNotNull()
        & (F.col("helpful_votes") >= 0)
        & (F.col("total_votes") >= 0)
    ).select(
        "review_id",
        binary_label("star_rating").cast("int").alias("label"),
        score.cast("double").alias("score"),
        F.when(score > F.lit(0.5), F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
    )


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tp, fp, fn, tn, counted by value so row order never matters."""
    lab = F.col(label).cast("double")
    pred = F.col(prediction).cast("double")
    return df.agg(
        F.count_if((lab == 1.0) & (pred == 1.0)).alias("tp"),
        F.count_if((lab == 0.0) & (pred == 1.0)).alias("fp"),
        F.count_if((lab == 1.0) & (pred == 0.0)).alias("fn"),
        F.count_if((lab == 0.0) & (pred == 0.0)).alias("tn"),
    )


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Always four rows (label, prediction, count), empty cells counting 0."""
    return confusion_counts(df, label, prediction).selectExpr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (label, prediction, count)"
    )


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 (positive class 1); null on a zero denominator."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    return counts.select(
        "tp",
        "fp",
        "fn",
        "tn",
        F.try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
    )


def classification_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return with_metrics(confusion_counts(df, label, prediction))


def score_groups(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Per distinct score: positives and negatives. Tied scores form one group."""
    lab = F.col(label).cast("double")
    return (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(score).cast("double").alias("score"))
        .agg(F.count_if(lab == 1.0).alias("pos"), F.count_if(lab == 0.0).alias("neg"))
    )


def cumulative_by_score(groups: DataFrame, ranges: int = MIN_SCORE_RANGES) -> DataFrame:
    """Add to each distinct score the totals of all higher scores.

    Output columns: score, pos, neg, pos_above, neg_above and rank (how many
    distinct scores are higher). Range cut points come from approximate
    quantiles of the distinct scores, so ranges hold similar numbers of
    distinct scores; only the table of range totals (``ranges`` rows) is
    ever handled by a single task.
    """
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(groups.approxQuantile("score", probs, 1.0 / (4 * ranges)))) if ranges > 1 else []
    finite = [c for c in cuts if math.isfinite(c)]
    if finite:
        splits = [-math.inf] + finite + [math.inf]
        ranged = Bucketizer(splits=splits, inputCol="score", outputCol="score_range", handleInvalid="keep").transform(
            groups
        )
    else:
        ranged = groups.withColumn("score_range", F.lit(0.0))
    totals = ranged.groupBy("score_range").agg(
        F.sum("pos").alias("range_pos"), F.sum("neg").alias("range_neg"), F.count(F.lit(1)).alias("range_scores")
    )
    higher = Window.orderBy(F.col("score_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "score_range",
        F.coalesce(F.sum("range_pos").over(higher), F.lit(0)).alias("pos_offset"),
        F.coalesce(F.sum("range_neg").over(higher), F.lit(0)).alias("neg_offset"),
        F.coalesce(F.sum("range_scores").over(higher), F.lit(0)).alias("rank_offset"),
    )
    within = Window.partitionBy("score_range").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    joined = ranged.join(F.broadcast(offsets), on="score_range", how="inner")
    return joined.select(
        "score",
        "pos",
        "neg",
        (F.col("pos_offset") + F.coalesce(F.sum("pos").over(within), F.lit(0))).alias("pos_above"),
        (F.col("neg_offset") + F.coalesce(F.sum("neg").over(within), F.lit(0))).alias("neg_above"),
        (F.col("rank_offset") + F.coalesce(F.count(F.lit(1)).over(within), F.lit(0))).alias("rank"),
    )


def _class_totals(groups: DataFrame):
    row = groups.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("p"),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("n"),
        F.count(F.lit(1)).alias("d"),
    ).first()
    return int(row.p), int(row.n), int(row.d)


def roc_curve(df: DataFrame, label: str = "label", score: str = "score", ranges: int | None = None) -> DataFrame:
    """ROC points: (0, 0) with null threshold, then one point per distinct
    score in descending order with fpr and tpr of rows scoring at least it.
    No rows when either class is absent."""
    spark = df.sparkSession
    groups = reliable_checkpoint(score_groups(df, label, score))
    p, n, d = _class_totals(groups)
    schema = "point int, threshold double, fpr double, tpr double"
    if p == 0 or n == 0:
        return spark.createDataFrame([], schema)
    cum = cumulative_by_score(groups, ranges or score_ranges(d))
    points = cum.select(
        (F.col("rank") + F.lit(1)).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        ((F.col("neg_above") + F.col("neg")) / F.lit(float(n))).alias("fpr"),
        ((F.col("pos_above") + F.col("pos")) / F.lit(float(p))).alias("tpr"),
    )
    origin = spark.createDataFrame([(0, None, 0.0, 0.0)], schema)
    return origin.unionByName(points)


def area_under_roc(df: DataFrame, label: str = "label", score: str = "score", ranges: int | None = None) -> DataFrame:
    """Exact trapezoid area under the ROC curve, tied scores as one point.

    Equals the probability that a random positive outscores a random
    negative, ties counting one half. Null if either class is absent.
    """
    spark = df.sparkSession
    groups = reliable_checkpoint(score_groups(df, label, score))
    p, n, d = _class_totals(groups)
    if p == 0 or n == 0:
        return spark.createDataFrame([(None,)], "auc double")
    cum = cumulative_by_score(groups, ranges or score_ranges(d))
    area = F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") / F.lit(2.0)))
    return cum.agg((area / F.lit(float(p) * float(n))).alias("auc"))


def approx_area_under_roc(
    df: DataFrame, label: str = "label", score: str = "score", max_points: int = 1000, ranges: int | None = None
) -> DataFrame:
    """Area under a ROC curve reduced to at most ``max_points`` thresholds.

    With at most ``max_points`` distinct scores it equals the exact area.
    Otherwise the running totals of positives and of negatives are each cut
    into ``cells`` = (max_points - 1) // 4 equal parts. Neighbouring scores
    within the same parts become one point; a score that reaches into a
    further part keeps its own. So merged scores hold less than 1 / cells of
    either class, and the area is off by at most 1 / (2 * cells).
    """
    spark = df.sparkSession
    groups = reliable_checkpoint(score_groups(df, label, score))
    p, n, d = _class_totals(groups)
    if p == 0 or n == 0:
        return spark.createDataFrame([(None,)], "auc double")
    cum = cumulative_by_score(groups, ranges or score_ranges(d))
    cells = (max_points - 1) // 4
    cell = lambda pos, neg: F.floor(pos * F.lit(cells) / F.lit(p)) + F.floor(neg * F.lit(cells) / F.lit(n))
    first = cell(F.col("pos_above"), F.col("neg_above"))
    last = cell(F.col("pos_above") + F.col("pos"), F.col("neg_above") + F.col("neg"))
    point = [F.col("rank")] if d <= max_points else [first.alias("first"), last.alias("last")]
    merged = cum.groupBy(*point).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.min("pos_above").alias("pos_above")
    )
    area = F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") / F.lit(2.0)))
    return merged.agg((area / F.lit(float(p) * float(n))).alias("auc"))


def precision_recall_curve(df: DataFrame, label: str = "label", score: str = "score", ranges: int | None = None) -> DataFrame:
    """Precision and recall of predicting class 1 for scores at least each distinct score.

    One point per distinct score in descending order (point 1 upward):
    threshold, precision = positives / rows scoring at least it, recall =
    positives scoring at least it / all positives. No rows without positives.
    """
    spark = df.sparkSession
    groups = reliable_checkpoint(score_groups(df, label, score))
    p, _, d = _class_totals(groups)
    schema = "point int, threshold double, precision double, recall double"
    if p == 0:
        return spark.createDataFrame([], schema)
    cum = cumulative_by_score(groups, ranges or score_ranges(d))
    tp = F.col("pos_above") + F.col("pos")
    predicted = tp + F.col("neg_above") + F.col("neg")
    return cum.select(
        (F.col("rank") + F.lit(1)).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        (tp / predicted).alias("precision"),
        (tp / F.lit(float(p))).alias("recall"),
    )
