"""Multinomial naive Bayes over the terms of rows, with the term model kept as a table.

The model has one row per term, so it grows with the vocabulary and never has to
fit on one machine. Scoring joins it to the terms of each row. Terms that make up
a fair share of all occurrences would crowd into single tasks of that join; there
can only be few of them, so they are broadcast, and only the rest is shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.session import scratch_path, stored

# A term is frequent from one in so many occurrences on, so there are at most as many.
MOST_FREQUENT_TERMS = 50_000


@dataclass
class TermModel:
    """``prior``: log odds of label 1 before any term; ``terms``: term, occurrences, log_ratio."""

    prior: float
    terms: DataFrame
    occurrences: int


def fit_term_model(rows: DataFrame, terms_col: str = "stems", label_col: str = "label") -> TermModel:
    """Count the terms of rows with label 1 and 0, every count raised by one.

    ``log_ratio`` is how much one occurrence of the term adds to the log odds
    of label 1.
    """
    spark = rows.sparkSession
    n, positive = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(label_col), F.lit(0.0))).first()
    counts = stored(
        rows.select(F.col(label_col).alias("label"), F.explode(terms_col).alias("term"))
        .groupBy("term")
        .agg(F.count_if(F.col("label") == 1).alias("with_1"), F.count_if(F.col("label") == 0).alias("with_0")),
        scratch_path(spark, "term_counts"),
    )
    vocabulary, all_1, all_0 = counts.agg(
        F.count(F.lit(1)), F.coalesce(F.sum("with_1"), F.lit(0)), F.coalesce(F.sum("with_0"), F.lit(0))
    ).first()
    share = lambda count, total: F.ln((F.col(count) + 1) / F.lit(float(total + vocabulary)))
    terms = counts.select(
        "term",
        (F.col("with_1") + F.col("with_0")).alias("occurrences"),
        (share("with_1", all_1) - share("with_0", all_0)).alias("log_ratio"),
    )
    return TermModel(math.log((positive + 1) / (n - positive + 1)), terms, all_1 + all_0)


def log_odds(
    model: TermModel, rows: DataFrame, keep: list[str], terms_col: str = "stems", row_col: str = "row",
    most_frequent: int = MOST_FREQUENT_TERMS,
) -> DataFrame:
    """Score rows: the columns ``keep``, ``log_odds`` of label 1 and ``prediction`` (1.0 if they exceed 0).

    A term counts as often as it occurs; terms unknown to the model count
    nothing. ``row_col`` holds a stored number that no two rows share.
    """
    frequent = F.col("occurrences") * most_frequent >= model.occurrences
    common = F.broadcast(model.terms.where(frequent))
    found = rows.select(F.col(row_col).alias("row"), F.explode(terms_col).alias("term"))
    rare = found.join(common, "term", "left_anti").join(model.terms.where(~frequent), "term")
    parts = found.join(common, "term").select("row", "log_ratio").union(rare.select("row", "log_ratio"))
    base = rows.select(F.col(row_col).alias("row"), F.lit(model.prior).alias("log_ratio"), F.struct(*keep).alias("kept"))
    # Parts of one row lie in one task at first, so they are summed before the shuffle.
    scored = (
        base.unionByName(parts, allowMissingColumns=True)
        .groupBy("row")
        .agg(F.any_value("kept", ignoreNulls=True).alias("kept"), F.sum("log_ratio").alias("log_odds"))
    )
    return scored.select("kept.*", "log_odds", (F.col("log_odds") > 0).cast("double").alias("prediction"))
