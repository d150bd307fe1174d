"""How much each newly landed file differs from all that landed before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DRIFT_COLUMNS = ["star_rating", "product_category", "verified_purchase", "helpful_votes", "wordCount"]


def value_counts_by_file(rows: DataFrame) -> DataFrame:
    """(file_name, column_name, value, n) over the drift columns and the stems; null is a value."""
    pair = lambda name, value: F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value"))
    values = F.concat(
        F.array(*[pair(c, F.col(c)) for c in DRIFT_COLUMNS]), F.transform("stems", lambda stem: pair("stem", stem))
    )
    exploded = rows.select("file_name", F.explode(values).alias("p"))
    return exploded.groupBy("file_name", "p.column_name", "p.value").agg(F.count(F.lit(1)).alias("n"))


def file_drift(rows: DataFrame) -> DataFrame:
    """Per file but the first, and column: how far its values are from those of all earlier files.

    ``rows`` are stored cleaned rows with ``stems``, ``file_name`` and
    ``ingested_at``. ``distance`` is half the sum of the differences between
    each value's share in the file and before it. Values that the file lacks
    add their earlier share, so the sum needs only the file's own values: all
    earlier shares make up 1. ``unseen_share`` is the share of values new to
    the file. Both are null without units in the file or before it.
    """
    landed = rows.groupBy("file_name").agg(F.min("ingested_at").alias("landed"))
    files = landed.select("file_name", F.row_number().over(Window.orderBy("landed", "file_name")).alias("place"))
    before = lambda *keys: Window.partitionBy(*keys).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    counts = value_counts_by_file(rows).join(files, "file_name")
    seen = counts.withColumn("earlier", F.coalesce(F.sum("n").over(before("column_name", "value")), F.lit(0)))
    units = counts.groupBy("place", "column_name").agg(F.sum("n").alias("units"))
    names = F.explode(F.array(*[F.lit(c) for c in [*DRIFT_COLUMNS, "stem"]]))
    totals = (
        files.withColumn("column_name", names)
        .join(units, ["place", "column_name"], "left")
        .withColumn("units", F.coalesce("units", F.lit(0)))
        .withColumn("earlier_units", F.coalesce(F.sum("units").over(before("column_name")), F.lit(0)))
    )
    share, earlier_share = F.col("n") / F.col("units"), F.try_divide("earlier", "earlier_units")
    sums = (
        seen.drop("file_name")
        .join(totals, ["place", "column_name"])
        .groupBy("place", "column_name")
        .agg(
            F.sum(F.abs(share - earlier_share) - earlier_share).alias("excess"),
            F.sum(F.when(F.col("earlier") == 0, F.col("n")).otherwise(0)).alias("unseen"),
        )
    )
    known = (F.col("units") > 0) & (F.col("earlier_units") > 0)
    return totals.join(sums, ["place", "column_name"], "left").where("place > 1").select(
        "file_name",
        "column_name",
        "units",
        "earlier_units",
        F.when(known, (F.col("excess") + 1) / 2).alias("distance"),
        F.when(known, F.col("unseen") / F.col("units")).alias("unseen_share"),
    )
