"""Documents as the operators read them, and tables kept between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.session import scratch_path


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id (as ``doc_id``, long) and the text (null read as empty).

    Every operator starts here, so other columns of the input, whatever their
    names, can't clash with the ones it adds. Rows without an id can't be
    reported on and are left out.
    """
    return docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
    ).where("doc_id IS NOT NULL")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage like a checkpoint, in columnar form: the files outlive a
    lost executor and later steps read only the columns they need.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def running_totals(df: DataFrame, order: str, values: dict[str, str]) -> DataFrame:
    """Add to each row, for each ``{total: value}``, the sum of ``value`` over all rows before it.

    Rows are ordered by the column ``order``, which must not repeat. The sums run in
    two levels: within ranges of the order column, and over one row per range, so no
    task sees all rows. ``df`` is read three times and should be stored.
    """
    from pyspark.sql import Window

    rows_per_range = 100_000
    n = df.count()
    parts = max(1, min(10_000, -(-n // rows_per_range)))
    cuts = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    cuts = sorted({int(c) for c in cuts})
    bounds = F.array(*[F.lit(c) for c in cuts]).cast("array<long>")
    range_of = F.size(F.filter(bounds, lambda c: c <= F.col(order))) if cuts else F.lit(0)
    ranged = df.withColumn("_range", range_of.cast("int"))
    sums = ranged.groupBy("_range").agg(*[F.sum(v).alias(f"_{t}") for t, v in values.items()])
    ahead = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_range", *[F.coalesce(F.sum(f"_{t}").over(ahead), F.lit(0)).alias(f"_{t}") for t in values])
    within = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumns({t: F.coalesce(F.sum(v).over(within), F.lit(0)) for t, v in values.items()})
        .join(F.broadcast(sums), "_range")  # at most one row per range: 10,000
        .withColumns({t: F.col(t) + F.col(f"_{t}") for t in values})
        .drop("_range", *[f"_{t}" for t in values])
    )
