"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable id for every id in ``links`` (columns a and b, long): (node, root).

    Alternates two steps until nothing changes: neighbours with a larger id are linked
    to the smallest id around them, then those with a smaller one are. Every step
    keeps components whole, and their number is logarithmic in practice. A root itself
    isn't listed. Minima are combined before the shuffle, so a hub's links aren't
    gathered in one task.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state = None
    while True:
        links = stored(links, "links")
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found
        both = links.union(links.select("b", "a"))
        around = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(around, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        below = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(below, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = smaller.union(below).where("a != b").distinct()
