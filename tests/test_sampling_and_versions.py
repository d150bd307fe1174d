"""Sampling and split laws, and review-version handling on hand-built rows."""

import datetime as dt
import math

from pyspark.sql import functions as F
from rateflow.operators.sampling import sample_rows, split_by_key, split_label, with_uniform


def test_sample_fraction_within_bounds(spark):
    n = 20000
    df = spark.range(n).withColumn("star_rating", (F.col("id") % 5 + 1).cast("double"))
    kept = sample_rows(df, 0.25).count()
    assert abs(kept - 0.25 * n) <= 4 * math.sqrt(0.1875 * n) + 1


def test_random_split_is_a_partition(spark):
    n = 20000
    df = with_uniform(spark.range(n), 42).withColumn("split", split_label("u", 0.7)).persist()
    train = df.where("split = 'train'").count()
    assert df.count() == n
    assert abs(train - 0.7 * n) <= 4 * math.sqrt(0.21 * n) + 1
    df.unpersist()


def test_keyed_split_ignores_partitioning_and_keeps_repeats_together(spark):
    ids = [f"R{i:05d}" for i in range(3000)] + ["R00007", "R00007", ""]
    df = spark.createDataFrame([(i,) for i in ids], "review_id string")
    a = {r.review_id: r.split for r in split_by_key(df).collect()}
    b = split_by_key(df.repartition(7)).groupBy("review_id").agg(F.countDistinct("split").alias("sides"))
    assert b.where("sides > 1").count() == 0
    c = {r.review_id: r.split for r in split_by_key(df.repartition(3, "review_id")).collect()}
    assert a == c
    u = split_by_key(spark.createDataFrame([("R1",)], "review_id string")).first().u
    import hashlib

    assert math.isclose(u, int(hashlib.md5(b"split:42:R1").hexdigest()[:8], 16) / 16**8)


def _raw(review_id, votes, body, file_name, at):
    return ("US", 1, review_id, "P1", 2, "t", "Books", "5", votes, votes, "N", "Y", "h", body,
            dt.date(2010, 1, 1), file_name, at)
