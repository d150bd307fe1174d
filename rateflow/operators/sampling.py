"""Row sampling and train/test splits.

Random splits are fixed once per run: the uniform draw is taken on the scan
side and the rows are checkpointed in the shared folder before anything is
fitted, so a retried task or a recomputed stage can never move a row from
one side of the split to the other. The keyed split needs no checkpoint at
all: its draw is a hash of the review id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.functions.text import unit_interval_hash


def sample_rows(df: DataFrame, fraction: float = 0.25, seed: int | None = None) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def with_uniform(df: DataFrame, seed: int = 42, col: str = "u") -> DataFrame:
    """Add an independent uniform [0, 1) draw per row (repeats drawn separately)."""
    return df.withColumn(col, F.rand(seed))


def split_label(u_col: str = "u", train_fraction: float = 0.7) -> F.Column:
    return F.when(F.col(u_col) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def split_by_key(df: DataFrame, key: str = "review_id", seed: int = 42, train_fraction: float = 0.7) -> DataFrame:
    """Repeatable split decided by a hash of each row's key.

    Adds ``u`` (from the MD5 of 'split:<seed>:<key>') and ``split``. Rows with
    the same key always land on the same side, whatever the partitioning.
    """
    return df.withColumn("u", unit_interval_hash("split", seed, key)).withColumn(
        "split", split_label("u", train_fraction)
    )
