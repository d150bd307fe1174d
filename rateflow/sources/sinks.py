"""Table sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet; by default fail if the target already exists.

    Spark's file commit protocol publishes the output only when every task
    has committed, so a failed or retried task never leaves partial files in
    the target.
    """
    df.write.mode(mode).parquet(path)
