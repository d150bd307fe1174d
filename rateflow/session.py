"""Session-level helpers: the durable scratch folder and size checks.

Jobs never write to machine-local temporary folders. Anything that must
outlive a task (checkpoints, streaming progress, saved models) goes under the
shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    Reads the folder set on the session (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). On a cluster it must be set: a
    machine-local folder would not survive the loss of an executor. Only a
    single-machine ``local`` session without one gets a scratch folder,
    created once and kept for the rest of the session.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder the "
                "whole cluster can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rateflow-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def is_bounded(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Runs a job that stops after ``max_rows + 1`` rows, so the check itself
    stays cheap however large the input is. Used before broadcasting a side
    of a join or collecting a parameter list to the driver.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def spread_narrow_input(df: DataFrame, scan: DataFrame) -> DataFrame:
    """Spread ``df`` over all cores when its source ``scan`` has fewer splits.

    A large input already has many splits and is left alone (no shuffle). A
    small one stored in a few large row groups would otherwise be cleaned,
    tokenised and stemmed by one task, so ``df`` is round-robin repartitioned.
    The splits are counted on the bare file scan, which plans without running
    anything; column pruning still applies below the repartition.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back.

    Cuts the lineage like a checkpoint, but in columnar form: later steps read
    only the columns they need, and the files outlive a lost executor.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint, the files survive the loss of the executor
    that wrote them, so later stages never recompute (and re-randomise) it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
