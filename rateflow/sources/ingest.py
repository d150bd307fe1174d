"""Incremental, manifest-driven loading of review files into the raw table.

Each run reads the manifest, finds listed files not yet loaded and appends
their rows to the raw table as one new run folder. The run is then committed
by appending a record of (run folder, files) to the table's load log; only
committed runs are part of the table. So:

- a file's rows and the record that it was loaded become visible together;
- a run stopped before its commit leaves an orphan folder nobody reads, and
  the next run loads those files again;
- loaded files are never rewritten, and a rerun loads only new names.

Files listed later than they landed are picked up by the first run after
they are listed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rateflow.schema import RAW_SCHEMA
from rateflow.sources.manifest import manifest_names

# File names committed together; they travel to the driver. A longer backlog takes several runs.
FILES_PER_RUN = 100_000

LOG_SCHEMA = "run string, file_name string"


def _log_path(raw_root: str) -> str:
    return f"{raw_root.rstrip('/')}/_load_log"


def load_log(spark: SparkSession, raw_root: str) -> DataFrame:
    """Committed (run, file_name) records of a raw table."""
    try:
        return spark.read.parquet(_log_path(raw_root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def loaded_table(spark: SparkSession, raw_root: str) -> DataFrame:
    """The raw table: rows of every committed run."""
    runs = [r.run for r in load_log(spark, raw_root).select("run").distinct().collect()]
    if not runs:
        return spark.createDataFrame([], RAW_SCHEMA)
    return spark.read.schema(RAW_SCHEMA).parquet(*[f"{raw_root.rstrip('/')}/{run}" for run in runs])


def pending_files(
    spark: SparkSession, manifest: DataFrame, raw_root: str, landed: DataFrame | None = None, after: str = ""
) -> list[str]:
    """Listed names with no committed load, in name order: the next ones after a name, at most one run's worth.

    With ``landed``, only names in that table (``file_name``).
    """
    loaded = load_log(spark, raw_root).select("file_name").distinct()
    pending = manifest_names(manifest).select("file_name").join(loaded, on="file_name", how="left_anti")
    if landed is not None:
        pending = pending.join(landed, on="file_name", how="left_semi")
    pending = pending.where(F.col("file_name") > after).orderBy("file_name").limit(FILES_PER_RUN)
    return [r.file_name for r in pending.collect()]


def write_run(rows: DataFrame, raw_root: str) -> str:
    """Write one run's rows into a fresh run folder; returns the folder name."""
    run = f"run-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(f"{raw_root.rstrip('/')}/{run}")
    return run


def commit_run(spark: SparkSession, raw_root: str, run: str, files: list[str]) -> None:
    """Record the run's files in the load log, making its rows part of the table."""
    record = spark.createDataFrame([(run, f) for f in files], LOG_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(_log_path(raw_root))


def ingest_new_files(
    spark: SparkSession,
    manifest: DataFrame,
    rows_of: Callable[[list[str]], DataFrame],
    raw_root: str,
    landed: DataFrame | None = None,
) -> list[str]:
    """Load the listed files not loaded yet; returns their names.

    ``rows_of(names)`` returns the raw rows (17 columns) of those files, for
    example the export files read by path, or a landed table filtered on
    ``file_name`` (a pushed-down filter). A listed file that hasn't landed
    stays pending, so a later run loads it. ``landed`` names the files that
    have, even if they hold no rows; without it, those with rows have.
    """
    loaded, last = [], ""
    while files := pending_files(spark, manifest, raw_root, landed, last):
        last = files[-1]
        rows = rows_of(files).select(*[f.name for f in RAW_SCHEMA.fields])
        run = write_run(rows, raw_root)
        if landed is None:
            found = spark.read.schema(RAW_SCHEMA).parquet(f"{raw_root.rstrip('/')}/{run}").select("file_name").distinct()
            files = sorted(r.file_name for r in found.collect())
        if files:
            commit_run(spark, raw_root, run, files)
            loaded += files
    return loaded


def rows_from_table(table: DataFrame) -> Callable[[list[str]], DataFrame]:
    """Rows of the named files from a table of landed rows with a ``file_name`` column."""
    return lambda names: table.where(F.col("file_name").isin(names))
