"""Manifest resolution: which exported files make up the raw table.

The manifest names the files to load. Names may carry stray white space or be
listed twice; files may exist without being listed. A file counts as listed
when its name equals a manifest name trimmed of spaces, tabs, CR and LF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.functions.text import trim_space
from rateflow.session import is_bounded

# A manifest up to this many distinct names is shipped whole to every task
# for the listed-rows semi join; a larger one is joined by shuffle instead.
BROADCAST_MANIFEST_MAX_NAMES = 1_000_000


def manifest_names(manifest: DataFrame) -> DataFrame:
    """One row per distinct trimmed name: ``file_name``, ``times_listed``.

    Names that are empty after trimming are dropped; case and inner
    characters are kept, so names differing only in case are different files.
    """
    name = trim_space("file_name")
    return (
        manifest.select(name.alias("file_name"))
        .where(F.col("file_name").isNotNull() & (F.col("file_name") != F.lit("")))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("times_listed"))
    )


def listed_names(manifest: DataFrame) -> DataFrame:
    """Distinct listed file names, ready to be a join side.

    The manifest grows with the number of files, not rows, so it is normally
    tiny; it is broadcast only after checking it stays under the limit.
    """
    names = manifest_names(manifest).select("file_name")
    if is_bounded(names, BROADCAST_MANIFEST_MAX_NAMES):
        return F.broadcast(names)
    return names


def listed_rows(reviews: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows of listed files only, repeats kept, via a left-semi join.

    A file listed twice counts once (the names are distinct), and the result
    does not depend on the order the manifest lists files in.
    """
    return reviews.join(listed_names(manifest), on="file_name", how="left_semi").select(
        *reviews.columns
    )


def unlisted_rows(reviews: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows of files that the manifest doesn't list, repeats kept."""
    return reviews.join(listed_names(manifest), on="file_name", how="left_anti").select(*reviews.columns)


def reconcile(manifest: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare listed names with files present in the raw table.

    One row per name that is listed or present: ``times_listed`` (0 if not
    listed), ``review_rows`` (0 if no rows) and ``status``: 'loaded',
    'listed_empty' or 'unlisted'.
    """
    present = reviews.groupBy("file_name").agg(F.count(F.lit(1)).alias("review_rows"))
    listed = manifest_names(manifest)
    both = listed.join(present, on="file_name", how="full_outer")
    times_listed = F.coalesce(F.col("times_listed"), F.lit(0)).cast("bigint")
    review_rows = F.coalesce(F.col("review_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when((times_listed > 0) & (review_rows > 0), F.lit("loaded"))
        .when(times_listed > 0, F.lit("listed_empty"))
        .otherwise(F.lit("unlisted"))
    )
    return both.select(
        "file_name",
        times_listed.alias("times_listed"),
        review_rows.alias("review_rows"),
        status.alias("status"),
    )
