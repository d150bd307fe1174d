"""Exact duplicates through an extendible-hash index kept on shared files.

A document's key is the 64-bit hash of its normalised text. Documents lie in
buckets of keys that agree on their leading bits: while a bucket is overfull it
splits on one more bit, and the directory doubles until its slots can tell the
deepest buckets apart. Copies of one text share a key, which no split can part, so
a bucket that stays overfull gets further pages. One task owns each page and finds
the equal texts in it by their bytes; different texts with the same key form a chain.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateflow.llm.tables import id_and_text, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PAGE_CAPACITY = 5_000
BUCKET = ["bucket_depth", "bucket"]


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only. Pure ASCII text takes the much faster built-in."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )


def text_key(text: Column) -> Column:
    return F.xxhash64(text)


def leading_bits(key: str, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def bucket_directory(slots: DataFrame, depth: int, capacity: int) -> DataFrame:
    """The bucket of each directory slot: (slot, bucket_depth, bucket, pages).

    ``slots`` holds the number of documents (held) whose keys start with the ``depth``
    bits of a slot. A bucket is named by its keys' first ``bucket_depth`` bits, the
    fewest with which it holds at most ``capacity`` documents. At ``depth`` bits no
    split is left, and a bucket gets as many pages as its documents fill.
    """
    levels = slots.withColumn("bucket_depth", F.explode(F.sequence(F.lit(0), F.lit(depth)))).withColumn(
        "bucket", F.expr(f"slot div cast(pow(2, {depth} - bucket_depth) as long)")
    )
    fitting = (
        levels.groupBy(BUCKET)
        .agg(F.ceil(F.sum("held") / capacity).alias("pages"))
        .where((F.col("pages") == 1) | (F.col("bucket_depth") == depth))
    )
    return (
        levels.join(fitting, BUCKET)
        .groupBy("slot")
        .agg(F.min(F.struct(*BUCKET, "pages")).alias("b"))
        .select("slot", "b.*")
    )


def build_index(docs: DataFrame, capacity: int = PAGE_CAPACITY) -> DataFrame:
    """Write the index of ``docs`` (doc_id, normalised text) and return it.

    One row per page and distinct text in it: bucket_depth, bucket, page, key,
    text_sha256 and doc_ids, the documents with that text. A page holds about
    ``capacity`` documents, however many copies a text has. Texts are shuffled once,
    and once more if the directory has grown too large for Spark to broadcast.
    """
    depth = max(0, math.ceil(math.log2(max(1, docs.count() / capacity)))) + 1
    keyed = docs.withColumn("key", text_key(F.col("text"))).withColumn("slot", leading_bits("key", depth))
    slots = stored(keyed.groupBy("slot").agg(F.count(F.lit(1)).alias("held")), "exact-slots")
    return stored(
        keyed.join(bucket_directory(slots, depth, capacity), "slot")
        .withColumn("page", F.pmod(F.xxhash64("doc_id"), "pages"))
        .repartition(*BUCKET, "page")
        .groupBy(*BUCKET, "page", "key", "text")
        .agg(F.collect_list("doc_id").alias("doc_ids"))
        .select(*BUCKET, "page", "key", F.sha2("text", 256).alias("text_sha256"), "doc_ids"),
        "exact-index",
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = PAGE_CAPACITY
) -> DataFrame:
    """Groups of documents whose texts are equal after lower-casing A to Z.

    Returns one row per document: doc_id, keep_id (the largest doc_id of its
    group, which stays), group_size, kept, text_sha256 (of the normalised text),
    the index bucket and chain (the text's place among those with its key). Null
    texts are equal to empty ones; an empty table gives an empty result.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("text", lower_ascii(F.col("text")))
    index = build_index(texts, capacity)
    groups = (
        index.groupBy(*BUCKET, "key", "text_sha256")  # one row per page of a text, not per copy
        .agg(F.max(F.array_max("doc_ids")).alias("keep_id"), F.sum(F.size("doc_ids")).alias("group_size"))
        .withColumn("chain", F.row_number().over(Window.partitionBy(*BUCKET, "key").orderBy("text_sha256")) - 1)
    )
    return (
        index.join(groups, [*BUCKET, "key", "text_sha256"])
        .withColumn("doc_id", F.explode("doc_ids"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            "text_sha256",
            "bucket",
            "chain",
        )
    )
