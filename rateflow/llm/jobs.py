"""The operators applied to the ``documents`` table of a folder: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.llm import (
    byte_pairs,
    exact_duplicates,
    languages,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    ranked_search,
    repeated_bytes,
    repeated_passages,
    secret_scan,
    token_files,
)
from rateflow.llm.tables import read_documents
from rateflow.session import scratch_path


def tokenizer_path(file_name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicates(read_documents(spark, tables_dir))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode_documents(read_documents(spark, tables_dir), ranks)
    return byte_pairs.decode_documents(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return exact_duplicates.exact_duplicates(read_documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, and what is left without its host's recurring lines."""
    judged = quality_rules.quality_rules(read_documents(spark, tables_dir))
    return judged.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere too."""
    cleaned = repeated_passages.without_repeated_passages(read_documents(spark, tables_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of what patterns find, and all spans."""
    docs = read_documents(spark, tables_dir)
    found = personal_data.personal_data(docs, personal_data.learn_tagger(docs))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    matched = F.filter("spans", lambda s: ~s["learned"])
    count = lambda kind: F.size(F.filter(matched, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(written(matched), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that state one."""
    docs = read_documents(spark, tables_dir)
    held_out = languages.is_held_out("doc_id")
    found = languages.identify_languages(docs, languages.learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to compressed files, read them back and digest them."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_documents(spark, tables_dir), path, tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def repeated_byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier in the corpus."""
    cleaned = repeated_bytes.without_repeated_bytes(read_documents(spark, tables_dir))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    return packing.pack_documents(read_documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for each ``benchmark`` item."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return ranked_search.ranked_search(read_documents(spark, tables_dir), items).withColumnRenamed("query", "item_id")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the three general kinds, and all spans."""
    kinds = ("assign", "access", "hex")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secret_scan.find_secrets(read_documents(spark, tables_dir)).select(
        "doc_id",
        *map(count, kinds),
        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
