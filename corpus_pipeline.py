"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the
columns they came with (``n_chars``, where there is one, follows a changed text); the last returns the pieces of the training sequences. Stages
are written as Parquet and read again in between, so a lost executor never repeats an
earlier stage. Documents without an id are left out by the first stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.llm.exact_duplicates import exact_duplicates
from rateflow.llm.jobs import tokenizer_path
from rateflow.llm.near_duplicates import near_duplicates
from rateflow.llm.packing import pack_documents
from rateflow.llm.personal_data import learn_tagger, redacted
from rateflow.llm.quality_rules import quality_rules
from rateflow.llm.tables import read_documents, stored


def keep(docs: DataFrame, verdicts: DataFrame, condition: str) -> DataFrame:
    """The documents whose verdict meets ``condition``."""
    return docs.join(verdicts.where(condition).select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The documents with another text; ``n_chars`` follows it."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def pass_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject short and repetitive documents, and those made up of their host's recurring lines.

    The others lose such lines.
    """
    passed = quality_rules(docs).where("kept").select("doc_id", F.col("kept_text").alias("text"))
    return with_text(docs.drop("text").join(passed, "doc_id"), F.col("text")).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return keep(docs, exact_duplicates(docs), "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return keep(docs, near_duplicates(docs), "doc_id = component_id")


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in all texts by its kind; ``n_chars`` follows the new text."""
    return with_text(docs, redacted(F.col("text"), learn_tagger(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", pass_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
