"""Text jobs over cleaned reviews: tokens, stop words, stems, hashed counts,
IDF, TF-IDF and vocabulary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.operators import drift
from rateflow.operators import text_features as tf
from rateflow.plans import model
from rateflow.plans.common import cleaned
from rateflow.session import scratch_path, stored
from rateflow.sources.tables import read_stop_words

# Share of all stem occurrences a stem needs to count as frequent.
FREQUENT_SUPPORT = 0.001

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01


def token_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows with their tokens."""
    return tf.tokenize(cleaned(spark, tables_dir))


def kept_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows with tokens and the tokens left after stop-word removal."""
    words = tf.stop_word_list(read_stop_words(spark, tables_dir))
    return tf.remove_stop_words(token_rows(spark, tables_dir), words, "tokens", "kept")


def stemmed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows with tokens, kept tokens and stems."""
    return tf.stem_tokens(kept_rows(spark, tables_dir), "kept", "stems")


def tokenize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """review_id and the word tokens of each cleaned review."""
    return token_rows(spark, tables_dir).select("review_id", "tokens")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """review_id and its tokens without stop words, order and repeats kept."""
    return kept_rows(spark, tables_dir).select("review_id", F.col("kept").alias("tokens"))


def stem_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """review_id and the Porter2 stems of its kept tokens."""
    return stemmed_rows(spark, tables_dir).select("review_id", "stems")


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned row and bucket: how many of its stems hash there."""
    return tf.hashed_term_counts(stemmed_rows(spark, tables_dir))


def idf_table(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(hashed term counts, IDF weights) over all cleaned rows.

    The reviews are read and stemmed once, into one stored sparse vector each.
    """
    counted = tf.hashing_tf("stems", "term_freqs").transform(stemmed_rows(spark, tables_dir).select("review_id", "stems"))
    vectors = stored(counted.select("review_id", "term_freqs"), scratch_path(spark, "term_vectors"))
    counts = tf.vector_counts(vectors)
    return counts, tf.idf_weights(counts, vectors.count())


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket seen at least once: doc_freq and idf = ln((m + 1) / (doc_freq + 1))."""
    return idf_table(spark, tables_dir)[1]


def tf_idf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned row and bucket: term_count * idf, zero weights left out."""
    return tf.tf_idf(*idf_table(spark, tables_dir))


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct stem: rows containing it and total occurrences."""
    return tf.term_document_frequency(stemmed_rows(spark, tables_dir))


def frequent_terms_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stems making up at least 0.1% of all stem occurrences, with their counts."""
    return tf.frequent_terms(stemmed_rows(spark, tables_dir), FREQUENT_SUPPORT)


def top_terms_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent stems for rating above 3 and for the rest."""
    return tf.top_terms_by_label(stemmed_rows(spark, tables_dir), 20)


def distinct_stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stemmed_rows(spark, tables_dir).select(F.explode("stems").alias("term")).distinct()


def hash_bucket_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buckets shared by two or more distinct stems."""
    return tf.bucket_collisions(distinct_stems(spark, tables_dir))


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimates of distinct tokens and distinct stems, in one pass."""
    rows = stemmed_rows(spark, tables_dir)
    tagged = F.concat(
        F.transform("tokens", lambda x: F.struct(F.lit("t").alias("kind"), x.alias("v"))),
        F.transform("stems", lambda x: F.struct(F.lit("s").alias("kind"), x.alias("v"))),
    )
    items = rows.select(F.explode(tagged).alias("i"))
    return items.agg(
        F.approx_count_distinct(F.when(F.col("i.kind") == "t", F.col("i.v")), DISTINCT_RSD).alias(
            "approx_distinct_tokens"
        ),
        F.approx_count_distinct(F.when(F.col("i.kind") == "s", F.col("i.v")), DISTINCT_RSD).alias(
            "approx_distinct_stems"
        ),
    )


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token and vocabulary sizes along the text steps, as one row.

    Tokens and stems are counted by term in one pass; every size is a sum over
    those counts. Each kept token has one stem.
    """
    tagged = lambda column, is_stem: F.transform(column, lambda term: F.struct(F.lit(is_stem).alias("is_stem"), term.alias("term")))
    found = stemmed_rows(spark, tables_dir).select(F.explode(F.concat(tagged("tokens", False), tagged("stems", True))).alias("t"))
    terms = tf.term_buckets(found.groupBy("t.is_stem", "t.term").agg(F.count(F.lit(1)).alias("n")))
    is_stem = F.col("is_stem")
    return terms.agg(
        F.coalesce(F.sum(F.when(~is_stem, F.col("n"))), F.lit(0)).alias("total_tokens"),
        F.count_if(~is_stem).alias("distinct_tokens"),
        F.coalesce(F.sum(F.when(is_stem, F.col("n"))), F.lit(0)).alias("kept_tokens"),
        F.count_if(is_stem).alias("distinct_stems"),
        F.count_distinct(F.when(is_stem, F.col("bucket"))).alias("used_buckets"),
    )


def file_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file and column, how far its values are from those of all earlier files."""
    return drift.file_drift(model.stemmed_rows(spark, tables_dir))
