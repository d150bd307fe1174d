"""Text features of cleaned reviews: tokens, stop words, stems, hashed term
counts, IDF weights, TF-IDF and term statistics.

Tokenising, stop-word removal, hashing and IDF are JVM-side (built-in
functions and ``pyspark.ml`` stages). Only stemming runs in Python, as an
Arrow-batched iterator UDF with a per-task cache. Term statistics aggregate
with map-side combine, so a very common term costs one partial row per task.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateflow.functions import stemmer
from rateflow.functions.text import binary_label, tokens
from rateflow.session import is_bounded, reliable_checkpoint

NUM_BUCKETS = 1 << 18

# A stop-word list longer than this is refused rather than shipped to tasks.
MAX_STOP_WORDS = 100_000


def tokenize(cleaned: DataFrame, text_col: str = "clean_review_body", out_col: str = "tokens") -> DataFrame:
    """Add lower-case word tokens of ``text_col``: runs of [A-Za-z0-9_], in order."""
    return cleaned.withColumn(out_col, tokens(text_col))


def stop_word_list(stop_words: DataFrame) -> list[str]:
    """The stop words, in list order; a bounded parameter list for the remover."""
    if not is_bounded(stop_words, MAX_STOP_WORDS):
        raise ValueError(f"stop-word list longer than {MAX_STOP_WORDS} words")
    rows = stop_words.where(F.col("word").isNotNull()).orderBy("position").select("word").collect()
    return [r.word for r in rows]


def stop_words_remover(words: list[str], in_col: str = "tokens", out_col: str = "kept") -> StopWordsRemover:
    """Drops listed words, compared without regard to case; order and repeats kept."""
    return StopWordsRemover(
        inputCol=in_col, outputCol=out_col, stopWords=words, caseSensitive=False, locale="en_US"
    )


def remove_stop_words(df: DataFrame, words: list[str], in_col: str = "tokens", out_col: str = "kept") -> DataFrame:
    return stop_words_remover(words, in_col, out_col).transform(df)


def stem_udf():
    """The stemming UDF; the stemmer module ships to executors by value."""
    cloudpickle.register_pickle_by_value(stemmer)
    return F.arrow_udf(stemmer.stem_token_batches, T.ArrayType(T.StringType()))


def stem_tokens(df: DataFrame, in_col: str = "kept", out_col: str = "stems") -> DataFrame:
    """Replace each token by its Porter2 stem, in order, repeats kept.

    Runs in as many tasks as ``df`` has partitions; the jobs spread narrow
    inputs right after the scan (``session.spread_narrow_input``).
    """
    return df.withColumn(out_col, stem_udf()(F.col(in_col)))


def hashing_tf(in_col: str = "stems", out_col: str = "term_freqs", num_features: int = NUM_BUCKETS) -> HashingTF:
    """Term counts in hashed buckets: MurmurHash3 (x86, 32-bit, seed 42) of the
    UTF-8 term, non-negative remainder modulo ``num_features``."""
    return HashingTF(inputCol=in_col, outputCol=out_col, numFeatures=num_features)


def vector_parts(vec_col: str) -> tuple[F.Column, F.Column]:
    """The indices and the values that a vector column stores, sparse or dense."""
    u = F.unwrap_udt(F.col(vec_col))
    return F.coalesce(u.indices, F.sequence(F.lit(0), F.size(u["values"]) - 1)), u["values"]


def vector_entries(vec_col: str, index_name: str, value_name: str) -> F.Column:
    """Array of (index, value) structs of a vector column, sparse or dense."""
    indices, values = vector_parts(vec_col)
    return F.arrays_zip(indices.alias(index_name), values.alias(value_name))


def explode_vector(df: DataFrame, vec_col: str, keep: list[str], index_name: str, value_name: str) -> DataFrame:
    """One row per stored entry of a vector column (explicit zeros included)."""
    entries = df.select(*keep, F.explode(vector_entries(vec_col, index_name, value_name)).alias("e"))
    return entries.select(*keep, F.col(f"e.{index_name}").alias(index_name), F.col(f"e.{value_name}").alias(value_name))


def hashed_term_counts(df: DataFrame, in_col: str = "stems", num_features: int = NUM_BUCKETS) -> DataFrame:
    """One row per (row, bucket) with a non-zero count: review_id, bucket, term_count."""
    return vector_counts(hashing_tf(in_col, "term_freqs", num_features).transform(df.select("review_id", in_col)))


def vector_counts(vectors: DataFrame) -> DataFrame:
    """The entries of ``term_freqs`` vectors: review_id, bucket, term_count."""
    rows = explode_vector(vectors, "term_freqs", ["review_id"], "bucket", "term_count")
    return rows.select("review_id", "bucket", F.col("term_count").cast("bigint").alias("term_count"))


def idf_weights(term_counts: DataFrame, documents: int) -> DataFrame:
    """Document frequency and IDF per bucket seen at least once.

    ``term_counts`` has one row per (document, bucket); ``documents`` is the
    number of documents, including those with no terms.
    idf = ln((documents + 1) / (doc_freq + 1)).
    """
    return (
        term_counts.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
        .select(
            "bucket",
            "doc_freq",
            F.ln(F.lit(float(documents + 1)) / (F.col("doc_freq") + F.lit(1.0))).alias("idf"),
        )
    )


def tf_idf(term_counts: DataFrame, weights: DataFrame, num_features: int = NUM_BUCKETS) -> DataFrame:
    """term_count * idf per (row, bucket), leaving out zero weights.

    The weights table has at most ``num_features`` rows whatever the data
    size, so it is broadcast to the term-count tasks instead of shuffling them.
    """
    weighted = term_counts.join(F.broadcast(weights.select("bucket", "idf")), on="bucket", how="inner")
    return weighted.select(
        "review_id", "bucket", (F.col("term_count") * F.col("idf")).alias("tf_idf")
    ).where(F.col("tf_idf") != F.lit(0.0))


def term_occurrences(df: DataFrame, terms_col: str = "stems", extra: list[str] | None = None) -> DataFrame:
    """One row per term occurrence, flagged when it is the row's first of that term.

    Sorting each row's array puts equal terms together, so the first of a
    run is the row's first occurrence; this counts documents per term without
    a shuffle keyed by row.
    """
    extra = extra or []
    s = df.select(*extra, F.array_sort(F.col(terms_col)).alias("sorted_terms"))
    flagged = s.select(
        *extra,
        F.explode(
            F.transform(
                "sorted_terms",
                lambda x, i: F.struct(
                    x.alias("term"),
                    ((i == F.lit(0)) | (x != F.get(F.col("sorted_terms"), i - F.lit(1)))).alias("first"),
                ),
            )
        ).alias("t"),
    )
    return flagged.select(*extra, F.col("t.term").alias("term"), F.col("t.first").alias("first"))


def term_document_frequency(df: DataFrame, terms_col: str = "stems") -> DataFrame:
    """Per distinct term: doc_freq (rows containing it) and term_count (occurrences)."""
    return (
        term_occurrences(df, terms_col)
        .groupBy("term")
        .agg(F.count_if("first").alias("doc_freq"), F.count(F.lit(1)).alias("term_count"))
    )


def frequent_terms(df: DataFrame, support: float, terms_col: str = "stems") -> DataFrame:
    """Terms making up at least ``support`` of all occurrences, with their counts.

    Counts are exact: a map-side combined aggregate by term, checkpointed
    (one row per distinct term) so the total and the filter read it without
    recomputing the terms, then a filter against ``support`` times the
    total. Exact counts meet any error bound an approximate count would.
    """
    counts = reliable_checkpoint(
        df.select(F.explode(F.col(terms_col)).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("approx_count"))
    )
    total = counts.agg(F.sum("approx_count").alias("total"))
    threshold = total.select((F.col("total") * F.lit(support)).alias("threshold"))
    return counts.join(F.broadcast(threshold), how="inner", on=F.col("approx_count") >= F.col("threshold")).select(
        "term", "approx_count"
    )


def top_k_per_group(counts: DataFrame, group_cols: list[str], k: int, fanout: int = 64) -> DataFrame:
    """The k rows with the largest ``term_count`` per group, ties by ascending term.

    Two-level: first the top k within each (group, hash-of-term) slice, then
    the top k of those candidates per group, so no task ever sorts more than
    ``fanout * k`` rows of a group however many distinct terms it has.
    """
    order = [F.col("term_count").desc(), F.col("term").asc()]
    slice_id = F.pmod(F.xxhash64("term"), F.lit(fanout))
    local = Window.partitionBy(*group_cols, slice_id).orderBy(*order)
    candidates = counts.withColumn("rank", F.row_number().over(local)).where(F.col("rank") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)


def top_terms_by_label(df: DataFrame, k: int = 20, terms_col: str = "stems") -> DataFrame:
    """The k most frequent terms in rows rated above 3 and in the rest."""
    counts = (
        df.select(binary_label("star_rating").alias("label"), F.explode(F.col(terms_col)).alias("term"))
        .groupBy("label", "term")
        .agg(F.count(F.lit(1)).alias("term_count"))
    )
    return top_k_per_group(counts, ["label"], k).select(
        "label", F.col("rank").cast("int").alias("rank"), "term", "term_count"
    )


def term_buckets(terms: DataFrame, term_col: str = "term", num_features: int = NUM_BUCKETS) -> DataFrame:
    """Add the hashed bucket of each single term, with the same hash as ``hashing_tf``."""
    one = terms.withColumn("_single", F.array(F.col(term_col)))
    hashed = hashing_tf("_single", "_vec", num_features).transform(one)
    return hashed.withColumn("bucket", F.unwrap_udt("_vec").indices[0]).drop("_single", "_vec")


def bucket_collisions(distinct_terms: DataFrame, num_features: int = NUM_BUCKETS) -> DataFrame:
    """Buckets receiving two or more distinct terms, with how many."""
    return (
        term_buckets(distinct_terms, "term", num_features)
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("distinct_terms"))
        .where(F.col("distinct_terms") >= 2)
    )
