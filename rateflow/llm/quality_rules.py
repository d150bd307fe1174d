"""Quality rules: measures of one text, and lines that recur across a host's documents.

Everything here is built-in column expressions, so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateflow.llm.tables import id_and_text, let, stored

WHITE = " \t\n\x0b\f\r"  # the characters that part words
SYMBOLS = r"[#*$%&|<>]"


def words_of(text: Column) -> Column:
    """Words between white space. Splitting on one plain character avoids regular expressions."""
    for other in WHITE[1:]:
        text = F.replace(text, F.lit(other), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def covered_words(starts: Column) -> Column:
    """Words covered by 3-word windows that begin at ``starts`` (ascending)."""
    new = F.transform(
        starts, lambda s, i: F.when(i == 0, 3).otherwise(F.least(F.lit(3), s - F.get(starts, i - 1)))
    )
    return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)


def places_of(wanted: Column, values: Column) -> Column:
    """The positions in ``values`` whose value is among ``wanted``, ascending.

    ``wanted`` is dealt into about sqrt(n) short lists first, so a very long text
    costs far less than the square of its length.
    """

    def places(lists: Column) -> Column:
        deal = lambda b: F.filter(wanted, lambda h: F.pmod(h, lists) == b)
        return let(F.transform(F.sequence(F.lit(0), lists - 1), deal), lambda table: found(table, lists))

    def found(table: Column, lists: Column) -> Column:
        is_wanted = lambda h: F.array_contains(F.get(table, F.pmod(h, lists).cast("int")), h)
        marked = F.transform(values, lambda h, i: F.when(is_wanted(h), i))
        return F.array_compact(marked)

    return let(F.ceil(F.sqrt(F.size(values))).cast("int"), places)


def text_measures(texts: DataFrame) -> DataFrame:
    """Measures of each text: doc_id, chars, and

    n_words and word_chars (their characters), n_symbols (symbol characters),
    n_dup_lines (lines with a word that equal an earlier one) and n_repeat_words
    (words in 3-word windows that occur at least twice; windows are compared by
    64-bit hashes). Later columns build on earlier ones, so each is computed once.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    triple = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    windows = F.when(F.size("words") >= 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), triple))
    repeated = F.array_distinct(F.filter("sorted", lambda h, i: (i > 0) & (h == F.get("sorted", i - 1))))
    return (
        texts.select(
            "doc_id",
            F.length("text").alias("chars"),
            F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            words_of(F.col("text")).alias("words"),
        )
        .withColumn("windows", F.coalesce(windows, F.array().cast("array<long>")))
        .withColumn("sorted", F.sort_array("windows"))
        .withColumn("repeated", repeated)
        .select(
            "doc_id",
            "chars",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            "n_symbols",
            "n_dup_lines",
            F.when(F.size("repeated") == 0, 0)
            .otherwise(let(places_of(F.col("repeated"), F.col("windows")), covered_words))
            .cast("long")
            .alias("n_repeat_words"),
        )
    )


def host_lines(docs: DataFrame) -> DataFrame:
    """Each document's normalised lines (lower case, trimmed, not empty) as hashes:
    doc_id, host, place (from 0, empty lines counted), line, chars."""
    return (
        docs.select("doc_id", "host", F.posexplode(F.split(F.lower("text"), "\n")).alias("place", "line"))
        .select("doc_id", "host", "place", F.btrim("line", F.lit(WHITE)).alias("line"))
        .where("line != ''")
        .select("doc_id", "host", "place", F.xxhash64("line").alias("line"), F.length("line").alias("chars"))
    )


def without_lines(text: Column, places: Column) -> Column:
    """``text`` without its lines at ``places`` (ascending, from 0)."""

    def stretches(lines: Column) -> Column:
        def between(ends: Column) -> Column:
            start = lambda i: F.when(i == 0, 0).otherwise(F.get(ends, i - 1) + 1)
            return F.transform(ends, lambda end, i: F.slice(lines, start(i) + 1, end - start(i)))

        return let(F.concat(places, F.array(F.size(lines))), between)

    return F.array_join(F.flatten(let(F.split(text, "\n"), stretches)), "\n")


def frequent_lines(docs: DataFrame, max_share: float, min_documents: int) -> DataFrame:
    """Lines above their host's limit: (host, line).

    The limit is ``max_share`` of the host's distinct documents, at least
    ``min_documents``. Copies of a document count once, so a page that was crawled
    a thousand times doesn't condemn its own lines.
    """
    hashed = docs.select("host", F.xxhash64("text").alias("content"), "text")
    contents = hashed.select("host", "content").distinct()
    limits = contents.groupBy("host").agg(
        F.greatest(F.lit(min_documents), F.floor(F.count(F.lit(1)) * max_share)).alias("limit")
    )
    lines = host_lines(hashed.select(F.col("content").alias("doc_id"), "host", "text"))
    counts = lines.select("host", "line", "doc_id").distinct().groupBy("host", "line").count()
    return counts.join(limits, "host").where("count > limit").select("host", "line")


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_share: float = 0.1,
    min_documents: int = 20,
    max_removed_percent: int = 50,
) -> DataFrame:
    """Judge every document: one row each with its measures, base_failed, kept and kept_text.

    A document fails the base rules with fewer than ``min_words`` words or more
    than ``max_repeat_percent`` % of them in repeated 3-word windows. Of the others,
    one is rejected if lines above its host's limit (``frequent_lines``) make up
    more than ``max_removed_percent`` % of its characters. ``removed_chars`` says how
    many those are, and ``kept_text`` is the text without them. A null text has no words
    and reads as empty; documents without a host share one.
    """
    texts = id_and_text(docs, id_col, text_col)
    hosted = docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        F.coalesce(docs[host_col].cast("string"), F.lit("")).alias("host"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
    ).where("doc_id IS NOT NULL")
    removed = (
        host_lines(hosted)
        .join(frequent_lines(hosted, max_share, min_documents), ["host", "line"], "left_semi")
        .groupBy("doc_id")
        .agg(F.sum("chars").alias("removed_chars"), F.sort_array(F.collect_list("place")).alias("places"))
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    depleted = 100 * F.col("removed_chars") > max_removed_percent * F.col("chars")
    rest = F.when(F.col("places").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("places")))
    return (
        # Stored, as a filter on the verdict would otherwise repeat the measures inside itself.
        stored(text_measures(texts), "measures")
        .join(removed, "doc_id", "left")
        .withColumn("removed_chars", F.coalesce("removed_chars", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~depleted)
        .join(texts, "doc_id")
        .withColumn("kept_text", rest)
        .drop("chars", "places", "text")
    )
