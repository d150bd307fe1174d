"""Text functions and features on small hand-built rows."""

import math

import pytest
from pyspark.sql import functions as F

from rateflow.functions.stemmer import stem
from rateflow.functions.text import clean_body, tokens, word_count
from rateflow.operators import text_features as tf

STEMS = {
    "caresses": "caress", "ties": "tie", "cries": "cri", "gas": "gas", "gaps": "gap",
    "agreed": "agre", "hopping": "hop", "hoping": "hope", "cry": "cri", "say": "say",
    "consignment": "consign", "consistency": "consist", "generously": "generous",
    "relational": "relat", "skies": "sky", "dying": "die", "news": "news", "succeed": "succeed",
    "generate": "generat", "happy": "happi", "electricity": "electr", "organization": "organ",
    "hopeful": "hope", "owed": "owe", "feed": "feed", "bled": "bled", "1234": "1234",
}


@pytest.mark.parametrize("word,expected", sorted(STEMS.items()))
def test_porter2_stems(word, expected):
    assert stem(word) == expected


# (input, clean, words, tokens after stop words)
TEXT_CASES = [
    (None, None, None, []),
    ("", None, None, []),
    ("\U0001F600\U0001F600", "", 1, []),
    ("Café GREAT!", "caf great", 2, ["caf", "great"]),
    ("I don't like it", "i dont like it", 4, ["dont", "like"]),
    ("not good, not good", "not good not good", 4, ["good", "good"]),
    ("good.bad", "goodbad", 1, ["goodbad"]),
    ("ok - fine", "ok  fine", 3, ["ok", "fine"]),
    ("x`y_z", "x`yz", 1, ["x", "yz"]),
    ("one\ntwo", "one\ntwo", 1, ["one", "two"]),
]

STOP_WORDS = ["i", "it", "not", "no", "nor", "don't", "a", "the"]


def test_clean_count_tokenize(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(TEXT_CASES)], "id int, body string")
    out = (
        df.select("id", clean_body("body").alias("clean"))
        .select("id", "clean", word_count("clean").alias("words"), tokens("clean").alias("tokens"))
    )
    out = tf.remove_stop_words(out, STOP_WORDS, "tokens", "kept")
    got = {r.id: (r.clean, r.words, r.kept) for r in out.collect()}
    for i, (_, clean, words, kept) in enumerate(TEXT_CASES):
        assert got[i] == (clean, words, kept), TEXT_CASES[i]


def test_hash_buckets(spark):
    terms = spark.createDataFrame([("good",), ("product",), ("a",), ("love",)], "term string")
    got = {r.term: r.bucket for r in tf.term_buckets(terms).collect()}
    assert got == {"good": 113432, "product": 52879, "a": 107107, "love": 186480}


def test_idf_example(spark):
    docs = spark.createDataFrame(
        [("r1", ["good", "good", "a"]), ("r2", ["a"]), ("r3", ["a", "love"]), ("r4", [])],
        "review_id string, stems array<string>",
    ).where(F.col("review_id") != "r4")
    counts = tf.hashed_term_counts(docs)
    weights = {r.bucket: r.idf for r in tf.idf_weights(counts, 3).collect()}
    # good and love each occur in one of three rows: ln(4 / 2); a is in all rows.
    assert math.isclose(weights[113432], 0.693147, abs_tol=1e-6)
    assert math.isclose(weights[186480], 0.693147, abs_tol=1e-6)
    assert weights[107107] == 0.0
    tfidf = {(r.review_id, r.bucket): r.tf_idf for r in tf.tf_idf(counts, tf.idf_weights(counts, 3)).collect()}
    assert math.isclose(tfidf[("r1", 113432)], 1.386294, abs_tol=1e-6)
    assert math.isclose(tfidf[("r3", 186480)], 0.693147, abs_tol=1e-6)
    assert ("r2", 107107) not in tfidf


def test_term_frequencies_count_repeated_rows(spark):
    docs = spark.createDataFrame(
        [(["b", "a", "b"],), (["b", "a", "b"],), (["c"],), ([],)], "stems array<string>"
    )
    got = {r.term: (r.doc_freq, r.term_count) for r in tf.term_document_frequency(docs).collect()}
    assert got == {"a": (2, 2), "b": (2, 4), "c": (1, 1)}


def test_top_k_breaks_ties_by_term(spark):
    rows = [(1.0, t, c) for t, c in [("x", 5), ("b", 3), ("a", 3), ("c", 1)]] + [(0.0, "z", 2)]
    counts = spark.createDataFrame(rows, "label double, term string, term_count bigint")
    got = [(r.label, r.rank, r.term) for r in tf.top_k_per_group(counts, ["label"], 3, fanout=2).orderBy("label", "rank").collect()]
    assert got == [(0.0, 1, "z"), (1.0, 1, "x"), (1.0, 2, "a"), (1.0, 3, "b")]


def test_stemming_on_spark_matches_python(spark):
    rows = [(list(STEMS),), ([],), (None,)]
    df = spark.createDataFrame(rows, "kept array<string>")
    out = tf.stem_tokens(df).collect()
    assert out[0].stems == [STEMS[w] for w in STEMS]
    assert out[1].stems == []
    assert out[2].stems is None
