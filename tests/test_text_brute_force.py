"""Stem-based reports checked against plain-Python recomputation on the smallest tables."""

import math
from collections import Counter

import pytest

from rateflow.plans import model, text

BUCKETS = 1 << 18


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, as a signed 32-bit integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i : 4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n :]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket(term: str) -> int:
    return murmur3_32(term.encode("utf-8")) % BUCKETS


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def rows(spark, tables):
    collected = text.stemmed_rows(spark, tables).select("review_id", "star_rating", "tokens", "kept", "stems").collect()
    return [(r.review_id, r.star_rating, list(r.tokens), list(r.kept), list(r.stems)) for r in collected]


def test_known_buckets():
    assert [bucket(w) for w in ["good", "product", "a", "love"]] == [113432, 52879, 107107, 186480]


def test_term_document_frequency(spark, tables, rows):
    doc_freq, term_count = Counter(), Counter()
    for *_, stems in rows:
        term_count.update(stems)
        doc_freq.update(set(stems))
    got = {r.term: (r.doc_freq, r.term_count) for r in text.term_document_frequency(spark, tables).collect()}
    assert got == {t: (doc_freq[t], term_count[t]) for t in term_count}


def test_top_terms_by_label(spark, tables, rows):
    counts = {0.0: Counter(), 1.0: Counter()}
    for _, rating, *_, stems in rows:
        counts[1.0 if rating > 3 else 0.0].update(stems)
    expected = []
    for label, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
        expected += [(label, i + 1, t, n) for i, (t, n) in enumerate(ranked)]
    got = [(r.label, r.rank, r.term, r.term_count) for r in text.top_terms_by_label(spark, tables).collect()]
    assert sorted(got) == sorted(expected)


def test_frequent_terms_and_vocabulary(spark, tables, rows):
    term_count = Counter(t for *_, stems in rows for t in stems)
    total = sum(term_count.values())
    got = {r.term: r.approx_count for r in text.frequent_terms_approx(spark, tables).collect()}
    for term, n in term_count.items():
        if n >= 0.001 * total:
            assert abs(got[term] - n) <= 0.0001 * total
        if n < 0.0009 * total:
            assert term not in got
    v = text.vocabulary_size(spark, tables).first()
    assert v.total_tokens == sum(len(r[2]) for r in rows)
    assert v.distinct_tokens == len({t for r in rows for t in r[2]})
    assert v.kept_tokens == sum(len(r[3]) for r in rows)
    assert v.distinct_stems == len(term_count)
    assert v.used_buckets == len({bucket(t) for t in term_count})
    a = text.approx_distinct_terms(spark, tables).first()
    assert abs(a.approx_distinct_tokens - v.distinct_tokens) <= 0.05 * v.distinct_tokens
    assert abs(a.approx_distinct_stems - v.distinct_stems) <= 0.05 * v.distinct_stems


def test_hashed_counts_idf_and_tf_idf(spark, tables, rows):
    expected_counts = Counter()
    doc_freq = Counter()
    for review_id, *_, stems in rows:
        per_row = Counter(bucket(t) for t in stems)
        for b, n in per_row.items():
            expected_counts[(review_id, b, n)] += 1
        doc_freq.update(per_row.keys())
    got = Counter((r.review_id, r.bucket, r.term_count) for r in text.hashed_term_counts(spark, tables).collect())
    assert got == expected_counts
    m = len(rows)
    idf = {r.bucket: (r.doc_freq, r.idf) for r in text.idf_weights(spark, tables).collect()}
    assert {b: d for b, (d, _) in idf.items()} == dict(doc_freq)
    for b, (d, w) in idf.items():
        assert math.isclose(w, math.log((m + 1) / (d + 1)), rel_tol=1e-12, abs_tol=1e-12)
    tfidf = Counter((r.review_id, r.bucket, round(r.tf_idf, 9)) for r in text.tf_idf_vectors(spark, tables).collect())
    expected = Counter()
    for (review_id, b, n), k in expected_counts.items():
        weight = n * math.log((m + 1) / (doc_freq[b] + 1))
        if weight != 0.0:
            expected[(review_id, b, round(weight, 9))] += k
    assert tfidf == expected


def test_bucket_collisions(spark, tables, rows):
    per_bucket = Counter(bucket(t) for t in {t for *_, stems in rows for t in stems})
    got = {r.bucket: r.distinct_terms for r in text.hash_bucket_collisions(spark, tables).collect()}
    assert got == {b: n for b, n in per_bucket.items() if n >= 2}


def test_scores_agree_between_test_split_and_full_scoring(spark, tables):
    test = {(r.review_id, round(r.probability, 12)) for r in model.predict_test_split(spark, tables).collect()}
    every = {(r.review_id, round(r.probability, 12)) for r in model.score_all_reviews(spark, tables).collect()}
    assert test and test <= every
