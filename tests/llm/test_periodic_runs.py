"""Runs of words against a brute-force search."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rateflow.llm.periodic_runs import lyndon_lengths, periodic_runs, runs_of, word_runs


def all_runs(words, shortest: int) -> list[tuple[int, int, int]]:
    """(start, period, length) of every run, from the definition."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            if stop - start >= period and stop + period - start >= shortest:
                found.setdefault((start, stop + period - start), period)  # the smallest period comes first
            start = stop + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def longest_lyndon_word(symbols, i: int) -> int:
    best = 1
    for stop in range(i + 1, len(symbols) + 1):
        word = symbols[i:stop]
        if all(word < word[k:] for k in range(1, len(word))):
            best = stop - i
    return best


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=24))
def test_lyndon_lengths(symbols):
    symbols = np.unique(symbols, return_inverse=True)[1].tolist()
    assert lyndon_lengths(symbols) == [longest_lyndon_word(symbols, i) for i in range(len(symbols))]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=2, max_size=60), st.integers(2, 13))
def test_runs(symbols, shortest):
    dense = np.unique(symbols, return_inverse=True)[1]
    expected = all_runs(symbols, shortest)
    assert [tuple(row) for row in runs_of(dense, shortest)] == expected
    assert [tuple(row) for row in word_runs([b"%d" % s for s in symbols], shortest)] == expected


def made_up_texts() -> list[str | None]:
    """Invented texts: prose, passages repeated in turn, nested repetition and odd cases."""
    draw = random.Random(3)
    prose = lambda n: [draw.choice("abcdefghij") * draw.randint(1, 3) for _ in range(n)]
    texts = [" ".join(prose(40) + prose(p) * k + prose(10)) for p, k in [(1, 30), (5, 3), (7, 2), (3, 9), (6, 2)]]
    nested = (prose(4) * 4 + prose(3)) * 3
    texts += [" \n".join(nested), None, "", " \t ", "one", "é ü\x0bß " * 9, "x " * 11, "x " * 12, " ".join(prose(3000) * 2)]
    return texts


def test_documents(spark):
    texts = made_up_texts()
    rows = [(i, text, 1, "x") for i, text in enumerate(texts)] + [(0, texts[0], 2, None), (None, "x " * 30, 3, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, period int, runs string").repartition(3)
    found = periodic_runs(docs).collect()
    assert sorted(row.doc_id for row in found) == sorted([0, *range(len(texts))])
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        expected = all_runs(words, 12)
        gone = {i for start, period, length in expected for i in range(start + period, start + length)}
        assert [(r.start, r.period, r.length) for r in row.runs] == expected
        assert row.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert row.n_words == len(words)
    assert periodic_runs(docs.where("false")).count() == 0
