"""Runs: stretches of a text that repeat one passage of words over and over.

Every run holds a Lyndon word as long as its period: a word smaller than each of its own
endings, in one of two opposite orders of the words. So the longest Lyndon word from each
place, in both orders, gives every candidate; comparing the text with itself, shifted by
that length, tells how far the repetition reaches to either side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rateflow.llm.repeats import covered, runs
from rateflow.llm.tables import id_and_text

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """The length of the longest Lyndon word from each place, by the grouping phase of Baier's suffix sorter.

    ``symbols`` are numbers from 0 without gaps. Places stand in groups, ordered like the
    Lyndon words known to start there: at first single symbols. The highest group is taken
    each time; its word is final. It also prolongs the word of the nearest place further
    left that still waits, once for each of the group's places that lead there, and places
    with the same longer word form a new group just above their old one.
    """
    kinds = max(symbols) + 1
    group_of = list(symbols)
    members: list[list[int]] = [[] for _ in range(kinds)]
    for place, symbol in enumerate(symbols):
        members[symbol].append(place)
    length = [1] * kinds
    above, below = list(range(1, kinds + 1)), list(range(-1, kinds - 1))
    waiting = list(range(len(symbols) + 1))  # place + 1 while it waits, later a link to the left; 0 ends the way
    found = [0] * len(symbols)
    group = kinds - 1
    while group >= 0:
        places = [place for place in members[group] if group_of[place] == group]
        members[group] = []
        for place in places:
            found[place] = length[group]
            waiting[place + 1] = place
        prolonged: dict[int, int] = {}
        for place in places:
            while waiting[place] != place:
                waiting[place] = place = waiting[waiting[place]]
            if place:
                prolonged[place - 1] = prolonged.get(place - 1, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for place, times in prolonged.items():
            moved.setdefault((times, group_of[place]), []).append(place)
        for times, old in sorted(moved, reverse=True):
            new = len(length)
            length.append(length[old] + times * length[group])
            members.append(moved[times, old])
            for place in moved[times, old]:
                group_of[place] = new
            above.append(above[old])
            below.append(old)
            below[above[old]] = above[old] = new
        group = below[group]
    return found


def numbered(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number for each pair of numbers, equal for equal pairs."""
    pairs = left.astype(np.int64) << 32 | right
    return np.unique(pairs, return_inverse=True)[1].astype(np.int32)


def block_numbers(symbols: np.ndarray, longest: int) -> list[np.ndarray]:
    """For blocks of 1, 2, 4... symbols, up to ``longest``: a number from each place, equal for equal blocks."""
    levels = [symbols.astype(np.int32)]
    while 2 << (len(levels) - 1) <= longest:
        size = 1 << (len(levels) - 1)
        levels.append(numbered(levels[-1][:-size], levels[-1][size:]))
    return levels


def agreement(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many symbols from each place ``a`` on equal those from ``b`` on; or those just before them.

    ``a`` lies left of ``b``.
    """
    common = np.zeros(len(a), dtype=np.int64)
    for level in reversed(range(len(levels))):
        size, block = 1 << level, levels[level]
        x, y = (a - common - size, b - common - size) if backwards else (a + common, b + common)
        inside = np.flatnonzero((x >= 0) & (y < len(block)))
        common[inside[block[x[inside]] == block[y[inside]]]] += size
    return common


def runs_of(symbols: np.ndarray, shortest: int) -> np.ndarray:
    """All runs of at least ``shortest`` symbols as rows (start, period, length), by start, then period."""
    levels = block_numbers(symbols, len(symbols))
    found = []
    for order in (symbols, symbols.max() - symbols):
        period = np.array(lyndon_lengths(order.tolist()), dtype=np.int64)
        a = np.flatnonzero(np.arange(len(symbols)) + period < len(symbols))
        period = period[a]
        start = a - agreement(levels, a, a + period, backwards=True)
        length = a + period + agreement(levels, a, a + period) - start
        long = length >= np.maximum(shortest, 2 * period)
        found.append(np.stack([start, period, length], axis=1)[long])
    return np.unique(np.concatenate(found), axis=0)


def word_runs(words: list[bytes], shortest: int) -> np.ndarray:
    """The runs of a list of words, see ``runs_of``.

    A run of ``shortest`` words or more repeats each block of half as many words. So only
    the stretches made of blocks that occur twice are searched, joined by symbols that
    occur nowhere else; that finds the same runs.
    """
    none, half = np.zeros((0, 3), dtype=np.int64), (shortest + 1) // 2
    if len(words) < shortest:
        return none
    known: dict[bytes, int] = {}
    symbols = np.array([known.setdefault(word, len(known)) for word in words])
    if len(known) > len(words) - half:
        return none
    level = block_numbers(symbols, half)[-1]
    rest = half - (len(symbols) - len(level) + 1)
    blocks = numbered(level[: len(level) - rest], level[rest:])
    repeated = covered(np.flatnonzero(np.bincount(blocks)[blocks] > 1), half, len(words))
    stretches = [(a, b) for a, b in zip(*runs(repeated)) if b - a >= shortest]
    if not stretches:
        return none
    parts, places = [], []
    for i, (a, b) in enumerate(stretches):
        parts += [symbols[a:b], [len(known) + i]]
        places.append(np.arange(a, b + 1))
    joined = np.unique(np.concatenate(parts), return_inverse=True)[1]
    found = runs_of(joined, shortest)
    found[:, 0] = np.concatenate(places)[found[:, 0]]
    return found


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 12) -> DataFrame:
    """Find the runs of each text and the text with one turn of each.

    A run is a stretch of at least ``shortest`` words, and of at least two periods, in which
    every word equals the one a period later; its period is the smallest, and no word next
    to it would continue it. Returns one row per document: doc_id, n_words, runs (start,
    length and period in words, by start, then period) and collapsed_text: the words joined
    by one space, without those that some run holds after its first period. Null, empty and
    short texts have no runs; repeated rows are reported each. Rows without an id are left out.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, tables, texts = [], [np.zeros((0, 3), dtype=np.int64)], []
            for text in batch.column("text").cast(pa.binary()):
                words = text.as_py().split()
                table = word_runs(words, shortest)
                if len(table):
                    start, period, length = table.T
                    dropped = covered(start + period, length - period, len(words))
                    texts.append(b" ".join([words[i] for i in np.flatnonzero(~dropped)]))
                else:
                    texts.append(b" ".join(words))
                counts.append(len(words))
                tables.append(table)
            start, period, length = (pa.array(column) for column in np.concatenate(tables).T)
            offsets = pa.array(np.cumsum([len(table) for table in tables]), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([start, length, period], fields=list(RUN_TYPE)))
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), lists, pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed_text"])

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
    return id_and_text(docs, id_col, text_col).mapInArrow(found, schema)
