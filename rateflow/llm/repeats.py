"""Finding the windows of a corpus that may occur twice, without shuffling every window.

A window is a run of ``length`` symbols (words or bytes). Its anchor is the smallest
hash among the shorter runs of ``anchor_length`` symbols in it. Equal windows have
equal anchors, and neighbouring windows mostly share one, so only the anchors, about
one in thirty symbols, are counted. A window whose anchor occurs once is unique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.llm.tables import stored

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
DROPPED_BITS = np.uint64(16)  # of anchors, which keeps shuffled rows small; texts that share one by chance are told apart later


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, BASE, dtype=np.uint64)
    down = np.full(size, pow(BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    up, down = _powers(1 << max(10, (n - 1).bit_length()))
    return up[:n], down[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of each value (an invertible mixing step)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def range_hashes(symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of ``symbols[start:stop]``, from one running sum."""
    up, down = powers(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(symbols * up[: len(symbols)], out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * down[starts])


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """The Rabin-Karp hash of every run of ``length`` symbols."""
    starts = np.arange(max(0, len(symbols) - length + 1))
    return range_hashes(symbols, starts, starts + length)


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every ``width`` consecutive values."""
    n, have = len(values) - width + 1, 1
    while 2 * have <= width:
        values = pick(values[:-have], values[have:])
        have *= 2
    return pick(values[:n], values[width - have : width - have + n])


@dataclass(frozen=True)
class Windows:
    """How texts are read: ``symbols`` turns one into hashed symbols."""

    symbols: Callable[[bytes], np.ndarray]
    length: int
    anchor_length: int

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """(the anchor of every window, every place's hash that is the anchor of a window)."""
        symbols = self.symbols(text)
        if len(symbols) < self.length:
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        hashes = window_hashes(symbols, self.anchor_length) >> DROPPED_BITS
        width = self.length - self.anchor_length + 1
        of_window = sliding(np.minimum, hashes, width)
        edge = np.zeros(width - 1, dtype=np.uint64)
        highest = sliding(np.maximum, np.concatenate([edge, of_window, edge]), width)
        return of_window, hashes[hashes == highest]


def is_among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which values are in ``wanted``."""
    if not len(wanted):
        return np.zeros(len(values), dtype=bool)
    wanted = np.sort(wanted)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def with_shared_anchors(docs: DataFrame, windows: Windows, many: int | None = None, keep: bool = True) -> DataFrame:
    """Documents (doc_id, text) with ``shared``: their anchors that occur at least twice in the corpus.

    ``shared`` is null where there are none. With ``many``, ``frequent`` holds those of
    them that occur more often than that. Anchors are needed twice; unless they are to be
    kept on disk (``keep``), they are found anew.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [windows.anchors(t.as_py())[1].view(np.int64) for t in batch.column("text").cast(pa.binary())]
            offsets = pa.array(np.cumsum([0] + [len(x) for x in found]), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *found])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "anchors"])

    listed = docs.mapInArrow(anchors, "doc_id long, anchors array<long>")
    if keep:
        listed = stored(listed, "anchors")
    repeated = listed.select(F.explode("anchors").alias("anchor")).groupBy("anchor").count().where("count > 1")
    lists = [F.collect_list("anchor").alias("shared")]
    if many is not None:
        lists.append(F.collect_list(F.when(F.col("count") > many, F.col("anchor"))).alias("frequent"))
    shared = (
        listed.select("doc_id", F.explode(F.array_distinct("anchors")).alias("anchor"))
        .join(repeated, "anchor")
        .groupBy("doc_id")
        .agg(*lists)
    )
    return docs.join(shared, "doc_id", "left")


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window of ``length`` that begins at one of ``starts``."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0


def runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and stop of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]
