"""Training sequences with little padding, planned as a cutting-stock problem.

Every document is cut into pieces that depend on its own length only: full
sequences, then half a sequence if the rest is longer, then what is left. Pieces of
(nearly) one length are interchangeable, so how to combine them is a linear program
over patterns: ways to fill a sequence with lengths. Column generation solves it
from the histogram of lengths alone, whatever the number of documents. Rounded
patterns then take the pieces of each length by rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateflow.llm.tables import id_and_text, stored
from rateflow.llm.token_ids import documents_as_ids

SEQUENCE_TOKENS = 1024
UNIT = 4  # lengths are planned in steps of so many tokens


def cuts(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document."""
    pieces = [(s, capacity) for s in range(0, n_tokens - capacity + 1, capacity)]
    start = len(pieces) * capacity
    if n_tokens - start > capacity // 2:
        pieces.append((start, capacity // 2))
        start += capacity // 2
    return pieces + ([(start, n_tokens - start)] if n_tokens > start else [])


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """All pieces of all documents: doc_id, start, length, ids_crc32, doc_tokens."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)
        rows: list[tuple] = []
        for doc_id, ids in documents_as_ids(batches, tokenizer_file):
            n = len(ids)
            rows += [(doc_id, s, k, zlib.crc32(ids[s : s + k]), n) for s, k in cuts(n, capacity)]
            if len(rows) >= 10_000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.mapInArrow(pieces, schema)


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: how often to take each size, within ``capacity``, for the highest value."""
    best = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fitting = int(np.searchsorted(sizes, room, side="right"))
        best[room], taken[room] = best[room - 1], -1
        if fitting:
            options = best[room - sizes[:fitting]] + values[:fitting]
            k = int(options.argmax())
            if options[k] > best[room] + 1e-12:
                best[room], taken[room] = options[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return float(best[capacity]), pattern


def plan_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 5e-4) -> list[tuple[dict, int]]:
    """Patterns and how often to use each, so that every size is used ``demand`` times.

    Solves the linear program by column generation: its dual prices tell what a piece
    of each size is worth, and the best-paying pattern enters until the bound is within
    ``gap``. Patterns are then rounded down, and the few pieces left over are placed
    first-fit, longest first.
    """
    m = len(sizes)
    columns = np.diag(np.floor(capacity / sizes))
    inverse = np.diag(1 / np.diag(columns))
    amount = inverse @ demand
    for _ in range(50 * m):
        prices = inverse.sum(axis=0)
        worth, pattern = best_pattern(np.maximum(prices, 0), sizes, capacity)
        if worth <= 1 + gap:
            break
        change = inverse @ pattern
        ratios = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratios.argmin())
        columns[:, leaving] = pattern
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
        step = ratios[leaving]
        amount = np.maximum(amount - step * change, 0)
        amount[leaving] = step
    plan, left = [], demand.astype(np.int64).copy()
    for k in np.argsort(-amount):
        used = columns[:, k].astype(np.int64)
        times = min(int(amount[k] + 1e-6), int((left[used > 0] // used[used > 0]).min(initial=1 << 62)))
        if times > 0:
            plan.append(({int(i): int(used[i]) for i in np.flatnonzero(used)}, times))
            left -= times * used
    bins: list[tuple[int, dict]] = []
    for i in np.flatnonzero(left)[::-1]:
        for _ in range(int(left[i])):
            k = next((k for k, (room, _) in enumerate(bins) if room >= sizes[i]), None)
            if k is None:
                bins.append((capacity, {}))
                k = len(bins) - 1
            room, held = bins[k]
            held[int(i)] = held.get(int(i), 0) + 1
            bins[k] = (room - int(sizes[i]), held)
    return plan + [(held, 1) for _, held in bins]


def ranked(pieces: DataFrame, rows_per_slice: int = 100_000) -> DataFrame:
    """Number the pieces of each ``size`` from 0 (``rank``), longest first within a slice.

    A size can hold a third of all pieces, so each is numbered in slices by document,
    and slices start where the ones before them end.
    """
    slices = max(1, pieces.count() // rows_per_slice)
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "start"), F.lit(slices)))
    ahead = Window.partitionBy("size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy("size", "slice")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("size", "slice", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("before"))
    )
    order = Window.partitionBy("size", "slice").orderBy(F.desc("length"), "doc_id", "start")
    return (
        sliced.withColumn("rank", F.row_number().over(order) - 1)
        .join(offsets, ["size", "slice"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .drop("slice", "before")
    )


def sequence_of(plan: list[tuple[dict, int]], sizes: np.ndarray) -> Column:
    """The sequence of the piece with a given ``size`` and ``rank``, by the plan's patterns in turn."""
    first_of, taken = {int(s): [] for s in sizes}, {int(s): 0 for s in sizes}
    sequence = 0
    for pattern, times in plan:
        for i, each in pattern.items():
            size = int(sizes[i])
            first_of[size].append((taken[size], each, sequence))
            taken[size] += each * times
        sequence += times
    tables = {s: tuple(np.array(c, dtype=np.int64) for c in zip(*rows)) for s, rows in first_of.items()}

    @F.pandas_udf("long")
    def place(size: pd.Series, rank: pd.Series) -> pd.Series:
        out = np.empty(len(size), dtype=np.int64)
        size, rank = size.to_numpy(), rank.to_numpy()
        for s in np.unique(size):
            ranks, each, sequences = tables[int(s)]
            mine = size == s
            k = np.searchsorted(ranks, rank[mine], side="right") - 1
            out[mine] = sequences[k] + (rank[mine] - ranks[k]) // each[k]
        return pd.Series(out)

    return place("size", "rank")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, start (ids of its document before it), length,
    ids_crc32, doc_tokens, sequence_id and offset (its place in the sequence; pieces
    follow each other without gaps). A document's ids end with the end id, so a null
    or empty text is one token. An empty table gives an empty result.
    """
    pieces = stored(token_pieces(id_and_text(docs, id_col, text_col), tokenizer_file, capacity), "pieces")
    pieces = pieces.withColumn("size", F.ceil(F.col("length") / UNIT).cast("int"))
    histogram = pieces.groupBy("size").count().orderBy("size").collect()  # at most capacity / UNIT rows
    if not histogram:
        return pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).drop("size")
    sizes = np.array([r["size"] for r in histogram])
    plan = plan_patterns(sizes, np.array([r["count"] for r in histogram], dtype=float), capacity // UNIT)
    placed = ranked(pieces).withColumn("sequence_id", sequence_of(plan, sizes))
    before = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("length"), "doc_id", "start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return placed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
    )
