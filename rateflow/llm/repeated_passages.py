"""Passages that occur more than once: every window of so many words is hashed and counted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.llm.repeats import Windows, covered, is_among, range_hashes, runs, window_hashes, with_shared_anchors
from rateflow.llm.tables import id_and_text

WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 64, 256, dtype=np.uint64)


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    return runs(~WHITE[np.frombuffer(text, dtype=np.uint8)])


def word_hashes(text: bytes) -> np.ndarray:
    return range_hashes(BYTE_VALUES[np.frombuffer(text, dtype=np.uint8)], *word_bounds(text))


def without_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = 35
) -> DataFrame:
    """Remove every word in a window of ``window_words`` words that occurs anywhere else too.

    Windows are judged on the input and lie within one document. Returns one row per
    document: doc_id, n_words, n_removed, kept_text (the other words, joined by one
    space) and removed (start and stop of each maximal removed run, in words). Null,
    empty and short texts lose nothing.
    """
    windows = Windows(word_hashes, window_words, anchor_length=8 if window_words > 15 else 1)

    def possible(text: bytes, shared) -> np.ndarray:
        return np.flatnonzero(is_among(windows.anchors(text)[0], np.array(shared or [], dtype=np.int64).view(np.uint64)))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, shared in zip(*(c.to_pylist() for c in batch.columns)):
                if shared:
                    starts = possible(text.encode(), shared)
                    hashes = window_hashes(word_hashes(text.encode()), window_words)[starts].view(np.int64)
                    columns = [pa.array(hashes), pa.array(np.full(len(starts), doc_id)), pa.array(starts, pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, ["window", "doc_id", "start"])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_words", "n_removed", "kept_text", "removed"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int32()))]
        for batch in batches:
            rows = []
            for doc_id, text, shared, unique in zip(*(c.to_pylist() for c in batch.columns)):
                words = text.encode().split()
                gone = np.zeros(len(words), dtype=bool)
                if shared:
                    starts = np.setdiff1d(possible(text.encode(), shared), np.array(unique or [], dtype=np.int64))
                    gone = covered(starts, window_words, len(words))
                kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g]) if gone.any() else b" ".join(words)
                rows.append((doc_id, len(words), int(gone.sum()), kept.decode(), np.stack(runs(gone), axis=1).tolist()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    marked = with_shared_anchors(id_and_text(docs, id_col, text_col), windows)
    counted = (
        marked.mapInArrow(hashed, "window long, doc_id long, start int")
        .groupBy("window")
        .agg(F.count(F.lit(1)).alias("times"), F.min("doc_id").alias("doc_id"), F.min("start").alias("start"))
    )
    # A window counted once has just one place, so its minima are that place.
    unique = counted.where("times = 1").groupBy("doc_id").agg(F.collect_list("start").alias("unique"))
    return marked.join(unique, "doc_id", "left").mapInArrow(
        cleaned, "doc_id long, n_words long, n_removed long, kept_text string, removed array<array<int>>"
    )
