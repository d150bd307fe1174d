"""Long byte strings that occur earlier in the corpus, found in suffix order.

Only texts around anchors that occur twice can hold repeated strings. Equal stretches
are combined first; the suffixes of the distinct ones are then sorted, which brings
equal strings together, and the first place of each string keeps it. The stretches of a
frequent anchor (that of a common line, say) are dealt over many tasks; each sorts its
share, and the shares are then merged by a digest of 128 bits of each string.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rateflow.llm.repeated_passages import BYTE_VALUES
from rateflow.llm.repeats import Windows, covered, is_among, runs, with_shared_anchors
from rateflow.llm.suffix_order import sort_distinct
from rateflow.llm.tables import id_and_text

LONGEST_STRETCH = 256  # windows
MANY_STRETCHES = 1000  # of one anchor; so many are sorted at once
PLACE = "<qi"  # a packed place is shorter than a digest, so never equal to one
COMBINED_BYTES = 32_000_000  # of stretches, before they are sent on


def byte_symbols(text: bytes) -> np.ndarray:
    return BYTE_VALUES[np.frombuffer(text, dtype=np.uint8)]


def suffixes_of(stretches: list[tuple[bytes, int, int]], length: int) -> list[tuple[bytes, tuple[int, int]]]:
    """Every string of ``length`` bytes in ``stretches``, with its place (doc_id, start)."""
    return [
        (text[k : k + length], (doc_id, start + k))
        for text, doc_id, start in stretches
        for k in range(len(text) - length + 1)
    ]


def distinct_suffixes(stretches: list[tuple[bytes, int, int]], length: int) -> list[tuple[bytes, tuple[int, int]]]:
    """Every distinct string of ``length`` bytes in ``stretches``, with its first place.

    A string whose hash occurs once occurs once itself; only the others are sorted.
    """
    strings = suffixes_of(stretches, length)
    hashes = [hash(string) for string, _ in strings]
    counts = Counter(hashes)
    alone = [x for x, h in zip(strings, hashes) if counts[h] == 1]
    return alone + sort_distinct([x for x, h in zip(strings, hashes) if counts[h] > 1])


def first_places(stretches: list[tuple[bytes, int, int]], length: int) -> list[tuple[int, int, int]]:
    """Places that are the first of their string of ``length`` bytes, as (doc_id, start, how many in a row).

    ``stretches`` are distinct texts with their first place.
    """
    if len(stretches) == 1:
        text, doc_id, start = stretches[0]
        n = len(text) - length + 1
        if n == 1 or len({text[k : k + length] for k in range(n)}) == n:
            return [(doc_id, start, n)]
    out: list[tuple[int, int, int]] = []
    for doc_id, start in sorted(place for _, place in distinct_suffixes(stretches, length)):
        if out and out[-1][0] == doc_id and out[-1][1] + out[-1][2] == start:
            out[-1] = (doc_id, out[-1][1], out[-1][2] + 1)
        else:
            out.append((doc_id, start, 1))
    return out


def in_shares(
    rows: Iterable[tuple[int, bool, bytes, int, int]], many: int
) -> Iterator[tuple[bool, list[tuple[bytes, int, int]]]]:
    """(frequent, stretches) for each anchor of (anchor, frequent, stretch, doc_id, start) rows sorted by anchor.

    A frequent anchor comes in several shares of at most ``many`` stretches.
    """
    current, share = (None, False), []
    for anchor, frequent, stretch, doc_id, start in rows:
        if share and (anchor != current[0] or frequent and len(share) >= many):
            yield current[1], share
            share = []
        current = anchor, frequent
        share.append((stretch, doc_id, start))
    if share:
        yield current[1], share


def without_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100, many: int = MANY_STRETCHES
) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or sooner in the same one. Strings
    are judged on the input and lie within one document. Returns one row per document:
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept_bytes. Null,
    empty and short texts lose nothing. Anchors that occur more than ``many`` times are
    sorted in shares of at most so many stretches.
    """
    windows = Windows(byte_symbols, length, anchor_length=max(1, length // 5))

    def anchors_of(text: bytes, shared) -> tuple[np.ndarray, np.ndarray]:
        anchors = windows.anchors(text)[0]
        return anchors, is_among(anchors, np.array(shared, dtype=np.int64).view(np.uint64))

    def rows_of_stretches(found: dict[tuple[int, bool, bytes], tuple[int, int]]) -> pa.RecordBatch:
        rows = [(*key, *place) for key, place in found.items()]
        types = (pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["anchor", "frequent", "stretch", "doc_id", "start"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The stretches around shared anchors, equal ones combined while they fit in memory."""
        found, held = {}, 0
        for batch in batches:
            for doc_id, text, shared, frequent in zip(*(c.to_pylist() for c in batch.columns)):
                if shared:
                    text, frequent = text.encode(), set(frequent)
                    anchors, possible = anchors_of(text, shared)
                    new = np.concatenate([[True], anchors[1:] != anchors[:-1]])
                    starts = np.flatnonzero(new)
                    stops = np.append(starts[1:], len(anchors))
                    cut = [(a, min(a + LONGEST_STRETCH, e)) for s, e in zip(starts[possible[starts]], stops[possible[starts]]) for a in range(s, e, LONGEST_STRETCH)]
                    keys = anchors.view(np.int64)[[a for a, _ in cut]].tolist()
                    for key, (a, e) in zip(keys, cut):
                        stretch, place = (key, key in frequent, text[a : e + length - 1]), (doc_id, int(a))
                        known = found.get(stretch)
                        if known is None:
                            held += len(stretch[2])
                        if known is None or place < known:
                            found[stretch] = place
                    if held > COMBINED_BYTES:
                        yield rows_of_stretches(found)
                        found, held = {}, 0
        if found:
            yield rows_of_stretches(found)

    def originals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """First places as doc_id and run (start << 32 | how many in a row).

        Those of frequent anchors, only the first of a share so far, come with a digest of
        their string. The others are final: their place stands in for the digest.
        """

        def rows_of(places: list[tuple[bytes, int, int]]) -> pa.RecordBatch:
            types = (pa.binary(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*places), types)], ["digest", "doc_id", "run"])

        places = []
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        distinct = (next(equal) for _, equal in groupby(rows, key=itemgetter(0, 2)))
        for frequent, share in in_shares(distinct, many):
            if frequent:
                found = distinct_suffixes(share, length)
                places += [(xxh3_128_digest(string), doc_id, start << 32 | 1) for string, (doc_id, start) in found]
            else:
                places += [(pack(PLACE, doc_id, start), doc_id, start << 32 | n) for doc_id, start, n in first_places(share, length)]
            if len(places) > 50_000:
                yield rows_of(places)
                places = []
        if places:
            yield rows_of(places)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"]
        types = [pa.int64()] * 4 + [pa.binary()]
        for batch in batches:
            rows = []
            for doc_id, text, shared, _, first in zip(*(c.to_pylist() for c in batch.columns)):
                text = text.encode()
                gone = np.zeros(len(text), dtype=bool)
                if shared:
                    repeated = anchors_of(text, shared)[1]
                    for run in first or []:
                        repeated[run >> 32 : (run >> 32) + (run & 0xFFFFFFFF)] = False
                    gone = covered(np.flatnonzero(repeated), length, len(text))
                kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
                rows.append((doc_id, len(text), int(gone.sum()), len(runs(gone)[0]), kept))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    marked = with_shared_anchors(id_and_text(docs, id_col, text_col), windows, many, keep=False)
    share = F.when(F.col("frequent"), F.xxhash64("stretch"))
    first = (
        marked.mapInArrow(stretches, "anchor long, frequent boolean, stretch binary, doc_id long, start int")
        .repartition("anchor", share)
        .sortWithinPartitions("anchor", "stretch", "doc_id", "start")
        .mapInArrow(originals, "digest binary, doc_id long, run long")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "run")).alias("place"))
        .groupBy("place.doc_id")
        .agg(F.collect_list("place.run").alias("first"))
    )
    return marked.join(first, "doc_id", "left").mapInArrow(
        cleaned, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary"
    )
