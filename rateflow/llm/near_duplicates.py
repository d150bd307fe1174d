"""Near-duplicate texts: SimHash fingerprints, compared around the anchors of a covering code.

The 64 bits of a fingerprint are three blocks. If two fingerprints differ in few
bits, then in one block they differ in at most a third of them. Each block has
anchors, the words of a Hamming code: every block value is within one bit of exactly
one anchor, its home. A fingerprint is sent to its homes, and to all anchors within
the covering radius plus the block's threshold, so any near pair meets at a home.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.llm.components import connected_components
from rateflow.llm.tables import id_and_text, stored

BLOCKS = ((0, 22), (22, 21), (43, 21))  # first bit and width
CODE_BITS = 15  # the block's low bits hold a Hamming(15, 11) code word; all values of the others are anchors
PAIRS_AT_ONCE = 2_000_000
TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text: a bit is set if it is in over half of the shingles' hashes."""
    words = text.translate(TO_LOWER).split()  # at ASCII white space
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate([[0], ends[: n - 1] + 1]).tolist()
    stops = ends[min(shingle_words, len(words)) - 1 :].tolist()
    hash_of = xxhash.xxh64_intdigest
    hashes = np.fromiter((hash_of(joined[a:b], 42) for a, b in zip(starts, stops)), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def syndromes(values: np.ndarray) -> np.ndarray:
    """The number of the bit (from 1) that parts each value from its home anchor; 0 at an anchor."""
    out = np.zeros(len(values), dtype=np.int64)
    for bit in range(CODE_BITS):
        out ^= ((values >> bit) & 1) * (bit + 1)
    return out


def steps_to_anchors(width: int, distance: int) -> list[np.ndarray]:
    """By syndrome: the bit flips, up to ``distance`` of them, that lead to an anchor."""
    flips = [sum(1 << b for b in bits) for k in range(distance + 1) for bits in combinations(range(width), k)]
    flips = np.array(flips, dtype=np.int64)
    of = syndromes(flips)
    return [flips[of == s] for s in range(CODE_BITS + 1)]


def at_anchors(fingerprints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, anchor, is_home) for all anchors that each fingerprint belongs to."""
    for number, (first, width) in enumerate(BLOCKS):
        values = ((fingerprints >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.int64)
        syndrome = syndromes(values)
        for s, steps in enumerate(steps_to_anchors(width, 1 + max_bits // len(BLOCKS))):
            rows = np.flatnonzero(syndrome == s)
            anchors = (values[rows, None] ^ steps[None, :]) | number << 32
            home = steps == (1 << (s - 1) if s else 0)
            yield np.repeat(rows, len(steps)), anchors.ravel(), np.tile(home, len(rows))


def links_at_anchors(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints that meet at an anchor; rows come by anchor, those at home first.

    Each member is compared with all that are at home. Only links that join what
    isn't joined yet are returned, so a large group of near copies gives about as many
    links as it has members. Only the members at home of one anchor are held.
    """
    held = (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    for batch in batches:
        anchor, home, prints, node = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        prints = prints.view(np.uint64)
        if len(held[0]) and held[0][0] != anchor[0]:
            held = tuple(x[:0] for x in held)
        mine = (anchor[home], prints[home], node[home], node[home])
        home_anchor, home_prints, home_node, label = (np.concatenate(x) for x in zip(held, mine))
        low, high = np.searchsorted(home_anchor, anchor, "left"), np.searchsorted(home_anchor, anchor, "right")
        total = np.cumsum(high - low)
        found: list[np.ndarray] = []
        at = 0
        while at < len(anchor):
            before = total[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(total, before + PAIRS_AT_ONCE, side="right")))
            sizes = high[at:stop] - low[at:stop]
            member = np.repeat(np.arange(at, stop), sizes)
            other = np.arange(len(member)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[member]
            near = np.bitwise_count(prints[member] ^ home_prints[other]) <= max_bits
            near &= node[member] != home_node[other]
            member, other = member[near], other[near]
            lowest = node.copy()
            while len(member):  # spread the smallest node among those linked
                np.minimum.at(lowest, member, label[other])
                new = label.copy()
                np.minimum.at(new, other, lowest[member])
                changed = new != label
                if not changed.any():
                    break
                found.append(np.stack([label[changed], new[changed]]))
                label = new
            linked = np.unique(member)
            found.append(np.stack([node[linked], lowest[linked]]))
            at = stop
        last = home_anchor == anchor[-1] if len(anchor) else np.zeros(0, bool)
        held = (home_anchor[last], home_prints[last], home_node[last], label[last])
        links = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        links = np.unique(links[:, links[0] != links[1]], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, directly or in steps.

    Returns one row per document: doc_id, fingerprint (16 hex digits) and component_id,
    the smallest doc_id of its group. Texts are lower-cased (A to Z) and parted into
    words at ASCII white space; a shingle is ``shingle_words`` words. A text of fewer
    words is one shingle; null texts and those without words share fingerprint zero
    and are grouped like any others.
    """

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = [fingerprint(t.as_py(), shingle_words) for t in texts]
            columns = [batch.column("doc_id"), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "print"])

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, nodes = batch.column("print").to_numpy(), batch.column("node").to_numpy()
            for rows, anchors, home in at_anchors(prints.view(np.uint64), max_bits):
                columns = [pa.array(x) for x in (anchors, home, prints[rows], nodes[rows])]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "home", "print", "node"])

    printed = stored(
        id_and_text(docs, id_col, text_col).mapInArrow(fingerprints, "doc_id long, print long"), "fingerprints"
    )
    nodes = printed.groupBy("print").agg(F.min("doc_id").alias("node"))  # equal fingerprints are one node
    links = (
        nodes.mapInArrow(anchored, "anchor long, home boolean, print long, node long")
        .repartition("anchor")
        .sortWithinPartitions("anchor", F.desc("home"))
        .mapInArrow(lambda b: links_at_anchors(b, max_bits), "a long, b long")
    )
    grouped = nodes.join(connected_components(links), "node", "left").select(
        "print", F.coalesce("root", "node").alias("component_id")
    )
    return printed.join(grouped, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
