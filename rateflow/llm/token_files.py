"""Token ids in compressed files: one grammar per shard, any part of it decodable alone.

Documents are tokenised in ascending id order and gathered into shards. A shard's
ids are compressed with Re-Pair: frequent neighbouring symbols are replaced by a new
symbol, again and again. Its rules are stored with the number of ids that every
symbol stands for, so a reader finds and decodes a range of ids without the rest.
No pair starts with a symbol that ends in the end id, so every document starts at a symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.llm.tables import id_and_text, running_totals
from rateflow.llm.token_ids import END_ID, documents_as_ids

SHARD_TOKENS = 1 << 20
SLOT_BITS = 18
MIN_PAIR_COUNT = 32  # pairs that occur as often in a shard are frequent

SHARD_SCHEMA = (
    "first_doc_id long, n_tokens long, doc_ids array<long>, doc_symbols array<int>, "
    "vocabulary int, rules binary, lengths binary, symbols binary"
)
ARROW_SHARD = pa.schema(
    [
        ("first_doc_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_symbols", pa.list_(pa.int32())),
        ("vocabulary", pa.int32()),
        ("rules", pa.binary()),
        ("lengths", pa.binary()),
        ("symbols", pa.binary()),
    ]
)


def frequent_pairs(symbols: np.ndarray, final: np.ndarray, newest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Frequent neighbouring pairs, sorted; the places where one of them starts; which one.

    Only pairs with a symbol from ``newest`` on are looked at. ``final`` marks symbols that
    end a document; no pair starts with one. Pairs are counted by hash first; only those in
    full hash slots are counted exactly.
    """
    new = symbols >= newest
    places = np.flatnonzero((new[:-1] | new[1:]) & ~final[:-1])
    pairs = symbols[places].astype(np.uint64) << np.uint64(32) | symbols[places + 1]
    slots = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).view(np.int64)
    full = (np.bincount(slots, minlength=1 << SLOT_BITS) >= MIN_PAIR_COUNT)[slots]
    places, pairs = places[full], pairs[full]
    found, counts = np.unique(pairs, return_counts=True)
    found = found[counts >= MIN_PAIR_COUNT]
    if not len(found):
        return found, places[:0], places[:0]
    at = np.minimum(np.searchsorted(found, pairs), len(found) - 1)
    known = found[at] == pairs
    return found, places[known], at[known]


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: (vocabulary, rules, lengths, symbols).

    Symbols from ``vocabulary`` on are rules, in order; a rule is the pair of symbols
    it replaced. ``lengths`` has the number of ids of each rule. Each round replaces
    all frequent pairs at once; where they overlap, every other one from the left. That
    leaves none of them, so later ones hold a symbol of the last round. Rounds go on until
    no pair is frequent.
    """
    symbols = ids.astype(np.uint32)
    vocabulary = int(symbols.max(initial=0)) + 1
    rules = np.zeros((0, 2), dtype=np.uint32)
    lengths = np.zeros(0, dtype=np.uint32)
    is_final = np.arange(vocabulary) == END_ID  # by symbol
    newest = 0
    while len(symbols) > 1:
        pairs, places, at = frequent_pairs(symbols, is_final[symbols], newest)
        if not len(pairs):
            break
        run = np.flatnonzero(np.diff(places, prepend=-2) != 1)  # where runs of overlapping pairs begin
        of_run = np.arange(len(places)) - np.repeat(run, np.diff(run, append=len(places)))
        places, at = places[of_run % 2 == 0], at[of_run % 2 == 0]
        new = np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        newest = vocabulary + len(rules)
        symbols[places] = newest + at
        kept = np.ones(len(symbols), dtype=bool)
        kept[places + 1] = False
        symbols = symbols[kept]
        rules = np.concatenate([rules, new])
        is_final = np.concatenate([is_final, is_final[new[:, 1]]])
        lengths = np.concatenate([lengths, symbol_lengths(new.ravel(), vocabulary, lengths).reshape(-1, 2).sum(axis=1)])
    return vocabulary, rules, lengths.astype(np.uint32), symbols


def symbol_lengths(symbols: np.ndarray, vocabulary: int, lengths: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    out = np.ones(len(symbols), dtype=np.int64)
    rule = symbols >= vocabulary
    out[rule] = lengths[symbols[rule] - vocabulary]
    return out


def expand(symbols: np.ndarray, vocabulary: int, rules: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while (rule := symbols >= vocabulary).any():
        starts = np.cumsum(rule + 1) - rule - 1
        out = np.empty(len(symbols) + int(rule.sum()), dtype=np.uint32)
        out[starts] = symbols
        pair = rules[symbols[rule] - vocabulary]
        out[starts[rule]], out[starts[rule] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def ids_between(start: int, stop: int, vocabulary: int, rules, lengths, symbols) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard, expanding only the symbols that hold them."""
    ends = np.cumsum(symbol_lengths(symbols, vocabulary, lengths))
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left")
    if start >= stop or first >= len(symbols):
        return np.zeros(0, dtype=np.uint32)
    before = int(ends[first - 1]) if first else 0
    return expand(symbols[first : last + 1], vocabulary, rules)[start - before : stop - before]


def shard_of(doc_ids: list[int], parts: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(parts)
    vocabulary, rules, lengths, symbols = compress(ids)
    ends = np.cumsum(symbol_lengths(symbols, vocabulary, lengths))
    starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
    width = "<u2" if vocabulary + len(rules) <= 1 << 16 else "<u4"
    row = {
        "first_doc_id": doc_ids[0],
        "n_tokens": len(ids),
        "doc_ids": doc_ids,
        "doc_symbols": np.searchsorted(ends, starts, side="right").astype(np.int32),
        "vocabulary": vocabulary,
        "rules": rules.astype("<u4").tobytes(),
        "lengths": lengths.astype("<u4").tobytes(),
        "symbols": symbols.astype(width).tobytes(),
    }
    return pa.RecordBatch.from_pylist([row], schema=ARROW_SHARD)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the token ids of all documents as a Parquet dataset of shards at ``path``.

    Each document is its text's ids and the end id; null text is empty. Documents
    are in ascending id order within and across shards. A shard closes once it holds
    ``SHARD_TOKENS`` ids.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids: list[int] = []
        parts: list[np.ndarray] = []
        held = 0
        for doc_id, ids in documents_as_ids(batches, tokenizer_file):
            doc_ids.append(doc_id)
            parts.append(ids)
            held += len(ids)
            if held >= SHARD_TOKENS:
                yield shard_of(doc_ids, parts)
                doc_ids, parts, held = [], [], 0
        if doc_ids:
            yield shard_of(doc_ids, parts)

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files at ``path``: doc_id, start (ids of all documents before it)
    and ids (little-endian unsigned 32-bit numbers, with the end id)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vocabulary = row["vocabulary"]
                rules = np.frombuffer(row["rules"], dtype="<u4").reshape(-1, 2)
                width = "<u2" if vocabulary + len(rules) <= 1 << 16 else "<u4"
                symbols = np.frombuffer(row["symbols"], dtype=width).astype(np.uint32)
                lengths = np.frombuffer(row["lengths"], dtype="<u4")
                ids = expand(symbols, vocabulary, rules).astype("<u4")
                before = np.concatenate([[0], np.cumsum(symbol_lengths(symbols, vocabulary, lengths))])
                starts = before[np.array(row["doc_symbols"])]
                offsets = pa.array(4 * np.append(starts, len(ids)), pa.int64())
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, offsets.buffers()[1], pa.py_buffer(ids)])
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"], pa.int64()), texts.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    ahead = running_totals(shards.select("first_doc_id", "n_tokens"), "first_doc_id", {"before": "n_tokens"})
    # Only compressed shards are joined; their ids are decoded where they are returned.
    return shards.join(ahead.select("first_doc_id", "before"), "first_doc_id").mapInArrow(documents, "doc_id long, start long, ids binary")
