"""Byte-pair encoding by dynamic programming over prefixes.

An encoding is right exactly if each neighbouring pair of its tokens is what merging
gives for the bytes of those two alone. So every prefix of a byte string has one
valid last token: a vocabulary entry that ends there and fits the last token of what
is before it. Storing that token for each prefix gives the encoding of every prefix,
lets text be appended at the cost of the new bytes only, and after an edit only the
part until the stored tokens agree again is encoded anew.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from rateflow.llm.tables import id_and_text
from rateflow.llm.token_ids import TextEncoder, slices_of

#: The split pattern of the rank files: contractions, words, numbers, marks and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: What an encoding worker holds at once: text, and words whose ids it remembers. Decoding often runs in a second worker beside it.
ENCODED_AT_ONCE = 2_000_000
MAX_KNOWN_WORDS = 300_000


class Vocabulary:
    """Byte strings and their ranks; a lower rank merges earlier, and every byte has one."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.text = {rank: token for token, rank in ranks.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        unreachable: set[int] = set()
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            if len(token) > 1:
                parts = self._merged(token, rank)
                if len(parts) == 2:
                    self.parts[rank] = (parts[0], parts[1])
                else:
                    unreachable.add(rank)
        self.reachable = {t: r for t, r in ranks.items() if r not in unreachable}
        self.known_fits: dict[int, bool] = {}

    def _merged(self, data: bytes, below: int) -> list[int]:
        """Tokens after all merges of a lower rank than ``below``, lowest rank and leftmost first."""
        tokens = [self.ranks[data[i : i + 1]] for i in range(len(data))]
        while True:
            pairs = [self.ranks.get(self.text[a] + self.text[b], below) for a, b in zip(tokens, tokens[1:])]
            lowest = min(pairs, default=below)
            if lowest >= below:
                return tokens
            at = pairs.index(lowest)
            tokens[at : at + 2] = [lowest]

    def fits(self, pair: int) -> bool:
        """Whether merging leaves a boundary between two tokens (``left << 32 | right``).

        Undoes their merges from the last one back. While two parts lie side by side,
        they would merge if their pair's rank comes before the merge that used one of
        them up; at equal ranks the leftmost pair goes first.
        """
        left, right = pair >> 32, pair & 0xFFFFFFFF
        a, b, until = left, right, 1 << 62
        while True:
            rank = self.ranks.get(self.text[a] + self.text[b])
            if rank is not None and rank < until:
                fit = False
                break
            time_a = a if a in self.parts else -1
            time_b = b if b in self.parts else -1
            if time_a < 0 and time_b < 0:
                fit = True
                break
            if time_a > time_b:
                until, a = a, self.parts[a][1]
            else:
                until, b = b + 1, self.parts[b][0]
        if len(self.known_fits) > 2_000_000:
            self.known_fits.clear()
        self.known_fits[pair] = fit
        return fit


class PrefixEncoding:
    """The encoding of a byte string and of all its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []  # by prefix length less 1
        self.append(data)

    def append(self, data: bytes) -> None:
        start = len(self.data)
        self.data += data
        self._encode(start + 1, len(self.data) + 1)

    def truncate(self, length: int) -> None:
        self.data = self.data[:length]
        del self.last[length:]

    def _encode(self, first: int, stop: int) -> None:
        """Find the last tokens of the prefixes of length ``first`` up to ``stop``."""
        data, last, words = self.data, self.last, self.vocabulary
        rank_of, known, fits, longest = words.reachable.get, words.known_fits, words.fits, words.longest
        for end in range(first, stop):
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                token = rank_of(data[start:end])
                if token is None:
                    continue
                if not start:
                    break
                pair = last[start - 1] << 32 | token
                fit = known.get(pair)
                if fit or fit is None and fits(pair):
                    break
            last.append(token)

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in place of bytes ``start`` to ``stop``; returns how many prefixes were encoded anew."""
        old, shift = self.last, len(data) - (stop - start)
        self.data = self.data[:start] + data + self.data[stop:]
        self.last = old[:start]
        agreed = 0
        for end in range(start + 1, len(self.data) + 1):
            self._encode(end, end + 1)
            kept = end - shift  # the prefix's length before the edit
            agreed = agreed + 1 if end > start + len(data) and self.last[-1] == old[kept - 1] else 0
            if agreed >= self.vocabulary.longest:  # later tokens start after here, so nothing more changes
                self.last += old[kept:]
                return end - start
        return len(self.data) - start

    def tokens(self, end: int | None = None) -> list[int]:
        """The encoding of the first ``end`` bytes (of all by default)."""
        end = len(self.data) if end is None else end
        out = []
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.text[out[-1]])
        return out[::-1]


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Byte strings and their ranks, from lines of a base64 token and its rank."""
    with open(ranks_file, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


@lru_cache(maxsize=2)
def read_vocabulary(ranks_file: str) -> Vocabulary:
    return Vocabulary(read_ranks(ranks_file))


@lru_cache(maxsize=2)
def token_bytes(ranks_file: str) -> pa.Array:
    """The byte string of each id from 0 on; empty where no token has that rank."""
    text = {rank: token for token, rank in read_ranks(ranks_file).items()}
    return pa.array([text.get(k, b"") for k in range(max(text) + 1)], pa.binary())


@lru_cache(maxsize=2)
def rank_encoder(ranks_file: str, split_pattern: str) -> TextEncoder:
    vocabulary, split = read_vocabulary(ranks_file), regex.compile(split_pattern)

    def encode_match(match: str) -> bytes:
        data = match.encode()
        whole = vocabulary.ranks.get(data)
        ids = [whole] if whole is not None else PrefixEncoding(vocabulary, data).tokens()
        return np.array(ids, dtype="<u4").tobytes()

    def encode_sorted(words: list[str]) -> list[bytes]:
        """Neighbours share their first letters, so only the rest of each word is encoded."""
        prefixes, out = PrefixEncoding(vocabulary), []
        for word in words:
            data = b" " + word.encode()
            prefixes.truncate(len(os.path.commonprefix([prefixes.data, data])))
            prefixes.append(data[len(prefixes.data) :])
            whole = vocabulary.ranks.get(data)
            out.append(array("I", prefixes.tokens() if whole is None else [whole]).tobytes())
        return out

    encode = lambda pieces: [b"".join(map(encode_match, split.findall(p))) for p in pieces]
    return TextEncoder(encode, encode_sorted, MAX_KNOWN_WORDS)


def encode_documents(
    docs: DataFrame,
    ranks_file: str,
    split_pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token ids of every whole text: doc_id, ids (array of int). Null and empty texts have none.

    Each match of ``split_pattern`` is encoded by itself; there are no special tokens.
    A piece between spaces must not depend on what is before it, as in ``SPLIT_PATTERN``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks_file, split_pattern)
        for batch in slices_of(batches, ENCODED_AT_ONCE):
            ids, bounds = encoder.ids(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return id_and_text(docs, id_col, text_col).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The bytes that each row's ``ids`` stand for, as a binary column ``decoded`` beside doc_id and ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(ranks_file)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                ids, offsets = part.column("ids").flatten(), part.column("ids").offsets.to_numpy()
                pieces = pa.ListArray.from_arrays(pa.array(offsets - offsets[0]), tokens.take(ids))
                decoded = pc.binary_join(pieces, pa.scalar(b"", pa.binary()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), decoded], ["doc_id", "ids", "decoded"])

    return encoded.mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
