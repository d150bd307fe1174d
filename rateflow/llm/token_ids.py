"""Token ids of whole texts with a published byte-level BPE vocabulary.

The tokenizer splits a text into words before it merges bytes, and a match of its
split pattern never runs past a space that follows a non-space character. So a
text can be cut before such spaces, each distinct piece is encoded once per
Python worker, and the ids are the same as those of the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 0
SLICE_BYTES = 8_000_000
MAX_CACHED_PIECES = 1_000_000
# The split pattern always ends a match between Latin letters and any other ASCII character but an apostrophe.
LETTERS_AND_REST = re.compile("([A-Za-zÀ-ÖØ-öø-ɏ]+)([\\x00-&(-@\\[-`{-\\x7f].*)?", re.DOTALL)
WORDS_AT_ONCE = 64


def pieces_of(text: str) -> list[str]:
    """Cut ``text`` before every space that has a non-space character on its right.

    ``"".join(pieces_of(t)) == t``. At other spaces the pattern looks across the
    cut, so runs of white space stay in one piece.
    """
    first, *rest = text.split(" ")
    pieces = [first]
    for word in rest:
        if word and not word[0].isspace():
            pieces.append(" " + word)
        else:
            pieces[-1] += " " + word
    return pieces


class TextEncoder:
    """Encodes columns of texts, each distinct word once.

    ``encode`` turns a list of strings into their ids, as little-endian unsigned
    32-bit numbers. ``encode_letters`` does so for sorted words of Latin letters, each
    with a space before it, which are always single matches of the split pattern. The
    words seen are remembered; beyond ``max_known`` the later half is forgotten.
    """

    def __init__(self, encode, encode_letters, max_known: int = MAX_CACHED_PIECES):
        self._max_known = max_known
        self._encode = encode
        self._encode_letters = encode_letters
        self._known: dict[str, bytes] = {}
        self._rests = {"": b""}

    def ids(self, texts: pa.Array, end: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column without nulls, and where each text's ids begin and the last ones end.

        ``end`` (ids) follows every text.
        """
        words = pc.split_pattern(texts, " ")
        distinct = words.flatten().dictionary_encode()
        entries, uncut = self._words(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        # Each text becomes a row of entries: its words without the first, which has no space before it.
        word_ends = words.offsets.to_numpy()[1:] - words.offsets.to_numpy()[0]
        word_starts = np.concatenate([[0], word_ends[:-1]])
        entry = distinct.indices.to_numpy().astype(np.int64)
        firsts = self._encode(pc.list_element(words, 0).to_pylist()) if len(texts) else []
        if uncut:
            of_text = np.repeat(np.arange(len(texts)), word_ends - word_starts)
            later = np.ones(len(entry), dtype=bool)
            later[word_starts] = False
            nothing = len(entries)
            entries.append(b"")
            for k in np.unique(of_text[later & np.isin(entry, uncut)]):
                firsts[k] = b"".join(self._encode(pieces_of(texts[int(k)].as_py())))
                entry[word_starts[k] : word_ends[k]] = nothing
        entry[word_starts] = len(entries) + np.arange(len(texts))
        entry = np.insert(entry, word_ends, len(entries) + len(texts))
        entries += [*firsts, end]
        lengths = np.fromiter(map(len, entries), dtype=np.int64, count=len(entries)) // 4
        pool, pool_starts = np.frombuffer(b"".join(entries), dtype="<u4"), np.cumsum(lengths) - lengths
        sizes = lengths[entry]
        ends = np.cumsum(sizes)
        places = np.repeat(pool_starts[entry] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        return pool[places], np.concatenate([[0], ends[word_ends + np.arange(len(texts))]])

    def _words(self, words: list[str]) -> tuple[list[bytes], list[int]]:
        """The ids of " " and each word; which words hold white space that must not be cut before."""
        if len(self._known) > self._max_known:
            # Frequent words are met early, so the older half is worth keeping.
            self._known = dict(islice(self._known.items(), self._max_known // 2))
            self._rests = {"": b""}
        known = self._known
        found = list(map(known.get, words))
        uncut, other, lettered, stems, rests = [], [], [], [], []
        for k in [k for k, ids in enumerate(found) if ids is None]:
            word = words[k]
            if cut := LETTERS_AND_REST.fullmatch(word):
                stem, rest = cut.groups("")
                lettered.append(k)
                stems.append(stem)
                rests.append(rest)
            elif word and not word[0].isspace():
                other.append(k)
            else:
                found[k] = b""
                uncut.append(k)
        new = sorted({stem for stem in stems if stem not in known})
        known.update(zip(new, self._encode_letters(new)))
        new = list({rest for rest in rests if rest not in self._rests})
        self._rests.update(zip(new, self._encode(new)))
        for k, stem, rest in zip(lettered, stems, rests):
            found[k] = known[words[k]] = known[stem] + self._rests[rest] if rest else known[stem]
        for k, ids in zip(other, self._encode([" " + words[k] for k in other])):
            found[k] = known[words[k]] = ids
        return found, uncut


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves, the others follow from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def library_encoder(tokenizer_file: str) -> TextEncoder:
    """An encoder with a ``tokenizers`` JSON file; strings of special tokens are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import WhitespaceSplit

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    characters = byte_characters()
    space = characters[0x20]
    # The same model for words that need no split pattern, written in the vocabulary's characters.
    of_words = Tokenizer(tokenizer.model)
    of_words.pre_tokenizer = WhitespaceSplit()
    starts_word = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    starts_word[[i for token, i in tokenizer.get_vocab().items() if token.startswith(space)]] = True

    def encode(pieces: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def encode_letters(words: list[str]) -> list[bytes]:
        written = [space + (w if w.isascii() else w.encode().decode("latin-1").translate(characters)) for w in words]
        lines = [" ".join(written[k : k + WORDS_AT_ONCE]) for k in range(0, len(written), WORDS_AT_ONCE)]
        found = of_words.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), dtype="<u4")
        stream, starts = ids.tobytes(), (4 * np.flatnonzero(starts_word[ids])).tolist()
        return [stream[a:b] for a, b in zip(starts, [*starts[1:], len(stream)])]

    return TextEncoder(encode, encode_letters)


def slices_of(batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of documents with about ``slice_bytes`` of text, to bound memory."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + slice_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def documents_as_ids(
    batches: Iterable[pa.RecordBatch], tokenizer_file: str
) -> Iterator[tuple[int, np.ndarray]]:
    """Each document's doc_id and ids, the end id last, from batches of doc_id and text."""
    encoder = library_encoder(tokenizer_file)
    for batch in slices_of(batches):
        ids, bounds = encoder.ids(batch.column("text"), end=END_ID.to_bytes(4, "little"))
        for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
            yield doc_id, ids[bounds[k] : bounds[k + 1]]
