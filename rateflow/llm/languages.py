"""Language of texts, word by word, so that mixed texts get a span per language.

Each word is scored by the letter triples that every language has been seen with. The
script of its letters first narrows the languages to those that use it. The best
sequence of languages then follows from these scores and a penalty for each switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: First and last code point of scripts.
SCRIPTS = np.array(
    [
        (0x0041, 0x024F),  # Latin
        (0x0370, 0x03FF),  # Greek
        (0x0400, 0x052F),  # Cyrillic
        (0x0590, 0x05FF),  # Hebrew
        (0x0600, 0x06FF),  # Arabic
        (0x0900, 0x097F),  # Devanagari
        (0x0E00, 0x0E7F),  # Thai
        (0x3040, 0x30FF),  # Kana
        (0x4E00, 0x9FFF),  # Han
        (0xAC00, 0xD7A3),  # Hangul
    ]
)
TRIPLES = 1 << 16  # hash slots for letter triples
SLOTS = TRIPLES + len(SCRIPTS) + 1  # then letters by script, the last for all others
MIN_SCRIPT_SHARE = 0.01
UNKNOWN = "und"
WORDS_AT_ONCE = 1_000_000  # decoded side by side, padding included


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letters_of(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the letters of a text in order: triple slot, script, and where each word begins among them."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    is_letter = letter_table()[points]
    plain = np.where(is_letter, points, 0x20).astype(np.uint64)
    around = np.concatenate([[0x20], plain, [0x20]]).astype(np.uint64)
    triple = (around[:-2] << np.uint64(42)) ^ (around[1:-1] << np.uint64(21)) ^ around[2:]
    slots = ((triple * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)
    at = np.flatnonzero(is_letter)
    found = np.searchsorted(SCRIPTS[:, 0], points[at], side="right") - 1
    scripts = np.where((found >= 0) & (points[at] <= SCRIPTS[found, 1]), found, len(SCRIPTS))
    return slots[at], scripts, np.flatnonzero(np.diff(at, prepend=-2) != 1)


class LanguageModel:
    """Log-probabilities of letter triples by language, and the scripts each language uses."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        triples, scripts = counts[:, :TRIPLES], counts[:, TRIPLES:]
        smooth = triples + 0.1
        self.scores = np.log(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32)
        uses = scripts >= MIN_SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=1, keepdims=True))
        uses[:, ~uses.any(axis=0)] = True  # a script never seen leaves all languages
        self.barred = np.where(uses.T, 0, -1e6).astype(np.float32)

    def word_scores(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """(score of each word in each language, letters of each word)."""
        slots, scripts, starts = letters_of(text)
        if not len(starts):
            return np.zeros((0, len(self.languages)), np.float32), np.zeros(0, np.int64)
        scores = np.add.reduceat(self.scores[slots], starts, axis=0) + self.barred[scripts[starts]]
        return scores, np.diff(starts, append=len(slots))


def best_paths(scores: list[np.ndarray], penalty: float) -> list[np.ndarray]:
    """Viterbi: for each text, its words' languages with the highest total score less ``penalty`` a switch.

    Texts of similar length are decoded side by side, very long ones alone.
    """
    paths: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * len(scores)
    order, at = np.argsort([-len(s) for s in scores], kind="stable"), 0
    while at < len(order) and (longest := len(scores[order[at]])):
        group = order[at : at + max(1, min(128, WORDS_AT_ONCE // longest))]
        at += len(group)
        sizes, rows = np.array([len(scores[k]) for k in group]), np.arange(len(group))
        padded = np.zeros((longest, len(group), scores[group[0]].shape[1]), dtype=np.float32)
        for row, k in enumerate(group):
            padded[: sizes[row], row] = scores[k]
        total = padded[0].copy()
        came_from = np.empty((longest, len(group)), dtype=np.int16)  # where a switch would come from
        switched = np.zeros(padded.shape, dtype=bool)
        for word in range(1, longest):
            came_from[word] = total.argmax(axis=1)
            other = total[rows, came_from[word]][:, None] - penalty
            switched[word] = other > total
            total = np.maximum(total, other) + padded[word]
        # Words past a text's end score zero in all languages, so its best last language stays best.
        path = np.empty((longest, len(group)), dtype=np.int64)
        path[-1] = total.argmax(axis=1)
        for word in range(longest - 1, 0, -1):
            path[word - 1] = np.where(switched[word, rows, path[word]], came_from[word], path[word])
        for row, k in enumerate(group):
            paths[k] = path[: sizes[row], row]
    return paths


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Count letter triples by language over all ``docs`` that have a text and a language.

    What reaches the driver is one row of ``SLOTS`` counts per language. None if there is
    nothing to learn from.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                slots, scripts, _ = letters_of(text.as_py())
                held = counts.setdefault(lang, np.zeros(SLOTS, dtype=np.int64))
                held += np.bincount(np.concatenate([slots, TRIPLES + scripts]), minlength=SLOTS)
        for lang, held in counts.items():
            slots = np.flatnonzero(held)
            columns = [pa.array([lang] * len(slots), pa.string()), pa.array(slots), pa.array(held[slots])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "slot", "n"])

    labelled = docs.select(docs[text_col].alias("text"), docs[lang_col].cast("string").alias("lang")).dropna()
    counted = labelled.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    if table.empty:
        return None
    languages = sorted(table["lang"].unique())
    counts = np.zeros((len(languages), SLOTS))
    counts[table["lang"].map({x: k for k, x in enumerate(languages)}), table["slot"]] = table["n"]
    return LanguageModel(languages, counts)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel | None,
    id_col: str = "doc_id",
    text_col: str = "text",
    switch_penalty: float = 12.0,
) -> DataFrame:
    """The language of every text: doc_id, lang_pred, score and spans.

    ``spans`` lists (first word, last word, language) for each run of one language. The
    language with most letters is ``lang_pred`` and its share of them ``score``. A text
    that is null or has no letter is ``und`` with score 0 and no spans.
    """
    spans_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("lang", pa.string())]))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                scored = [model.word_scores(t.as_py() or "") if model else (np.zeros((0, 1)), []) for t in batch.column("text")]
                rows = []
                for path, (_, letters) in zip(best_paths([s for s, _ in scored], switch_penalty), scored):
                    if not len(path):
                        rows.append((UNKNOWN, 0.0, []))
                        continue
                    held = np.bincount(path, weights=letters)
                    first = np.flatnonzero(np.diff(path, prepend=-1))
                    last = np.append(first[1:], len(path)) - 1
                    spans = [{"first": a, "last": b, "lang": model.languages[path[a]]} for a, b in zip(first, last)]
                    rows.append((model.languages[int(held.argmax())], float(held.max() / held.sum()), spans))
                langs, scores, spans = zip(*rows)
                columns = [batch.column("doc_id"), pa.array(langs), pa.array(scores, pa.float64()), pa.array(spans, spans_type)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        identify, "doc_id long, lang_pred string, score double, spans array<struct<first:int,last:int,lang:string>>"
    )


def is_held_out(id_col: str = "doc_id", folds: int = 3, fold: int = 1) -> Column:
    """Whether a document is in the given fold, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold
