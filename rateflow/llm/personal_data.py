"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns with checks find the regular forms. A character tagger trained on what they
find also recognises forms they miss, such as phone numbers without a country code.
It reads overlapping windows around digits and "@"; each span is taken from the window
where it is farthest from an edge.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateflow.llm.repeats import runs
from rateflow.llm.sequence_tagger import Tagger
from rateflow.llm.tables import id_and_text

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
TRIGGER = re.compile(r"[0-9@]")
WINDOW, STRIDE = 64, 32
CLASSES = 99  # other, digit, lower-case letter, capital, each printable ASCII mark by its code, white space
SPANS = "array<struct<kind:string,start:int,end:int,learned:boolean>>"

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of what the patterns find and the checks pass, by kind and start."""
    if not TRIGGER.search(text):
        return []
    return [
        (kind, m.start(), m.end())
        for kind in KINDS
        if kind != "email" or "@" in text
        for m in PATTERNS[kind].finditer(text)
        if is_valid(kind, m[0])
    ]


def character_classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    out = np.where((points > 0x20) & (points < 0x7F), points - 0x20 + 3, 0)
    out[(points >= 0x30) & (points <= 0x39)] = 1
    out[(points >= 0x61) & (points <= 0x7A)] = 2
    out[(points >= 0x41) & (points <= 0x5A)] = 3
    out[(points == 0x20) | (points >= 0x09) & (points <= 0x0D)] = CLASSES - 1
    return out


def window_starts(text: str) -> np.ndarray:
    """Starts, a stride apart, of all windows that hold a digit or "@"."""
    places = np.array([m.start() for m in TRIGGER.finditer(text)], dtype=np.int64)
    last = places // STRIDE
    return np.unique(np.concatenate([last - k for k in range(WINDOW // STRIDE)])) * STRIDE


def windows_of(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``values`` in each window, zero outside the text: (WINDOW, windows)."""
    padded = np.pad(values, WINDOW)
    return padded[starts[None, :] + WINDOW + np.arange(WINDOW)[:, None]]


def matched_forms(text: str) -> list[Span]:
    """(kind, start, end) of what has the form of each kind, whatever its digits say.

    Only arithmetic tells a valid card number from another number of its length, so the
    tagger learns forms and the checks of each kind follow.
    """
    enough = lambda kind, found: kind != "card" or 13 <= sum(map(str.isdigit, found)) <= 19
    return [(k, m.start(), m.end()) for k in KINDS for m in PATTERNS[k].finditer(text) if enough(k, m[0])]


def other_writings(kind: str, text: str) -> list[str]:
    """The same phone or card number as people also write it."""
    groups = re.findall(r"[0-9]+", text)
    if kind == "card":
        digits = "".join(groups)
        return [mark.join(digits[k : k + 4] for k in range(0, len(digits), 4)) for mark in ("", " ", "-")]
    if kind != "phone" or len(groups) < 3:
        return []
    local = groups[1:]
    return [f"({local[0]}) {'-'.join(local[1:])}", *(mark.join(local) for mark in " -."), *("+" + mark.join(groups) for mark in " -.")]


def labelled_texts(text: str) -> Iterator[tuple[str, list[Span]]]:
    """A text with its spans, and the surroundings of each number again with the number written otherwise."""
    spans = matched_forms(text)
    yield text, spans
    for kind, start, end in spans:
        before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
        for written in other_writings(kind, text[start:end]):
            near = before + written + after
            inside = (kind, len(before), len(before) + len(written))
            apart = [s for s in matched_forms(near) if s[2] <= inside[1] or inside[2] <= s[1]]
            yield near, [*apart, inside]


def labelled_windows(text: str) -> Iterator[tuple[int, bytes]]:
    """(the tag it serves to learn, character classes and tags) of every window of a text."""
    for written, spans in labelled_texts(text) if TRIGGER.search(text) else ():
        tags = np.zeros(len(written), dtype=np.int64)
        for kind, start, end in spans:
            tags[start:end] = KINDS.index(kind) + 1
        starts = window_starts(written)
        tags = windows_of(tags, starts)
        both = np.concatenate([windows_of(character_classes(written), starts), tags]).astype(np.uint8)
        yield from zip(tags.max(axis=0).tolist(), map(bytes, both.T))


def learn_tagger(docs: DataFrame, text_col: str = "text", max_windows: int = 3000, steps: int = 300) -> Tagger | None:
    """Train the tagger on windows of ``docs``, labelled by the patterns.

    It sees at most ``max_windows`` windows, as many of each kind as of those without
    personal data: the ones with the smallest hashes of the whole table, so the sample
    doesn't depend on how the table is stored. None if no text has a digit or "@".
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text"):
                found = list(labelled_windows(text.as_py()))
                if found:
                    tags, held = zip(*found)
                    yield pa.RecordBatch.from_arrays([pa.array(tags, pa.int32()), pa.array(held, pa.binary())], ["tag", "window"])

    texts = docs.select(docs[text_col].alias("text")).dropna()
    ranked = Window.partitionBy("tag").orderBy(F.xxhash64("window"), "window")
    sample = (
        texts.mapInArrow(windows, "tag int, window binary")
        .distinct()
        .withColumn("place", F.row_number().over(ranked))
        .where(F.col("place") <= max_windows // (len(KINDS) + 1))  # applied in each task before the shuffle too
    )
    rows = sorted(bytes(r.window) for r in sample.select("window").collect())
    if not rows:
        return None
    both = np.frombuffer(b"".join(rows), dtype=np.uint8).reshape(-1, 2 * WINDOW).T.astype(np.int64)
    tagger = Tagger(CLASSES, len(KINDS) + 1)
    tagger.fit(both[:WINDOW], both[WINDOW:], steps=steps)
    return tagger


def spans_in_window(tags: np.ndarray, start: int, size: int) -> list[tuple[int, Span]]:
    """(-margin, span) of the tagged spans in the window of a text of ``size`` that begins at ``start``.

    The margin is the distance to the nearest edge of the window behind which text goes on.
    """
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0)).tolist()
    found = []
    for a, b in zip(edges, edges[1:]):
        if tags[a]:
            margin = min(a if start > 0 else WINDOW, WINDOW - b if start + WINDOW < size else WINDOW)
            found.append((-margin, (KINDS[tags[a] - 1], max(0, start + a), min(size, start + b))))
    return found


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text.

    Where windows disagree, the span farthest from the edges of its window counts.
    """
    starts = [window_starts(t) if TRIGGER.search(t) else np.zeros(0, np.int64) for t in texts]
    windows = [windows_of(character_classes(t).astype(np.uint8), s) for t, s in zip(texts, starts) if len(s)]
    if not windows:
        return [[] for _ in texts]
    joined = np.concatenate(windows, axis=1)
    tags = np.concatenate([tagger.decode(joined[:, k : k + 2000]).astype(np.uint8) for k in range(0, joined.shape[1], 2000)], axis=1)
    tagged, out, at = tags.any(axis=0), [], 0
    for text, first in zip(texts, starts):
        found, taken, spans = [], np.zeros(len(text), dtype=bool), []
        for k in np.flatnonzero(tagged[at : at + len(first)]).tolist():
            found += spans_in_window(tags[:, at + k], int(first[k]), len(text))
        at += len(first)
        for _, (kind, a, b) in sorted(found):
            if a < b and not taken[a:b].any():
                taken[a:b] = True
                spans.append((kind, a, b))
        out.append(sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))
    return out


def fits_kind(kind: str, text: str) -> bool:
    """Whether a learned span holds up; phone numbers may be written in any way."""
    return (kind == "phone" or PATTERNS[kind].fullmatch(text) is not None) and is_valid(kind, text)


def all_spans(texts: list[str], tagger: Tagger | None) -> list[list[dict]]:
    """Pattern and learned spans of each text, by kind and start.

    Learned ones pass the checks of their kind and overlap no pattern span.
    """
    out = []
    for text, more in zip(texts, tagged_spans(texts, tagger) if tagger else [[]] * len(texts)):
        known = pattern_spans(text)
        apart = lambda a, b: all(b <= start or end <= a for _, start, end in known)
        more = [(k, a, b) for k, a, b in more if fits_kind(k, text[a:b]) and apart(a, b)]
        spans = [(KINDS.index(k), a, b, new) for group, new in ((known, False), (more, True)) for k, a, b in group]
        out.append([{"kind": KINDS[k], "start": a, "end": b, "learned": new} for k, a, b, new in sorted(spans)])
    return out


def personal_data(docs: DataFrame, tagger: Tagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every text: doc_id and spans (kind, start, end, learned).

    Positions are in characters, the end exclusive; spans of different kinds may overlap.
    Null and empty texts have none.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        struct = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("learned", pa.bool_())])
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                spans = pa.array(all_spans(batch.column("text").to_pylist(), tagger), pa.list_(struct))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans], ["doc_id", "spans"])

    return id_and_text(docs, id_col, text_col).mapInArrow(find, f"doc_id long, spans {SPANS}")


def redact_text(text: str, spans: list[dict]) -> str:
    """Put ``<KIND>`` in place of each span. Overlapping spans go together, named by the first."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            parts += [text[at : span["start"]], f"<{span['kind'].upper()}>"]
        at = max(at, span["end"])
    return "".join(parts) + text[at:]


def redacted(text: Column, tagger: Tagger | None) -> Column:
    """``text`` with its personal data replaced by ``<EMAIL>``, ``<IP>``, ``<CARD>`` and ``<PHONE>``; null stays null."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        known = texts.fillna("").tolist()
        done = [redact_text(t, s) if s else t for t, s in zip(known, all_spans(known, tagger))]
        return pd.Series(done, dtype=object).where(texts.notna().to_numpy(), None)

    return redact(text)
