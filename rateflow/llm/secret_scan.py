"""Passwords, keys and tokens in texts, found by many patterns through a trigram index.

Most patterns need some letters in a row: no text without "tok", "oke" and "ken" assigns a
token. These needs are derived from each pattern as a Boolean query over trigrams. Each task
indexes which of its texts hold which trigram, combines the lists, and runs a pattern only
on the texts that are left. A pattern that needs no trigram runs on all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rateflow.llm.tables import id_and_text


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern``, whose group ``group`` must have ``shortest`` characters."""

    kind: str
    pattern: str
    shortest: int = 0
    group: int = 0


# Assignments, cloud access keys and long hexadecimal numbers, then formats that other services publish.
RULES = (
    Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("code_host_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_password", r"://[^\s/:@]+:[^\s/:@]+@"),
)

# A query is a set of choices, each a set of trigrams that a text must all hold.
Query = frozenset[frozenset[bytes]]
ANYTHING: Query = frozenset([frozenset()])
MOST_CHOICES = 64
SLICE = 1 << 22  # bytes indexed at once
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8).astype(np.int32)


def either(choices) -> Query:
    """A query for any of the ``choices``, without those that another one implies."""
    choices = set(choices)
    return frozenset(c for c in choices if not any(other < c for other in choices))


def both(a: Query, b: Query) -> Query:
    joined = either(x | y for x in a for y in b)
    return joined if len(joined) <= MOST_CHOICES else min(a, b, key=len)


def holding(strings: set[str]) -> Query:
    """A query for texts that hold one of the strings, upper and lower case alike."""
    codes = [s.encode().lower() for s in strings]
    return either(frozenset(code[i : i + 3] for i in range(len(code) - 2)) for code in codes)


def strings_of(token) -> set[str] | None:
    """All strings that a part of a pattern matches, or None if there are many."""
    kind, value = token
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.AT:
        return {""}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind is op.SUBPATTERN:
        return joined_strings(value[3])
    if kind is op.BRANCH:
        found = [joined_strings(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind is op.MAX_REPEAT and value[1] == 1:
        once = joined_strings(value[2])
        return once if once is None or value[0] else once | {""}
    return None


def joined_strings(tokens) -> set[str] | None:
    found = {""}
    for token in tokens:
        more = strings_of(token)
        if more is None or len(found) * len(more) > MOST_CHOICES:
            return None
        found = {a + b for a in found for b in more}
    return found


def query_of(tokens) -> Query:
    """What a text must hold for the parts of a pattern to match it."""
    query, run = ANYTHING, {""}
    for token in tokens:
        more = strings_of(token)
        if more is not None and len(run) * len(more) <= MOST_CHOICES:
            run = {a + b for a in run for b in more}
            continue
        query, run = both(query, holding(run)), more or {""}
        kind, value = token
        if kind is op.SUBPATTERN:
            query = both(query, query_of(value[3]))
        elif kind is op.BRANCH:
            query = both(query, either(choice for branch in value[1] for choice in query_of(branch)))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0]:
            query = both(query, query_of(value[2]))
    return both(query, holding(run))


def trigram_query(pattern: str) -> Query:
    """The trigrams (bytes, A-Z in lower case) that every text matched by ``pattern`` holds.

    ``ANYTHING`` if there are none. Patterns that ignore case must do so for ASCII only.
    """
    return query_of(_parser.parse(pattern))


def code_of(trigram: bytes) -> int:
    return int.from_bytes(trigram)


def trigram_index(texts: pa.Array, wanted: np.ndarray) -> dict[int, np.ndarray]:
    """Which of the ``texts`` hold each trigram that is ``wanted`` (true at its code), by place in ascending order."""
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or ends[0] == ends[-1]:
        return {}
    data, found = np.frombuffer(texts.buffers()[2], dtype=np.uint8), [np.zeros(0, dtype=np.int64)]
    for a in range(ends[0], ends[-1], SLICE):
        part = LOWER[data[a : min(a + SLICE + 2, ends[-1])]]
        codes = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        at = np.flatnonzero(wanted[codes])
        text = np.searchsorted(ends, a + at, side="right") - 1
        inside = a + at + 3 <= ends[text + 1]
        found.append(np.unique(codes[at[inside]].astype(np.int64) << 32 | text[inside]))
    entries = np.unique(np.concatenate(found))
    codes, begins = np.unique(entries >> 32, return_index=True)
    return dict(zip(codes.tolist(), np.split(entries & 0xFFFFFFFF, begins[1:])))


def candidates(index: dict[int, np.ndarray], query: Query) -> np.ndarray:
    """The places of the texts that meet a query."""
    none = np.zeros(0, dtype=np.int64)
    lists = lambda choice: sorted((index.get(code_of(t), none) for t in choice), key=len)
    return reduce(np.union1d, (reduce(np.intersect1d, lists(choice)) for choice in query), none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every text: doc_id and spans (kind, start, end), by start, then in the order of the rules.

    Places count characters, ``end`` is the first one after the secret. Matches of a rule
    don't overlap: the leftmost counts, and a match whose group is too short is dropped.
    Null and empty texts have no spans; repeated rows are reported each. Rows without an id
    are left out.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << 24, dtype=bool)
        wanted[[code_of(t) for query in queries for choice in query for t in choice]] = True
        patterns = [re.compile(rule.pattern) for rule in rules]
        for batch in batches:
            texts = batch.column("text")
            index = trigram_index(texts, wanted)
            spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for i, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
                places = range(len(texts)) if query == ANYTHING else candidates(index, query).tolist()
                for place in places:
                    for match in pattern.finditer(texts[place].as_py()):
                        if len(match[rule.group]) >= rule.shortest:
                            spans[place].append((match.start(), i, match.end()))
            written = [[{"kind": rules[i].kind, "start": a, "end": b} for a, i, b in sorted(s)] for s in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(written, kind)], ["doc_id", "spans"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        found, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    )
