"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from rateflow.llm.ranked_search import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranking(docs, queries, k: int) -> set[tuple[int, int, int, int]]:
    counts = [(i, Counter(terms_of(text))) for i, text in docs if i is not None]
    sizes = [c.total() for _, c in counts if c]
    found = set()
    asked = defaultdict(Counter)
    for i, text in queries:
        if i is not None:
            asked[i].update(terms_of(text))
    for i, wanted in asked.items():
        scored = []
        for doc, c in counts:
            score = 0
            for term, times in wanted.items():
                if c[term]:
                    df = sum(term in other for _, other in counts)
                    weight = math.floor(1000 * math.log((2 * len(sizes) + 2) / (2 * df + 1)))
                    norm = 100 - 75 + 75 * c.total() * len(sizes) // sum(sizes)
                    score += times * weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * norm))
            if score > 0:
                scored.append((-score, doc))
        found |= {(i, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return found


@pytest.mark.parametrize("most_postings", [500_000, 20])
def test_ranking(spark, most_postings):
    draw = random.Random(8)
    vocabulary = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 3))) for _ in range(60)]
    prose = lambda n: draw.choice([" ", "-", "\n", "_"]).join(draw.choices(vocabulary, range(1, 61), k=n))
    docs = [(i, prose(draw.randint(1, 80))) for i in range(80)]
    docs += [(100 + i, docs[5][1].upper()) for i in range(30)]  # ties among many copies
    docs += [(200, None), (201, ""), (202, "?! ,"), (203, "Z9ä " * 5000), (None, "a b c")]
    queries = [(i, prose(9)) for i in range(12)]
    queries += [(20, docs[5][1]), (21, "a A a"), (22, None), (23, "..."), (24, "unheard"), (25, "z9ä"), (None, "a"), (3, "b b")]
    docs_table = spark.createDataFrame([(*row, 7, "x") for row in docs], "doc_id long, text string, score int, terms string")
    asked = spark.createDataFrame([(*row, 7) for row in queries], "item_id long, text string, doc_id int")
    found = ranked_search(docs_table.repartition(5), asked, most_postings=most_postings).collect()
    assert {tuple(row) for row in found} == ranking(docs, queries, 10)
    assert len(found) == len(set(found))
    assert ranked_search(docs_table.where("false"), asked).count() == 0
    assert ranked_search(docs_table, asked.where("false")).count() == 0
