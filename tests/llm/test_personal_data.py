"""The tagger for personal data on documents that it did not learn from."""

from collections import Counter

import pytest

from rateflow.llm import personal_data


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(str(data_root / "sf0.1" / "documents.parquet")).select("doc_id", "text")


@pytest.fixture(scope="module")
def tagger(documents):
    return personal_data.learn_tagger(documents.where("doc_id % 2 = 0"))


def test_held_out_spans_of_each_kind_are_found(documents, tagger):
    texts = [r.text for r in documents.where("doc_id % 2 = 1").dropna().collect()]
    known, found = Counter(), Counter()
    for text, tagged in zip(texts, personal_data.tagged_spans(texts, tagger)):
        for span in personal_data.pattern_spans(text):
            known[span[0]] += 1
            found[span[0]] += span in tagged
    assert set(known) == set(personal_data.KINDS)
    assert {kind: found[kind] / n for kind, n in known.items() if found[kind] < 0.95 * n} == {}


def test_numbers_in_other_writings_are_found(spark, tagger):
    # Made up for the test: no real person's numbers.
    written = ["017 555 7713", "(017) 555-7713", "017-555-7713", "017.555.7713"]
    rows = [(i, f"Please call the office on {number} before noon.") for i, number in enumerate(written)]
    rows += [(10, "In 2019 they sold 12000 of 45000 items, see page 12."), (11, "7" * 5000), (12, "1 @ " * 3000), (13, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal_data.personal_data(table, tagger).collect()}
    for i, number in enumerate(written):
        assert [(s.kind, rows[i][1][s.start : s.end], s.learned) for s in spans[i]] == [("phone", number, True)]
    assert spans[10] == spans[13] == []
