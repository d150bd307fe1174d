"""Stemming works on whole Arrow batches of token arrays."""

import pyarrow as pa

from rateflow.functions import stemmer


def test_each_distinct_token_is_stemmed_once(monkeypatch):
    stemmed, stem = [], stemmer.stem
    monkeypatch.setattr(stemmer, "stem", lambda token: stemmed.append(token) or stem(token))
    first = pa.array([["left", "out"], ["running", "dogs", "running"], None, [], ["dogs"]], pa.list_(pa.string()))[1:]
    second = pa.array([["dogs", "ran"], []], pa.list_(pa.string()))
    found = [batch.to_pylist() for batch in stemmer.stem_token_batches(iter([first, second]))]
    assert found == [[["run", "dog", "run"], None, [], ["dog"]], [["dog", "ran"], []]]
    assert sorted(stemmed) == ["dogs", "ran", "running"]
