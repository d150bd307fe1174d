"""Differences between landed files, against brute force on made-up rows."""

import datetime as dt
from collections import Counter

import pytest

from rateflow.operators.drift import DRIFT_COLUMNS, file_drift

SCHEMA = (
    "file_name string, ingested_at timestamp, star_rating double, product_category string, verified_purchase string, "
    "helpful_votes int, wordCount int, stems array<string>"
)


def test_file_drift(spark):
    day = lambda d: dt.datetime(2010, 1, d)
    rows = [
        ("b", day(1), 5.0, "Books", "Y", 0, 3, ["good", "good", "read"]),
        ("b", day(1), 4.0, "Books", None, 0, 1, []),
        ("a", day(2), 5.0, "books", "Y", None, 3, ["bad"]),
        ("a", day(2), 5.0, "Books", "N", 7, 3, ["good", "read"]),
        ("a", day(2), 1.0, "Toys", None, 7, 9, ["good"]),
        ("c", day(2), 2.0, "Toys", "N", 1, 1, []),
        ("d", day(3), 2.0, "Toys", "N", 1, 1, ["new", "read"]),
    ]
    found = {(r.file_name, r.column_name): tuple(r)[2:] for r in file_drift(spark.createDataFrame(rows, SCHEMA)).collect()}
    order, expected = ["b", "a", "c", "d"], {}
    for place, name in list(enumerate(order))[1:]:
        for at, column in enumerate([*DRIFT_COLUMNS, "stem"], 2):
            units = lambda names: Counter(v for r in rows if r[0] in names for v in (r[at] if column == "stem" else [r[at]]))
            here, earlier = units([name]), units(order[:place])
            n, m = here.total(), earlier.total()
            distance = sum(abs(here[v] / n - earlier[v] / m) for v in here | earlier) / 2 if n and m else None
            unseen = sum(k for v, k in here.items() if v not in earlier) / n if n and m else None
            expected[name, column] = (n, m, pytest.approx(distance), pytest.approx(unseen)) if n and m else (n, m, None, None)
    assert found == expected
    assert found["a", "star_rating"][2:] == pytest.approx((1 / 2, 1 / 3))
