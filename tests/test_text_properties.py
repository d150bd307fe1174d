"""Property tests: Spark text expressions agree with plain Python on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rateflow.functions.text import PUNCTUATION_MARKS, clean_body, parse_rating, tokens, word_count

ALPHABET = st.sampled_from(
    list("abcXYZ019 _-.,!'`\"\n\t") + ["é", "ß", "😀", "’", " ", "<br />", "NaN", "  "]
)
TEXTS = st.one_of(st.none(), st.lists(ALPHABET, max_size=12).map("".join))
RATINGS = st.one_of(
    st.none(),
    st.sampled_from(["5", " 4", "4.0", "5 ", "", "five", "4 stars", "n/a", "-", "+3", ".5", "3.", "1e2", "\t2\r\n"]),
)


def py_clean(text):
    if text is None or text == "":
        return None
    ascii_only = "".join(ch for ch in text if ord(ch) < 128).lower()
    return "".join(ch for ch in ascii_only if ch not in PUNCTUATION_MARKS)


def py_rating(text):
    if text is None:
        return None
    t = text.strip(" \t\r\n")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(TEXTS, RATINGS), min_size=1, max_size=30))
def test_expressions_match_python(spark, rows):
    df = spark.createDataFrame([(i, t, r) for i, (t, r) in enumerate(rows)], "i int, body string, rating string")
    out = df.select(
        "i",
        clean_body("body").alias("clean"),
        parse_rating("rating").alias("rating"),
    ).select("i", "clean", word_count("clean").alias("words"), tokens("clean").alias("tokens"), "rating")
    got = {r.i: r for r in out.collect()}
    for i, (text, rating) in enumerate(rows):
        clean = py_clean(text)
        assert got[i].clean == clean
        assert got[i].words == (None if clean is None else clean.count(" ") + 1)
        assert got[i].tokens == ([] if clean is None else re.findall(r"[A-Za-z0-9_]+", clean.lower()))
        assert got[i].rating == py_rating(rating)
