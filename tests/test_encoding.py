"""The fitted feature encoding on hand-built cleaned rows."""

from rateflow.operators import encoding
from rateflow.operators.text_features import term_buckets
from rateflow.schema import CLEANED_COLUMNS
from rateflow.session import scratch_path

SCHEMA = "review_id string, clean_review_body string, star_rating double, verified_purchase string, product_category string, helpful_votes int, wordCount int"

# Made-up cleaned review rows for the test.
TRAIN = [
    ("r1", "great phone love it", 5.0, "Y", "Phones", 0, 4),
    ("r2", "broke after a week", 1.0, "N", "Phones", 2, 4),
    ("r3", "nice shoes", 4.0, "Y", "Shoes", 1, 2),
    ("r4", "too small", 2.0, "Y", "Shoes", 0, 2),
    ("r5", "ok", 3.0, None, "Books", 3, 1),
]


def test_widths_and_newer_rows(spark):
    train = spark.createDataFrame(TRAIN, SCHEMA).select(*CLEANED_COLUMNS)
    stems = encoding.store_stems(train, ["a", "after", "it"], scratch_path(spark, "stems"))
    model, encoded = encoding.fit_and_encode(encoding.text_model(["a", "after", "it"]), stems)
    rows = {r.review_id: r for r in encoded.collect()}
    assert set(rows) == {"r1", "r2", "r3", "r4"}  # r5 has no verified flag
    # categories: Phones, Shoes (2 each), Books -> width 2; flag Y, N -> width 1;
    # helpful votes up to 3 -> width 3; word counts up to 4 -> width 4; then 2^18 buckets
    assert rows["r1"].features.size == 2 + 1 + 3 + 4 + (1 << 18)
    newer = spark.createDataFrame(
        [("n1", "love it", 5.0, "Y", "Phones", 9, 2), ("n2", "fine", 4.0, "N", "Toys", 0, 1), ("n3", "good", 4.0, "N", "Shoes", 1, 1)],
        SCHEMA,
    )
    scored = {r.review_id: r for r in encoding.encode(model, newer).collect()}
    assert set(scored) == {"n1", "n2", "n3"}
    # n1's vote count and n2's category were never seen: all zeros in vectors of the fitted widths
    assert {r.features.size for r in scored.values()} == {rows["r1"].features.size}
    assert scored["n1"].helpful_votes_vector.numNonzeros() == 0 and scored["n1"].helpful_votes == 9
    assert scored["n2"].product_category_vector.numNonzeros() == 0 and scored["n2"].product_category == "Toys"


def test_fit_on_training_rows_only(spark):
    from pyspark.sql import functions as F

    rows = TRAIN[:4] + [("t1", "zebra great", 4.0, "N", "Toys", 7, 9)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("is_train", F.col("review_id") != "t1")
    stems = encoding.store_stems(df, ["a"], scratch_path(spark, "stems"))
    model, encoded = encoding.fit_and_encode(encoding.text_model(["a"]), stems, unseen="keep", fit_rows=F.col("is_train"))
    got = {r.review_id: r for r in encoded.collect()}
    assert set(got) == {"r1", "r2", "r3", "r4", "t1"}
    assert len({r.features.size for r in got.values()}) == 1
    tfidf = {r.review_id: r.tfidf for r in got.values()}
    # "zebra" occurs only in the held-out row: no weight; "great" was seen in training.
    terms = spark.createDataFrame([("zebra",), ("great",)], "term string")
    buckets = {r.term: r.bucket for r in term_buckets(terms).collect()}
    assert tfidf["t1"][buckets["zebra"]] == 0.0
    assert tfidf["t1"][buckets["great"]] > 0.0
    # The largest value seen has a slot, and the next one stands for all larger values.
    votes, words = got["t1"].helpful_votes_vector, got["t1"].wordCount_vector
    assert (votes.size, list(votes.indices), words.size, list(words.indices)) == (4, [3], 6, [5])
    assert list(got["r2"].helpful_votes_vector.indices) == [2]
    categories = {i: list(r.product_category_vector.indices) for i, r in got.items()}
    assert len(categories["t1"]) == 1 and categories["t1"] not in (categories["r1"], categories["r3"])
