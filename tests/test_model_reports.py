"""Reports on the rating model: naive Bayes against brute force, and the laws of the others."""

import math
from collections import Counter, defaultdict

import pytest

from rateflow.operators import naive_bayes
from rateflow.plans import explain, features, model, text


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return str(data_root / "sf0.001")


def bayes_by_hand(train, test):
    """train: (label, terms); test: (key, terms). Returns {key: log odds}."""
    rows, counts = Counter(), {0.0: Counter(), 1.0: Counter()}
    for label, terms in train:
        rows[label] += 1
        counts[label].update(terms)
    vocabulary = counts[0.0].keys() | counts[1.0].keys()
    totals = {label: c.total() + len(vocabulary) for label, c in counts.items()}
    weight = lambda t: math.log((counts[1.0][t] + 1) / totals[1.0]) - math.log((counts[0.0][t] + 1) / totals[0.0])
    prior = math.log((rows[1.0] + 1) / (rows[0.0] + 1))
    return [(key, prior + sum(weight(t) for t in terms if t in vocabulary)) for key, terms in test]


@pytest.mark.parametrize("most_frequent", [50_000, 3])
def test_naive_bayes_by_hand(spark, most_frequent):
    # Made-up terms of reviews.
    train = [(1.0, ["good", "good", "phone"]), (1.0, ["love"]), (0.0, ["bad", "phone"]), (1.0, []), (0.0, ["bad", "bad", "good"])]
    test = [("a", ["good", "phone", "good"]), ("b", []), ("c", ["unknown"]), ("a", ["bad", "love", "unknown", "love"]), ("d", None)]
    train_rows = spark.createDataFrame(train, "label double, stems array<string>")
    test_rows = spark.createDataFrame([(i, *row) for i, row in enumerate(test)], "row long, review_id string, stems array<string>")
    fitted = naive_bayes.fit_term_model(train_rows)
    found = naive_bayes.log_odds(fitted, test_rows, ["review_id"], most_frequent=most_frequent).collect()
    expected = sorted(bayes_by_hand(train, [(key, terms or []) for key, terms in test]))
    assert [(r.review_id, pytest.approx(r.log_odds)) for r in sorted(found)] == expected
    assert all(r.prediction == float(r.log_odds > 0) for r in found)


def test_rating_drivers_add_up_to_the_margins(spark, tables):
    drivers = explain.rating_drivers(spark, tables).collect()
    summary = model.fit_logistic(spark, tables).first()
    assert len(drivers) == summary.nonzero_coefficients == len({r.slot for r in drivers})
    weights = {r.slot: r.coefficient for r in drivers}
    run, fitted = model.chosen_model(spark, tables)
    for row in fitted.transform(run.rows(spark)).select("features", "rawPrediction").take(50):
        margin = summary.intercept + sum(weights.get(i, 0.0) * v for i, v in zip(row.features.indices, row.features.values))
        assert margin == pytest.approx(row.rawPrediction[1])
    entries = Counter(r.slot for r in features.assemble_features(spark, tables).collect())
    assert all(r.reviews == entries[r.slot] for r in drivers)


def test_rating_drivers_name_what_sets_a_slot(spark, tables):
    by_block = defaultdict(list)
    for r in explain.rating_drivers(spark, tables).collect():
        by_block[r.block].append(r)
    assert set(by_block) == set(explain.BLOCKS)
    index = {(r.column_name, r.value): r.category_index for r in features.category_index(spark, tables).collect()}
    assert all(index["product_category", r.sources[0]] == r.slot for r in by_block["category"])
    votes = Counter(str(r.helpful_votes) for r in model.cleaned(spark, tables).where("product_category IS NOT NULL AND verified_purchase IS NOT NULL").collect())
    assert all(r.reviews == votes[r.sources[0]] for r in by_block["helpful_votes"])
    stems = {stem for r in text.stem_tokens(spark, tables).collect() for stem in r.stems}
    buckets = defaultdict(list)
    for r in text.tf.term_buckets(spark.createDataFrame([(s,) for s in sorted(stems)], "term string")).collect():
        buckets[r.bucket].append(r.term)
    begin = explain.first_slots(model.stored_features(spark, tables).encoding())["text"]
    assert all(r.sources == sorted(buckets[r.slot - begin]) for r in by_block["text"])


def test_best_model_parameters(spark, tables):
    rows = explain.best_model_parameters(spark, tables).collect()
    values = {r.parameter: r.value for r in rows}
    assert len(values) == len(rows) and None not in values.values()
    best = model.best_setting(spark, tables).first()
    assert (float(values["regParam"]), float(values["elasticNetParam"])) == (best.reg_param, best.elastic_net_param)
    assert (float(values["maxIter"]), float(values["tol"]), float(values["threshold"])) == (100, 1e-6, 0.5)
    assert values["fitIntercept"].lower() == values["standardization"].lower() == "true"
    fitted = model.trained_model(spark, tables).model()
    assert set(values) == {p.name for p in fitted.params if fitted.isDefined(p)}
