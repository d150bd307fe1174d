"""Evaluators on the small worked example and on edge cases."""

import math

import pytest

from rateflow.operators import evaluation as ev

ROWS = [(1, 0.9, 1), (1, 0.6, 1), (0, 0.6, 1), (1, 0.4, 0), (0, 0.2, 0)]
SCHEMA = "label int, score double, prediction int"


@pytest.fixture(params=[False, True], ids=["given-order", "reversed"])
def example(spark, request):
    rows = list(reversed(ROWS)) if request.param else ROWS
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_confusion_and_metrics(example):
    cells = {(r.label, r.prediction): r["count"] for r in ev.confusion_matrix(example).collect()}
    assert cells == {(1, 1): 2, (0, 1): 1, (1, 0): 1, (0, 0): 1}
    m = ev.classification_metrics(example).first()
    assert math.isclose(m.accuracy, 0.6)
    for v in (m.precision, m.recall, m.f1):
        assert math.isclose(v, 2 / 3)


def test_roc_and_auc(example):
    points = [(r.point, r.fpr, r.tpr) for r in ev.roc_curve(example, ranges=2).orderBy("point").collect()]
    expected = [(0, 0, 0), (1, 0, 1 / 3), (2, 0.5, 2 / 3), (3, 0.5, 1), (4, 1, 1)]
    assert len(points) == len(expected)
    for got, want in zip(points, expected):
        assert got[0] == want[0] and math.isclose(got[1], want[1]) and math.isclose(got[2], want[2])
    assert math.isclose(ev.area_under_roc(example, ranges=3).first().auc, 0.75)
    assert math.isclose(ev.approx_area_under_roc(example).first().auc, 0.75)


def test_single_class_predictions(spark):
    rows = [(1, 0.7, 1), (0, 0.7, 1), (1, 0.7, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    cells = {(r.label, r.prediction): r["count"] for r in ev.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 0, (0, 1): 1, (1, 0): 0, (1, 1): 2}
    m = ev.classification_metrics(df).first()
    assert math.isclose(m.recall, 1.0) and math.isclose(m.precision, 2 / 3)
    assert math.isclose(ev.area_under_roc(df).first().auc, 0.5)


def test_missing_class_gives_null_auc_and_no_curve(spark):
    df = spark.createDataFrame([(1, 0.3, 0), (1, 0.8, 1)], SCHEMA)
    assert ev.area_under_roc(df).first().auc is None
    assert ev.roc_curve(df).count() == 0
    m = ev.classification_metrics(df.where("label = 0")).first()
    assert m.accuracy is None and m.precision is None


def test_auc_matches_pairwise_count_with_many_ranges(spark):
    import random

    rnd = random.Random(7)
    rows = [(rnd.randint(0, 1), float(rnd.randint(0, 40)) / 40, 0) for _ in range(400)]
    df = spark.createDataFrame(rows, SCHEMA)
    pos = [s for lab, s, _ in rows if lab == 1]
    neg = [s for lab, s, _ in rows if lab == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert math.isclose(ev.area_under_roc(df, ranges=7).first().auc, wins / (len(pos) * len(neg)))
    approx = ev.approx_area_under_roc(df, max_points=10).first().auc
    assert abs(approx - wins / (len(pos) * len(neg))) < 0.05


def test_reduced_curve_keeps_heavy_scores_apart(spark):
    # Two neighbouring scores hold most rows, among 1,500 scores with one row each.
    light = [(i % 2, float(i), 1) for i in range(1500)]
    heavy = [(1, 701.5, 9000), (0, 701.5, 1000), (1, 701.25, 1000), (0, 701.25, 9000)]
    counted = spark.createDataFrame(light + heavy, "label int, score double, n int")
    df = counted.selectExpr("label", "score", "explode(sequence(1, n)) AS copy")
    exact = ev.area_under_roc(df).first().auc
    assert exact > 0.8
    assert abs(ev.approx_area_under_roc(df).first().auc - exact) < 0.0021


def test_precision_recall_points(example):
    got = [(r.point, r.threshold, r.precision, r.recall) for r in ev.precision_recall_curve(example, ranges=2).orderBy("point").collect()]
    expected = [(1, 0.9, 1.0, 1 / 3), (2, 0.6, 2 / 3, 2 / 3), (3, 0.4, 3 / 4, 1.0), (4, 0.2, 3 / 5, 1.0)]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[0] == e[0] and math.isclose(g[1], e[1]) and math.isclose(g[2], e[2]) and math.isclose(g[3], e[3])
