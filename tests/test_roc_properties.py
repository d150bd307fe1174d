"""Two-level ROC/AUC running sums agree with direct computation for any range count."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rateflow.operators import evaluation as ev

ROWS = st.lists(st.tuples(st.integers(0, 1), st.integers(0, 12)), min_size=2, max_size=60)


def brute_roc(rows):
    p = sum(lab for lab, _ in rows)
    n = len(rows) - p
    points = [(0.0, 0.0)]
    for s in sorted({s for _, s in rows}, reverse=True):
        tp = sum(1 for lab, x in rows if lab == 1 and x >= s)
        fp = sum(1 for lab, x in rows if lab == 0 and x >= s)
        points.append((fp / n, tp / p))
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for la, a in rows if la == 1 for lb, b in rows if lb == 0)
    return points, wins / (p * n)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS, st.integers(1, 9))
def test_roc_and_auc_match_brute_force(spark, rows, ranges):
    if len({lab for lab, _ in rows}) < 2:
        rows = rows + [(1 - rows[0][0], 5)]
    df = spark.createDataFrame([(lab, s / 4.0) for lab, s in rows], "label int, score double")
    rows = [(lab, s / 4.0) for lab, s in rows]
    points, auc = brute_roc(rows)
    got = [(r.fpr, r.tpr) for r in ev.roc_curve(df, ranges=ranges).orderBy("point").collect()]
    assert len(got) == len(points)
    assert all(math.isclose(a, c) and math.isclose(b, d) for (a, b), (c, d) in zip(got, points))
    assert math.isclose(ev.area_under_roc(df, ranges=ranges).first().auc, auc)
