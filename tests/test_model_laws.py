"""Logistic-regression laws on a small hand-built training set."""

import math
import random

import numpy as np
from pyspark.ml.linalg import Vectors

from rateflow.operators import model as lr


def _training_rows(spark, n=300, seed=5):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        x = [rnd.gauss(0, 1), rnd.gauss(2, 3), float(rnd.randint(0, 4))]
        margin = 0.8 * x[0] - 0.3 * x[1] + 0.5 * x[2] - 0.4
        label = 1.0 if rnd.random() < 1 / (1 + math.exp(-margin)) else 0.0
        rows.append((label, Vectors.dense(x)))
    return spark.createDataFrame(rows, ["label", "features"]), rows


def test_ridge_solution_has_zero_penalised_gradient(spark):
    df, rows = _training_rows(spark)
    reg = 0.2
    fitted = lr.fit_logistic(df, reg_param=reg, elastic_net_param=0.0)
    X = np.array([r[1].toArray() for r in rows])
    y = np.array([r[0] for r in rows])
    w = fitted.coefficients.toArray()
    b = fitted.intercept
    p = 1 / (1 + np.exp(-(X @ w + b)))
    sigma = X.std(axis=0, ddof=1)
    grad_w = X.T @ (p - y) / len(y) + reg * w * sigma**2
    grad_b = np.mean(p - y)
    assert np.max(np.abs(grad_w)) < 1e-4 and abs(grad_b) < 1e-4


def test_probability_is_sigmoid_of_margin(spark):
    df, _ = _training_rows(spark)
    fitted = lr.fit_logistic(df, reg_param=0.1, elastic_net_param=0.5)
    w = fitted.coefficients.toArray()
    for row in lr.probabilities(fitted, df, ["features"]).take(20):
        margin = float(np.dot(row.features.toArray(), w) + fitted.intercept)
        assert math.isclose(row.probability, 1 / (1 + math.exp(-margin)), rel_tol=1e-9)
        assert row.prediction == (1.0 if row.probability > 0.5 else 0.0)


def test_cross_validation_picks_first_best(spark):
    df, _ = _training_rows(spark, n=200)
    settings = [(5.0, 1.0), (0.0, 0.0), (0.0, 0.5)]
    cv = lr.cross_validate(df, settings, folds=3, max_iter=50, seed=42)
    assert cv.avgMetrics[0] == 0.5  # every coefficient zeroed: constant scores
    assert abs(cv.avgMetrics[1] - cv.avgMetrics[2]) < 1e-6
    best = max(range(3), key=lambda i: (cv.avgMetrics[i], -i))
    assert cv.bestModel.getRegParam() == settings[best][0]
