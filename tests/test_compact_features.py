"""Models are tuned on vectors without unused slots, and equal settings are fitted once."""

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import Vectors

from rateflow.operators import encoding
from rateflow.operators import model as lr


def _rows(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(80):
        values = {3: float(rng.normal()), 500: 1.0 + i % 3, 99_000: 0.0}
        rows.append((i, float(values[3] + rng.normal() > 0), Vectors.sparse(100_000, values)))
    rows.append((80, 1.0, Vectors.sparse(100_000, {})))
    return spark.createDataFrame(rows, ["row", "label", "features"])


def test_only_used_slots_are_kept(spark, tmp_path):
    rows = _rows(spark)
    compact = encoding.store_used_slots(rows, str(tmp_path / "compact"))
    _, slots = encoding.read_used_slots(spark, str(tmp_path / "compact"))
    assert slots.tolist() == [3, 500]
    assert encoding.vector_width(compact, "features") == 2
    given = {r.row: r.features.toArray()[[3, 500]].tolist() for r in rows.collect()}
    assert {r.row: r.features.toArray().tolist() for r in compact.collect()} == given
    whole, small = lr.fit_logistic(rows), lr.fit_logistic(compact)
    assert np.allclose(whole.coefficients.toArray()[[3, 500]], small.coefficients.toArray(), atol=1e-6)


def test_dense_vectors_keep_their_used_slots(spark, tmp_path):
    rows = [(0, Vectors.dense([0.0, 2.0, 0.0, 1.0])), (1, Vectors.sparse(4, {1: 0.0, 3: 5.0})), (2, Vectors.dense([0.0] * 4))]
    compact = encoding.store_used_slots(spark.createDataFrame(rows, ["row", "features"]), str(tmp_path / "compact"))
    found = {r.row: r.features for r in compact.collect()}
    assert found == {0: Vectors.sparse(2, {0: 2.0, 1: 1.0}), 1: Vectors.sparse(2, {1: 5.0}), 2: Vectors.sparse(2, {})}


def test_settings_without_penalty_are_one_model(spark, tmp_path, monkeypatch):
    fitted, grid = [], lr.param_grid
    monkeypatch.setattr(lr, "param_grid", lambda model, settings: fitted.extend(settings) or grid(model, settings))
    compact = encoding.store_used_slots(_rows(spark), str(tmp_path / "compact"))
    areas = lr.cross_validate(compact, [(0.0, 0.0), (0.0, 0.5), (0.2, 0.5), (0.0, 1.0), (0.2, 0.0)], max_iter=20).avgMetrics
    assert fitted == [(0.0, 0.0), (0.2, 0.5), (0.2, 0.0)]
    assert len(areas) == 5 and areas[0] == areas[1] == areas[3]


def test_a_model_of_used_slots_scores_whole_vectors(spark, tmp_path):
    rows = _rows(spark)
    compact = encoding.store_used_slots(rows, str(tmp_path / "compact"))
    small = lr.fit_logistic(compact, reg_param=0.1, elastic_net_param=0.5, max_iter=20)
    lr.on_whole_vectors(small, np.array([3, 500]), 100_000).write().save(str(tmp_path / "model"))
    whole = LogisticRegressionModel.load(str(tmp_path / "model"))
    given = {r.row: (r.probability, r.prediction) for r in lr.probabilities(small, compact, ["row"]).collect()}
    found = {r.row: (r.probability, r.prediction) for r in lr.probabilities(whole, rows, ["row"]).collect()}
    assert found.keys() == given.keys() and all(np.allclose(found[row], given[row]) for row in given)
    assert (whole.numFeatures, whole.getRegParam(), whole.getElasticNetParam(), whole.getMaxIter()) == (100_000, 0.1, 0.5, 20)


def test_fits_overlap_even_if_one_could_use_all_cores(spark, monkeypatch):
    monkeypatch.setattr(lr, "LEAST_ROWS_PER_PARTITION", 5)
    rows = _rows(spark).repartition(2 * spark.sparkContext.defaultParallelism)
    train, at_once = lr.prepare_training(rows)
    assert train.rdd.getNumPartitions() == 16 and at_once == 2
