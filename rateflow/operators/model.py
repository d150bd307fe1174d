"""Logistic-regression rating classifier: fit, tune, score.

Fitting and tuning use MLlib's distributed L-BFGS / OWL-QN: each iteration
broadcasts the coefficients and aggregates gradients over the partitions of
the training rows, which MLlib caches in blocks, so the cost grows with rows
and partitions, not with a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Every partition merges a dense gradient, as wide as the feature vector, in
# each iteration; with fewer rows than this, merging takes longer than computing.
LEAST_ROWS_PER_PARTITION = 100_000

# Gradients merged by one task on the way to the driver, and about as many as reach it.
MERGED_AT_ONCE = 6


def prepare_training(train: DataFrame) -> tuple[DataFrame, int]:
    """Training rows in partitions worth merging, and how many models to fit at once.

    Stored rows are read in partitions that follow the data's size; only small
    ones are put together, and the cores that this leaves free fit further models.
    Between two steps of a fit its cores wait for new coefficients, so there are
    twice as many fits as the cores could hold, and never fewer than two.
    """
    partitions = max(1, min(train.rdd.getNumPartitions(), train.count() // LEAST_ROWS_PER_PARTITION))
    cores = train.sparkSession.sparkContext.defaultParallelism
    return train.coalesce(partitions), max(2, 2 * cores // partitions)


def in_parallel(spark: SparkSession, work: Callable, inputs: Iterable, at_once: int) -> list:
    """``work`` on each input, several at a time: for Spark jobs that leave cores free."""
    with ThreadPool(at_once) as pool:
        return pool.map(inheritable_thread_target(spark)(work), inputs, chunksize=1)


def logistic_regression(
    reg_param: float = 0.0, elastic_net_param: float = 0.0, max_iter: int = 100, partitions: int = 1, family: str = "binomial"
) -> LogisticRegression:
    """Binary logistic regression with intercept on standardised features.

    Penalty: reg_param * ((1 - a) / 2 * ||w||^2 + a * ||w||_1), a = elastic_net_param;
    convergence tolerance 1e-6; class 1 when its probability exceeds 0.5.
    Gradients of many ``partitions`` are merged in more steps.
    """
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net_param,
        tol=1e-6,
        fitIntercept=True,
        standardization=True,
        threshold=0.5,
        family=family,
        aggregationDepth=max(2, math.ceil(math.log(partitions, MERGED_AT_ONCE))),
    )


def fit_logistic(train: DataFrame, reg_param: float = 0.2, elastic_net_param: float = 0.0, max_iter: int = 100) -> LogisticRegressionModel:
    return logistic_regression(reg_param, elastic_net_param, max_iter, train.rdd.getNumPartitions()).fit(train)


def on_whole_vectors(model: LogisticRegressionModel, slots: np.ndarray, width: int) -> LogisticRegressionModel:
    """The model as one of vectors with ``width`` slots, fitted on vectors that held only ``slots`` of them.

    The other slots get no weight, as if they had been zero in every training row.
    """
    coefficients = np.zeros(width)
    coefficients[slots] = model.coefficients.toArray()
    whole = LogisticRegressionModel._create_from_java_class(
        "org.apache.spark.ml.classification.LogisticRegressionModel", model.uid, Vectors.dense(coefficients), model.intercept
    )
    return model._copyValues(whole)


def area_on(model, rows: DataFrame) -> float:
    """Exact area under ROC of a fitted model on rows that hold both labels."""
    return exact_auc_evaluator().evaluate(model.transform(rows))


def exact_auc_evaluator() -> BinaryClassificationEvaluator:
    """Area under ROC with no down-sampling: tied scores form one point."""
    return BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC", numBins=0
    )


def param_grid(lr: LogisticRegression, settings: list[tuple[float, float]]):
    """One parameter map per (reg_param, elastic_net_param), in the given order."""
    return [{lr.regParam: reg, lr.elasticNetParam: en} for reg, en in settings]


def cross_validate(
    train: DataFrame,
    settings: list[tuple[float, float]],
    folds: int = 3,
    max_iter: int = 100,
    seed: int = 42,
    parallelism: int = 1,
) -> CrossValidatorModel:
    """k-fold cross-validation of every setting by exact AUC; refits the best.

    The best setting is the first with the highest mean validation AUC, so
    ties go to the earliest setting in grid order. Without a penalty, its
    mix changes nothing: such settings are one model, which is fitted once.
    """
    models = [(reg, mix if reg else 0.0) for reg, mix in settings]
    distinct = list(dict.fromkeys(models))
    # Every fold is cached with all its columns.
    train = train.select("label", "features")
    lr = logistic_regression(max_iter=max_iter, partitions=train.rdd.getNumPartitions())
    cv = CrossValidator(
        estimator=lr,
        estimatorParamMaps=param_grid(lr, distinct),
        evaluator=exact_auc_evaluator(),
        numFolds=folds,
        seed=seed,
        parallelism=parallelism,
    )
    fitted = cv.fit(train)
    return CrossValidatorModel(fitted.bestModel, [fitted.avgMetrics[distinct.index(model)] for model in models])


def probabilities(model: LogisticRegressionModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Score rows: probability of class 1 and the predicted class."""
    scored = model.transform(rows)
    return scored.select(
        *keep,
        vector_to_array(F.col("probability"))[1].alias("probability"),
        F.col("prediction"),
    )


def coefficient_summary(model: LogisticRegressionModel) -> tuple[int, int, float]:
    """(number of coefficients, number non-zero, intercept)."""
    coefficients = model.coefficients
    return int(coefficients.size), int(coefficients.numNonzeros()), float(model.intercept)
