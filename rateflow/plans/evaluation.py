"""Evaluation reports over vote-based stand-in predictions of cleaned reviews.

The stand-in score, (helpful + 1) / (total + 2), needs no model, so these
jobs check the evaluators on the full cleaned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rateflow.operators import evaluation as ev
from rateflow.plans.common import listed


def stand_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.stand_in_predictions(listed(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four (label, prediction) cells with their counts."""
    return ev.confusion_matrix(stand_in(spark, tables_dir))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tp, fp, fn, tn, accuracy, precision, recall and F1."""
    return ev.classification_metrics(stand_in(spark, tables_dir))


def area_under_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the stand-in scores."""
    return ev.area_under_roc(stand_in(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points of the stand-in scores, one per distinct threshold."""
    return ev.roc_curve(stand_in(spark, tables_dir))


def approx_area_under_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve reduced to at most 1,000 points."""
    return ev.approx_area_under_roc(stand_in(spark, tables_dir), max_points=1000)
