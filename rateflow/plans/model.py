"""Modelling jobs: encode, split, tune, refit, score and evaluate.

Training is done once per tables folder and stored under the shared
checkpoint folder: the fitted feature encoding, the encoded model rows with
their split draw, the cross-validation table and the refitted best model.
Every report below reads those artifacts, so scoring, evaluation and the
streaming scorer all use one model and one encoding. A run that stops midway
leaves an unfinished attempt folder that is simply never published; the next
run trains afresh.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rateflow.operators import encoding, evaluation
from rateflow.operators import model as lr
from rateflow.operators.sampling import split_label, with_uniform
from rateflow.operators.text_features import stop_word_list
from rateflow.plans.common import cleaned
from rateflow.session import checkpoint_root
from rateflow.sources.tables import read_stop_words, read_tuning_grid, table_path

SPLIT_SEED = 42
TRAIN_FRACTION = 0.7
CHOSEN_REG_PARAM = 0.2
CHOSEN_ELASTIC_NET_PARAM = 0.0
MAX_TUNING_SETTINGS = 10_000

# Bump when the training recipe changes, so stored models are not reused.
RECIPE_VERSION = "3"


MODEL_ROW_COLUMNS = ["row", "review_id", "star_rating", "label", "features", "u", "review_date", "product_category", "stems"]


def train_rows(rows: DataFrame) -> DataFrame:
    return rows.where(split_label("u", TRAIN_FRACTION) == F.lit("train"))


def test_rows(rows: DataFrame) -> DataFrame:
    return rows.where(split_label("u", TRAIN_FRACTION) == F.lit("test"))


def tuning_settings(spark: SparkSession, tables_dir: str):
    """(setting_id, reg_param, elastic_net_param) in grid order, plus folds and iterations."""
    grid = read_tuning_grid(spark, tables_dir)
    if grid.limit(MAX_TUNING_SETTINGS + 1).count() > MAX_TUNING_SETTINGS:
        raise ValueError(f"tuning grid larger than {MAX_TUNING_SETTINGS} settings")
    rows = grid.orderBy("setting_id").collect()
    folds = rows[0].num_folds if rows else 3
    max_iter = rows[0].max_iter if rows else 100
    return [(r.setting_id, r.reg_param, r.elastic_net_param) for r in rows], folds, max_iter


@dataclass
class TrainedModel:
    """Paths of a stored run: the encoding and encoded rows, then the tuned model."""

    features_root: str
    model_root: str | None = None

    @property
    def encoding_path(self) -> str:
        return f"{self.features_root}/encoding"

    @property
    def rows_path(self) -> str:
        return f"{self.features_root}/model_rows"

    @property
    def tuning_path(self) -> str:
        return f"{self.model_root}/cross_validation"

    @property
    def model_path(self) -> str:
        return f"{self.model_root}/best_model"

    def encoding(self) -> PipelineModel:
        return PipelineModel.load(self.encoding_path)

    def model(self) -> LogisticRegressionModel:
        return LogisticRegressionModel.load(self.model_path)

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.rows_path)

    def tuning(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.tuning_path)


def store_features(stop_words: list[str], stemmed: DataFrame, target: str) -> None:
    """Fit the encoding on all stemmed rows and write it with the encoded rows."""
    fitted, encoded = encoding.fit_and_encode(encoding.text_model(stop_words), stemmed)
    fitted.write().save(f"{target}/encoding")
    encoded.select(*MODEL_ROW_COLUMNS).write.mode("errorifexists").parquet(f"{target}/model_rows")


def store_chosen_model(spark: SparkSession, run: TrainedModel, target: str) -> None:
    """Fit the chosen setting on the training split and write the model."""
    train, _ = lr.prepare_training(train_rows(run.rows(spark)))
    lr.fit_logistic(train, CHOSEN_REG_PARAM, CHOSEN_ELASTIC_NET_PARAM).write().save(target)


def store_tuned_model(spark: SparkSession, tables_dir: str, run: TrainedModel, target: str) -> None:
    """Tune over the grid by k-fold AUC on the training split, refit the best, write both."""
    settings, folds, max_iter = tuning_settings(spark, tables_dir)
    rows, slots = compact_features(spark, tables_dir)
    train, parallelism = lr.prepare_training(train_rows(rows))
    cv = lr.cross_validate(
        train, [(reg, en) for _, reg, en in settings], folds=folds, max_iter=max_iter, seed=SPLIT_SEED,
        parallelism=parallelism,
    )
    metrics = [(sid, float(reg), float(en), float(m)) for (sid, reg, en), m in zip(settings, cv.avgMetrics)]
    spark.createDataFrame(
        metrics, "setting_id int, reg_param double, elastic_net_param double, mean_auc double"
    ).write.mode("errorifexists").parquet(f"{target}/cross_validation")
    # The stored model scores whole feature vectors.
    width = encoding.vector_width(run.rows(spark), "features")
    lr.on_whole_vectors(cv.bestModel, slots, width).write().save(f"{target}/best_model")


def _model_key(spark: SparkSession, tables_dir: str) -> str:
    """Identifies the stored results of the tables as they are now: their files' names, sizes and times."""
    files = None
    for table in ("reviews", "review_manifest", "stop_words", "tuning_grid"):
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        listed = reader.load(table_path(tables_dir, table)).select("path", "length", "modificationTime")
        files = listed if files is None else files.union(listed)
    digest = files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]
    text = f"{tables_dir}|{digest}|{RECIPE_VERSION}"
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def _published(spark: SparkSession, pointer: str) -> str | None:
    try:
        row = spark.read.parquet(pointer).first()
    except AnalysisException:
        return None
    return row.root if row is not None else None


def _publish(spark: SparkSession, pointer: str, root: str) -> None:
    spark.createDataFrame([(root,)], "root string").coalesce(1).write.mode("overwrite").parquet(pointer)


def _stored(spark: SparkSession, base: str, name: str, build) -> str:
    """Root of the published ``name`` artifact under ``base``, building it if absent.

    Each build writes into a fresh attempt folder and is published by a
    pointer written only after the build completes, so readers never see a
    half-written artifact and a failed build is simply rebuilt.
    """
    pointer = f"{base}/{name}_published"
    root = _published(spark, pointer)
    if root is None:
        root = f"{base}/{name}-{uuid.uuid4().hex}"
        build(root)
        _publish(spark, pointer, root)
    return root


def _base(spark: SparkSession, tables_dir: str) -> str:
    return f"{checkpoint_root(spark)}/rating_models/{_model_key(spark, tables_dir)}"


def stemmed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All cleaned rows with their stems in place of their text, stored once for every report that needs them.

    ``u``, the split draw of each row, is stored too, so the split is fixed
    before any model is fitted; ``row`` tells repeated rows apart.
    """

    def store(target: str) -> None:
        rows = with_uniform(cleaned(spark, tables_dir, keep=("review_date", "file_name", "ingested_at")), SPLIT_SEED)
        encoding.store_stems(rows, stop_word_list(read_stop_words(spark, tables_dir)), target)

    return spark.read.parquet(_stored(spark, _base(spark, tables_dir), "stemmed_rows", store))


def stored_features(spark: SparkSession, tables_dir: str) -> TrainedModel:
    """The stored encoding and encoded rows for ``tables_dir``."""

    def store(target: str) -> None:
        store_features(stop_word_list(read_stop_words(spark, tables_dir)), stemmed_rows(spark, tables_dir), target)

    return TrainedModel(_stored(spark, _base(spark, tables_dir), "features", store))


def compact_features(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, np.ndarray]:
    """The encoded rows with only the used slots in their vectors, and these slots; stored once for all reports."""
    run = stored_features(spark, tables_dir)
    root = _stored(
        spark, _base(spark, tables_dir), "compact_features", lambda target: encoding.store_used_slots(run.rows(spark), target)
    )
    return encoding.read_used_slots(spark, root)


def trained_model(spark: SparkSession, tables_dir: str) -> TrainedModel:
    """The stored tuned model for ``tables_dir``, training one if none is published."""
    base = _base(spark, tables_dir)
    run = stored_features(spark, tables_dir)
    run.model_root = _stored(spark, base, "model", lambda target: store_tuned_model(spark, tables_dir, run, target))
    return run


def chosen_model(spark: SparkSession, tables_dir: str) -> tuple[TrainedModel, LogisticRegressionModel]:
    """The stored features and the model with the chosen setting, fitted once."""
    base = _base(spark, tables_dir)
    run = stored_features(spark, tables_dir)
    root = _stored(spark, base, "chosen_model", lambda target: store_chosen_model(spark, run, target))
    return run, LogisticRegressionModel.load(root)


# ---- reports -----------------------------------------------------------------


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the chosen setting (ridge, reg_param 0.2) on the training split.

    One row: num_coefficients, nonzero_coefficients, intercept and the exact
    train AUC of the fitted probabilities.
    """
    run, fitted = chosen_model(spark, tables_dir)
    n, nonzero, intercept = lr.coefficient_summary(fitted)
    scored = lr.probabilities(fitted, train_rows(run.rows(spark)), ["label"])
    auc = evaluation.area_under_roc(scored, "label", "probability").first().auc
    return spark.createDataFrame(
        [(n, nonzero, intercept, auc)],
        "num_coefficients int, nonzero_coefficients int, intercept double, train_auc double",
    )


def cross_validate_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean k-fold validation AUC of every tuning setting."""
    return trained_model(spark, tables_dir).tuning(spark)


def predict_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best model's probability and class for every test row."""
    run = trained_model(spark, tables_dir)
    return lr.probabilities(run.model(), test_rows(run.rows(spark)), ["review_id", "label"])


def best_setting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best setting (first in grid order among equals) and its test AUC."""
    run = trained_model(spark, tables_dir)
    tuning = run.tuning(spark)
    best = tuning.orderBy(F.col("mean_auc").desc(), F.col("setting_id").asc()).first()
    scored = lr.probabilities(run.model(), test_rows(run.rows(spark)), ["label"])
    auc = evaluation.area_under_roc(scored, "label", "probability").first().auc
    return spark.createDataFrame(
        [(best.setting_id, best.reg_param, best.elastic_net_param, best.mean_auc, auc)],
        "setting_id int, reg_param double, elastic_net_param double, mean_auc double, test_auc double",
    )


def evaluate_test_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, accuracy, precision, recall, F1 and exact AUC on the test split."""
    scored = predict_test_split(spark, tables_dir)
    metrics = evaluation.classification_metrics(scored, "label", "prediction").first()
    auc = evaluation.area_under_roc(scored, "label", "probability").first().auc
    return spark.createDataFrame(
        [(*metrics, auc)],
        "tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, precision double, recall double, "
        "f1 double, auc double",
    )


def training_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC curve of the best model on its own training rows."""
    run = trained_model(spark, tables_dir)
    scored = lr.probabilities(run.model(), train_rows(run.rows(spark)), ["label"])
    return evaluation.roc_curve(scored, "label", "probability")


def precision_recall_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the best model on the test rows at each distinct probability."""
    return evaluation.precision_recall_curve(predict_test_split(spark, tables_dir), "label", "probability")


def score_reviews(
    encoding_model: PipelineModel, model: LogisticRegressionModel, cleaned_rows: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Encode cleaned rows with a fitted encoding and score them; columns in ``keep`` stay beside review_id."""
    encoded = encoding.encode(encoding_model, cleaned_rows)
    return lr.probabilities(model, encoded, ["review_id", *keep])


def score_all_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of a rating above 3, and the class, for every encodable cleaned row."""
    run = trained_model(spark, tables_dir)
    return score_reviews(run.encoding(), run.model(), cleaned(spark, tables_dir))
