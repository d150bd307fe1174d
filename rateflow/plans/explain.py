"""What the rating model has learned and how it was set up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoderModel, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.operators import text_features as tf
from rateflow.plans.model import chosen_model, stemmed_rows, trained_model

# The blocks of the feature vector, in order.
BLOCKS = ["category", "verified", "helpful_votes", "word_count", "text"]


def first_slots(encoding: PipelineModel) -> dict[str, int]:
    """Where each block begins; an encoder's largest index or value has no slot."""
    sizes = [size for stage in encoding.stages if isinstance(stage, OneHotEncoderModel) for size in stage.categorySizes]
    return dict(zip(BLOCKS, np.cumsum([0, *[size - 1 for size in sizes]]).tolist()))


def slot_sources(spark: SparkSession, encoding: PipelineModel, stemmed: DataFrame) -> DataFrame:
    """(slot, sources): the category, flag or stems that set each slot of those blocks."""
    begins = first_slots(encoding)
    indexer = next(stage for stage in encoding.stages if isinstance(stage, StringIndexerModel))
    labels = [
        (begins[block] + i, [label])
        for block, values in zip(BLOCKS, indexer.labelsArray)
        for i, label in enumerate(values[:-1])
    ]
    stems = tf.term_buckets(stemmed.select(F.explode("stems").alias("term")).distinct())
    by_slot = stems.groupBy((F.col("bucket") + begins["text"]).alias("slot")).agg(F.array_sort(F.collect_list("term")))
    return spark.createDataFrame(labels, "slot int, sources array<string>").union(by_slot)


def rating_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each slot with a non-zero coefficient: what sets it, in how many reviews, and its weight.

    All tables joined here have at most one row per slot.
    """
    run, model = chosen_model(spark, tables_dir)
    encoding = run.encoding()
    begins = first_slots(encoding)
    coefficients = model.coefficients.toArray()
    slots = np.flatnonzero(coefficients)
    weights = spark.createDataFrame(
        pa.table({"slot": pa.array(slots, pa.int32()), "coefficient": pa.array(coefficients[slots], pa.float64())})
    )
    used = run.rows(spark).select(F.explode(tf.vector_entries("features", "slot", "value")).alias("e")).where("e.value != 0")
    reviews = used.groupBy("e.slot").agg(F.count(F.lit(1)).alias("reviews"))
    block = F.lit(BLOCKS[0])
    for name in BLOCKS[1:]:
        block = F.when(F.col("slot") >= begins[name], F.lit(name)).otherwise(block)
    number = F.col("slot") - F.when(F.col("block") == "helpful_votes", begins["helpful_votes"]).otherwise(begins["word_count"])
    is_count = F.col("block").isin("helpful_votes", "word_count")
    sources = slot_sources(spark, encoding, stemmed_rows(spark, tables_dir))
    return (
        weights.join(reviews, "slot", "left")
        .join(sources, "slot", "left")
        .withColumn("block", block)
        .select(
            "slot",
            "block",
            F.when(is_count, F.array(number.cast("string"))).otherwise(F.col("sources")).alias("sources"),
            F.coalesce("reviews", F.lit(0)).alias("reviews"),
            "coefficient",
        )
    )


def best_model_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parameter of the tuned and refitted model with its value as text, defaults included."""
    found = trained_model(spark, tables_dir).model().extractParamMap()
    return spark.createDataFrame([(param.name, str(value)) for param, value in found.items()], "parameter string, value string")
