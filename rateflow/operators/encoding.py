"""Feature encoding of cleaned reviews for the rating classifier.

The encoding is a ``pyspark.ml`` pipeline, fitted once and saved with the
model, so batch and streaming scoring apply exactly the same transformation:

1. tokens of the clean body, stop words removed, Porter2 stems;
2. category and verified flag indexed by descending frequency and one-hot
   encoded with the last index dropped (k values -> width k - 1);
3. helpful votes and word count one-hot encoded with the value itself as the
   slot (width = largest value seen);
4. stems hashed into 262,144 buckets and weighted by IDF;
5. the five vectors concatenated, in that order, into ``features``.

Each estimator is fitted on the rows its statistic is defined over: the
indexes and IDF on every cleaned row, the count widths on rows with usable
counts. Fitted state that reaches the driver (category labels, count widths,
one IDF vector) is bounded by the number of categories and buckets, never by
the number of rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    IDF,
    OneHotEncoder,
    OneHotEncoderModel,
    RegexTokenizer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateflow.functions.text import TOKEN_PATTERN, binary_label
from rateflow.operators import text_features as tf
from rateflow.session import reliable_checkpoint, stored

CATEGORY_COLUMNS = ["product_category", "verified_purchase"]
COUNT_COLUMNS = ["helpful_votes", "wordCount"]
VECTOR_COLUMNS = [
    "product_category_vector",
    "verified_purchase_vector",
    "helpful_votes_vector",
    "wordCount_vector",
    "tfidf",
]


class PorterStemmer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage replacing each token of an array column by its Porter2 stem."""

    @keyword_only
    def __init__(self, inputCol: str = "kept", outputCol: str = "stems"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return tf.stem_tokens(dataset, self.getInputCol(), self.getOutputCol())


def category_index(cleaned: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Per column and distinct non-null value: frequency and index.

    Index 0 is the most frequent value; equal frequencies go in ascending
    code-point order, the order ``StringIndexer`` uses. One scan: each row
    emits (column, value) pairs, aggregated with map-side combine; the
    ranking window then sees only distinct values.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    counts = (
        cleaned.select(F.explode(pairs).alias("p"))
        .where(F.col("p.value").isNotNull())
        .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    order = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.withColumn("category_index", (F.row_number().over(order) - 1).cast("int"))


def text_stages(stop_words: list[str]) -> list:
    """Tokens of the clean body, stop words removed, then stems."""
    return [
        RegexTokenizer(inputCol="clean_review_body", outputCol="tokens", pattern=TOKEN_PATTERN, gaps=False),
        tf.stop_words_remover(stop_words, "tokens", "kept"),
        PorterStemmer(inputCol="kept", outputCol="stems"),
    ]


def with_count_doubles(df: DataFrame) -> DataFrame:
    """Helpful votes and word count as doubles, the encoder's input type."""
    return df.withColumn("helpful_votes_value", F.col("helpful_votes").cast("double")).withColumn(
        "wordCount_value", F.col("wordCount").cast("double")
    )


def categories_complete() -> F.Column:
    return F.col("product_category").isNotNull() & F.col("verified_purchase").isNotNull()


def counts_usable() -> F.Column:
    return (
        F.col("helpful_votes").isNotNull()
        & F.col("wordCount").isNotNull()
        & (F.col("helpful_votes") >= 0)
        & (F.col("wordCount") >= 0)
    )


def fit_category_encoders(fit_on: DataFrame, unseen: str = "error"):
    """Fit the frequency indexer and the drop-last one-hot encoder of the categories.

    The indexer counts every row with a value in each column; the encoder's
    widths follow the number of indexed values. With ``unseen='keep'`` an
    unseen value gets its own slot instead of failing.
    """
    indexer = StringIndexer(
        inputCols=CATEGORY_COLUMNS,
        outputCols=[f"{c}_index" for c in CATEGORY_COLUMNS],
        stringOrderType="frequencyDesc",
        handleInvalid="keep" if unseen == "keep" else "skip",
    ).fit(fit_on)
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in CATEGORY_COLUMNS],
        outputCols=[f"{c}_vector" for c in CATEGORY_COLUMNS],
        dropLast=True,
        handleInvalid=unseen,
    ).fit(indexer.transform(fit_on.where(categories_complete())))
    return indexer, encoder


def fit_count_encoder(fit_on: DataFrame, unseen: str = "error"):
    """Fit the one-hot encoder of the counts: width = largest value seen.

    With ``unseen='keep'`` the largest value has a slot too, and one more slot
    stands for all values above it.
    """
    return OneHotEncoder(
        inputCols=[f"{c}_value" for c in COUNT_COLUMNS],
        outputCols=[f"{c}_vector" for c in COUNT_COLUMNS],
        dropLast=unseen != "keep",
        handleInvalid=unseen,
    ).fit(with_count_doubles(fit_on.where(counts_usable())))


def text_model(stop_words: list[str]) -> PipelineModel:
    """The text stages as a pipeline; none of them is fitted on data."""
    return PipelineModel(stages=text_stages(stop_words))


def store_stems(cleaned: DataFrame, stop_words: list[str], target: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Write the cleaned rows with ``stems`` in place of their text; fails if ``target`` exists.

    ``keep`` may name what the stems come from, to be stored too: ``tokens``, and
    ``kept``, those without stop words.

    Adds ``row``, a number that tells repeated rows apart. Whatever is fitted
    or counted later reads these rows and never stems the text again.
    """
    stemmed = text_model(stop_words).transform(cleaned).drop("clean_review_body", *{"tokens", "kept"} - set(keep))
    return stored(stemmed.withColumn("row", F.monotonically_increasing_id()), target)


def fit_and_encode(
    text: PipelineModel, stemmed: DataFrame, unseen: str = "error", fit_rows: F.Column | None = None
) -> tuple[PipelineModel, DataFrame]:
    """Fit the feature encoders on stored rows with stems and encode those rows.

    ``unseen`` is the policy for categories or counts not seen in fitting:
    'error' (the default, all rows are fitted on), or 'keep' to reserve a slot
    for them, needed when ``fit_rows`` restricts fitting to a subset such as
    the training split. Returns the whole feature pipeline, text stages
    included, whose transform adds ``features``, and the encoded rows.
    """
    hashing = tf.hashing_tf("stems", "term_freqs")
    fit_on = stemmed if fit_rows is None else stemmed.where(fit_rows)
    idf = IDF(inputCol="term_freqs", outputCol="tfidf", minDocFreq=1).fit(hashing.transform(fit_on))
    indexer, category_encoder = fit_category_encoders(fit_on, unseen)
    count_encoder = fit_count_encoder(fit_on, unseen)
    assembler = VectorAssembler(inputCols=VECTOR_COLUMNS, outputCol="features")
    stages = [hashing, idf, indexer, CountsAsDoubles(), category_encoder, count_encoder, assembler]
    encoded = with_compact_metadata(PipelineModel(stages=stages).transform(encodable(stemmed)), "features")
    return PipelineModel(stages=[*text.stages, *stages]), encoded.withColumn("label", binary_label("star_rating"))


class CountsAsDoubles(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage adding the count columns as doubles for the encoder."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_count_doubles(dataset)


def encodable(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows every encoder can encode: categories present, counts usable."""
    return cleaned.where(categories_complete() & counts_usable())


def vector_width(df: DataFrame, col: str) -> int:
    """Width of a vector column, from its ML attribute metadata."""
    attrs = df.schema[col].metadata.get("ml_attr", {})
    if "num_attrs" in attrs:
        return int(attrs["num_attrs"])
    return sum(len(group) for group in attrs.get("attrs", {}).values())


def with_compact_metadata(df: DataFrame, col: str) -> DataFrame:
    """Keep only the width in a vector column's metadata.

    The assembler describes every slot of its output (hundreds of thousands
    of attributes for hashed text); that metadata is part of the schema and
    would be serialised into every task of every optimiser iteration.
    Estimators only need the width.
    """
    width = vector_width(df, col)
    return df.withColumn(col, F.col(col).alias(col, metadata={"ml_attr": {"num_attrs": width}}))


def used_slots(rows: DataFrame) -> np.ndarray:
    """The slots of ``features`` that aren't zero in every row, in order; at most the vectors' width."""
    entries = rows.select(F.explode(tf.vector_entries("features", "slot", "value")).alias("e")).where("e.value != 0")
    return np.sort(entries.select("e.slot").distinct().toArrow()["slot"].to_numpy())


def store_used_slots(rows: DataFrame, target: str) -> DataFrame:
    """Write the rows with only the used slots in their ``features``, in the same order; fails if ``target`` exists.

    A slot that is zero in every row gets no coefficient and changes no other, so models
    fitted on these vectors score alike. But every step of a fit sends gradients as wide
    as the vectors, and hashed text leaves most slots of a small vocabulary unused.
    """
    spark, slots = rows.sparkSession, used_slots(rows)

    @F.arrow_udf(VectorUDT.sqlType())
    def with_used_slots(indices: pa.Array, values: pa.Array) -> pa.Array:
        found = values.flatten().to_numpy(zero_copy_only=False)
        used = found != 0
        places = np.searchsorted(slots, indices.flatten().to_numpy(zero_copy_only=False)[used])
        ends = np.append(0, np.cumsum(values.value_lengths().to_numpy(zero_copy_only=False)))
        ends = pa.array(np.append(0, np.cumsum(used))[ends], pa.int32())
        kind, size = np.zeros(len(values), np.int8), np.full(len(values), len(slots), np.int32)
        lists = [pa.ListArray.from_arrays(ends, pa.array(kept)) for kept in (places.astype(np.int32), found[used])]
        return pa.StructArray.from_arrays([pa.array(kind), pa.array(size), *lists], ["type", "size", "indices", "values"])

    sparse = with_used_slots(*tf.vector_parts("features"))
    others = [c for c in rows.columns if c != "features"]
    rows.select(*others, sparse.alias("features")).write.parquet(f"{target}/rows")
    spark.createDataFrame(pa.table({"slot": slots})).write.parquet(f"{target}/slots")
    return read_used_slots(spark, target)[0]


def read_used_slots(spark: SparkSession, target: str) -> tuple[DataFrame, np.ndarray]:
    """The rows that ``store_used_slots`` wrote, and for each slot of their vectors the slot it was."""
    slots = np.sort(spark.read.parquet(f"{target}/slots").toArrow()["slot"].to_numpy())
    stored_schema = spark.read.parquet(f"{target}/rows").schema
    schema = T.StructType([field for field in stored_schema if field.name != "features"])
    schema.add("features", VectorUDT(), metadata={"ml_attr": {"num_attrs": len(slots)}})
    return spark.read.schema(schema).parquet(f"{target}/rows"), slots


def fitted_values(model: PipelineModel) -> dict[str, F.Column]:
    """For each encoded column, its value or one that stands for values never seen in fitting.

    The encoders drop their last category, which so encodes as all zeros. Unseen
    categories and counts above the largest seen take its place: the row is kept and
    the vectors keep their widths. Encoders that have a slot for unseen values see
    them as they are.
    """
    values = {}
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel) and stage.getHandleInvalid() != "keep":
            for column, labels in zip(stage.getInputCols(), stage.labelsArray):
                values[column] = F.when(F.col(column).isin(list(labels)), F.col(column)).otherwise(F.lit(labels[-1]))
        if isinstance(stage, OneHotEncoderModel) and stage.getInputCols() == [f"{c}_value" for c in COUNT_COLUMNS]:
            if stage.getHandleInvalid() == "error":
                for column, size in zip(COUNT_COLUMNS, stage.categorySizes):
                    values[column] = F.least(F.col(column), F.lit(size - 1))
    return values


def encode(model: PipelineModel, cleaned: DataFrame) -> DataFrame:
    """Apply a fitted encoding to all encodable cleaned rows; adds ``label``."""
    values = fitted_values(model)
    rows = encodable(cleaned).withColumns({f"{c}_given": F.col(c) for c in values}).withColumns(values)
    encoded = model.transform(rows).withColumns({c: F.col(f"{c}_given") for c in values})
    encoded = with_compact_metadata(encoded.drop(*[f"{c}_given" for c in values]), "features")
    return encoded.withColumn("label", binary_label("star_rating"))


def one_hot_categories(cleaned: DataFrame) -> DataFrame:
    """Per cleaned row with both categories: width and set slot of each one-hot vector.

    The three needed columns are checkpointed first, so fitting and encoding
    read them instead of re-deriving the cleaned rows.
    """
    cleaned = reliable_checkpoint(cleaned.select("review_id", *CATEGORY_COLUMNS))
    indexer, encoder = fit_category_encoders(cleaned)
    encoded = encoder.transform(indexer.transform(cleaned.where(categories_complete())))
    return encoded.select(
        "review_id",
        *one_hot_slots(encoded, "product_category_vector", "category"),
        *one_hot_slots(encoded, "verified_purchase_vector", "verified"),
    )


def one_hot_counts(cleaned: DataFrame) -> DataFrame:
    """Per cleaned row with usable counts: width and set slot of each count vector.

    The three needed columns are checkpointed first: the word count derives
    from the cleaned text, and filters on it would otherwise repeat the
    cleaning in every pass.
    """
    cleaned = reliable_checkpoint(cleaned.select("review_id", *COUNT_COLUMNS))
    encoder = fit_count_encoder(cleaned)
    encoded = encoder.transform(with_count_doubles(cleaned.where(counts_usable())))
    return encoded.select(
        "review_id",
        *one_hot_slots(encoded, "helpful_votes_vector", "helpful"),
        *one_hot_slots(encoded, "wordCount_vector", "word"),
    )


def one_hot_slots(encoded: DataFrame, vec_col: str, prefix: str) -> list[F.Column]:
    """Width and set slot (null for all zeros) of a one-hot vector column."""
    u = F.unwrap_udt(F.col(vec_col))
    return [
        u["size"].alias(f"{prefix}_width"),
        F.get(u.indices, 0).alias(f"{prefix}_slot"),
    ]


def assembled_entries(encoded: DataFrame) -> DataFrame:
    """One row per non-zero entry of ``features``: review_id, slot, value, width."""
    u = F.unwrap_udt(F.col("features"))
    rows = encoded.select("review_id", u["size"].alias("width"), F.explode(tf.vector_entries("features", "slot", "value")).alias("e"))
    return rows.select(
        "review_id", F.col("e.slot").alias("slot"), F.col("e.value").alias("value"), "width"
    ).where(F.col("value") != F.lit(0.0))
