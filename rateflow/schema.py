"""Declared schemas of the tables the jobs read and write.

Review files are read with these schemas instead of inferring types, which
saves a full pass over the input and keeps types stable across files.
"""

from pyspark.sql import types as T

# The 15 columns of one exported review line, in file order.
REVIEW_COLUMNS = [
    "marketplace",
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
]

# Lineage columns added when a file is loaded.
LINEAGE_COLUMNS = ["file_name", "ingested_at"]

RAW_COLUMNS = REVIEW_COLUMNS + LINEAGE_COLUMNS

REVIEW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("marketplace", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_parent", T.LongType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("star_rating", T.StringType()),
        T.StructField("helpful_votes", T.IntegerType()),
        T.StructField("total_votes", T.IntegerType()),
        T.StructField("vine", T.StringType()),
        T.StructField("verified_purchase", T.StringType()),
        T.StructField("review_headline", T.StringType()),
        T.StructField("review_body", T.StringType()),
        T.StructField("review_date", T.DateType()),
    ]
)

RAW_SCHEMA = T.StructType(
    list(REVIEW_LINE_SCHEMA.fields)
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

MANIFEST_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])

STOP_WORDS_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("position", T.IntegerType())]
)

TUNING_GRID_SCHEMA = T.StructType(
    [
        T.StructField("setting_id", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("elastic_net_param", T.DoubleType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("num_folds", T.IntegerType()),
    ]
)

# Columns of the cleaned table, in order.
CLEANED_COLUMNS = [
    "review_id",
    "clean_review_body",
    "star_rating",
    "verified_purchase",
    "product_category",
    "helpful_votes",
    "wordCount",
]
