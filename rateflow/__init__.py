"""rateflow: review-rating analytics on Spark.

Loads exported review files through their manifest, profiles and cleans the
reviews, builds text and categorical features, and trains and evaluates a
logistic-regression classifier that predicts whether a review's rating is above
three stars. Every step is a DataFrame-in, DataFrame-out function or a
``pyspark.ml`` stage, so the work runs on the cluster and grows with the data.

Sub-packages:

- ``sources``   -- manifest resolution, table scans, Parquet sinks, ingestion
- ``functions`` -- column expressions (text cleaning, rating parsing) and the stemmer
- ``operators`` -- cleaning, profiling, de-duplication, text features, encoding,
                   evaluation, sampling and modelling
- ``plans``     -- end-to-end jobs over a folder of tables, one per report
- ``streaming`` -- the same jobs as Structured Streaming queries over arriving files
"""

__version__ = "0.1.0"
