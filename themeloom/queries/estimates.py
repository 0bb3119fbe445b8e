"""Approximate corpus statistics computed from fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from themeloom.operators import sketches, weights
from themeloom.queries.inputs import InputTables


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per language and overall, to size a model before training."""
    return sketches.estimate_vocabulary_size(InputTables(spark, data_dir).book_terms)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that account for roughly 0.1% or more of all occurrences."""
    return sketches.frequent_terms(
        InputTables(spark, data_dir).book_terms, min_share=0.001
    )


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate TF-IDF weight percentiles per language, to help choose thresholds."""
    return sketches.weight_quantiles(
        weights.tf_idf(InputTables(spark, data_dir).book_terms)
    )


def approx_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate document frequencies of the saved model's terms from a persisted sketch of all terms."""
    inputs = InputTables(spark, data_dir)
    sketch = sketches.FrequencySketch(spark, inputs.output_folder("sketch")).build(
        inputs.book_terms
    )
    return sketch.estimate(inputs.table("saved_model"))
