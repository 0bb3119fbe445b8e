"""Schemas and readers for the Parquet tables of a training corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from themeloom.sources.filesystem import Location, escape_glob

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
}

_SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, ignoring columns that are not in the declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table, repartitioning it by ID if it is small and has fewer files than there are cores."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    location = Location(spark, f"{data_dir}/{name}.parquet")
    if (
        len(df.inputFiles()) < parallelism
        and location.total_bytes() < _SMALL_TABLE_BYTES
    ):
        return df.repartition(parallelism, df.columns[0])
    return df


def is_held_out(n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string is 1 modulo ``n_folds``. Null IDs are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(1)
