"""Context managers for job-specific Spark session configuration."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SMALL_BATCH_BYTES = 1 << 20


@contextmanager
def session_defaults(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding values already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def use_small_batches(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits the Arrow batch size for large rows. Spark's default is 64 MiB."""
    return session_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": SMALL_BATCH_BYTES}
    )
