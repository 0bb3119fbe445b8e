"""Corpus change records: rows of ``doc_id, change_kind, changed_at, change_id`` and the new content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PUT = "put"
DELETE = "delete"


def change_order() -> Column:
    """Return the ordering key for a document's changes. The greatest takes precedence, regardless of arrival time."""
    return F.struct("changed_at", "change_id")


def newest_per_document(changes: DataFrame) -> DataFrame:
    """Return the latest row per ``doc_id``. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [name for name in changes.columns if name != "doc_id"]
    latest = changes.groupBy("doc_id").agg(
        F.max_by(F.struct(*value_columns), change_order()).alias("newest")
    )
    return latest.select("doc_id", "newest.*")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return each document's latest put or delete, ignoring other kinds. ``deleted`` replaces ``change_kind``."""
    kind = F.col("change_kind")
    valid_changes = (
        changes.filter(kind.isin(PUT, DELETE))
        .withColumn("deleted", kind == DELETE)
        .drop("change_kind")
    )
    return newest_per_document(
        valid_changes.withColumn("text", F.when(~F.col("deleted"), F.col("text")))
    )
