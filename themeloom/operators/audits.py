"""Data quality checks to run on input trees and result folders before launching a cluster job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeloom.functions.paths import is_hidden, extract_language, matches_pattern
from themeloom.operators.lookup import lookup_join
from themeloom.operators.stop_lists import StopLists
from themeloom.sources.reports import (
    STATUS_GOOD,
    STATUS_HEADER,
    PART_FILE_GLOB,
    SUCCESS_MARKER,
)
from themeloom.sources.text_tree import DEFAULT_PATTERN


def inspect_files(files: DataFrame) -> DataFrame:
    """Check the size and encoding of ``file_path, file_bytes`` rows. Returns ``file_path, n_bytes, is_utf8``."""
    return files.select(
        "file_path",
        F.octet_length("file_bytes").cast("bigint").alias("n_bytes"),
        F.is_valid_utf8(F.col("file_bytes").cast("string")).alias("is_utf8"),
    )


def audit_files(
    inspected_files: DataFrame, stop_lists: StopLists, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Return ``file_path, lang, n_bytes, status`` for each inspected file.

    The status is the first that applies. ``not_matched`` and ``hidden`` files are skipped by a run;
    ``empty``, ``bad_encoding``, ``no_stop_list`` and ``ok`` files are read.
    """
    stop_list_langs = stop_lists.entries.select(
        "lang", F.lit(True).alias("has_list")
    ).distinct()
    files = lookup_join(
        inspected_files.withColumn("lang", extract_language("file_path")),
        stop_list_langs,
        ["lang"],
        "left",
    )
    status = (
        F.when(~matches_pattern("file_path", pattern), "not_matched")
        .when(is_hidden("file_path"), "hidden")
        .when(F.col("n_bytes") == 0, "empty")
        .when(~F.col("is_utf8"), "bad_encoding")
        .when(F.isnull("has_list"), "no_stop_list")
        .otherwise("ok")
    )
    return files.select("file_path", "lang", "n_bytes", status.alias("status"))


def audit_reports(files: DataFrame, lines: DataFrame, n_topics: int = 10) -> DataFrame:
    """Summarize each result folder from its ``folder, file_name`` listing and its parsed report lines.

    Returns ``folder, n_parts, n_good, n_bad, finished, missing_topics, repeated_topics``. A topic is missing
    if its index is below ``n_topics`` and it has no valid record, and repeated if it has more than one.
    """
    file_stats = files.groupBy("folder").agg(
        F.count_if(matches_pattern("file_name", PART_FILE_GLOB)).alias("n_parts"),
        (F.count_if(F.col("file_name") == SUCCESS_MARKER) > 0).alias("finished"),
    )
    is_valid = F.col("status") == STATUS_GOOD
    topic_stats = lines.groupBy(
        "folder", F.when(is_valid, F.col("topic")).alias("topic")
    ).agg(
        F.count_if(is_valid).alias("n_good"),
        F.count_if(~F.col("status").isin(STATUS_HEADER, STATUS_GOOD)).alias("n_bad"),
    )
    topic = F.col("topic")
    record_stats = topic_stats.groupBy("folder").agg(
        F.sum("n_good").alias("n_good"),
        F.sum("n_bad").alias("n_bad"),
        F.collect_list(F.when(topic.between(0, n_topics - 1), topic)).alias("found"),
        F.sort_array(F.collect_list(F.when(F.col("n_good") > 1, topic))).alias(
            "repeated"
        ),
    )
    empty_array = F.array().cast("array<int>")
    expected_topics = F.sequence(F.lit(0), F.lit(n_topics - 1))
    return (
        file_stats.join(record_stats, "folder", "left")
        .fillna(0)
        .select(
            "folder",
            "n_parts",
            "n_good",
            "n_bad",
            "finished",
            F.array_except(expected_topics, F.coalesce("found", empty_array)).alias(
                "missing_topics"
            ),
            F.coalesce("repeated", empty_array).alias("repeated_topics"),
        )
    )
