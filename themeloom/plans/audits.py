"""Jobs that audit input and result folders on disk."""

from pyspark.sql import DataFrame, SparkSession

from themeloom.functions.paths import is_hidden, matches_pattern
from themeloom.operators.audits import audit_files, audit_reports, inspect_files
from themeloom.operators.stop_lists import StopLists
from themeloom.sources.files import list_entries, read_files
from themeloom.sources.reports import list_result_files, read_report_lines
from themeloom.sources.scratch import materialize
from themeloom.sources.text_tree import DEFAULT_PATTERN


def audit_text_tree(
    spark: SparkSession,
    root: str,
    stop_lists: StopLists,
    pattern: str = DEFAULT_PATTERN,
) -> DataFrame:
    """Run `audit_files` on every file under ``root``. Only files that the pipeline would read are opened."""
    listing = materialize(list_entries(spark, root), "tree")
    text_files = listing.filter(
        matches_pattern("file_path", pattern) & ~is_hidden("file_path")
    )
    encodings = inspect_files(read_files(text_files, root)).drop("n_bytes")
    return audit_files(
        listing.join(encodings, "file_path", "left"), stop_lists, pattern
    )


def audit_result_folders(
    spark: SparkSession, root: str, folders: str = "*", n_topics: int = 10
) -> DataFrame:
    """Run `audit_reports` on the folders under ``root`` that match the pattern ``folders``."""
    files = list_result_files(spark, root, folders)
    return audit_reports(files, read_report_lines(files, root), n_topics)
