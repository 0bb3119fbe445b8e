"""Jobs that merge report part files from multiple runs, or load them with strict header validation."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeloom.functions.csv_lines import get_field_by_name
from themeloom.functions.paths import extract_folder, matches_pattern
from themeloom.operators.lookup import lookup_join
from themeloom.sources.files import list_files, tune_for_small_files, rename_files
from themeloom.sources.filesystem import Location, escape_glob
from themeloom.sources.reports import (
    STATUS_GOOD,
    STATUS_HEADER,
    PART_FILE_GLOB,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    PRESERVE_WHITESPACE_OPTIONS,
    bad_records,
    get_valid_records,
    list_result_files,
    read_report_lines,
)
from themeloom.sources.scratch import ScratchTable, materialize, scratch_scope
from themeloom.sources.tables import repartition_by_keys, write_table

log = logging.getLogger(__name__)

MERGED_NAME = "topics.csv"


@dataclass(frozen=True)
class MergedReports:
    """The outputs of `merge_reports`, read back from storage. ``files`` maps each ``folder`` to its merged ``path``."""

    files: DataFrame
    records: DataFrame
    bad_records: DataFrame
    errors: DataFrame


@dataclass(frozen=True)
class LoadedReports:
    """The outputs of `load_reports`, read back from storage."""

    records: DataFrame
    bad_records: DataFrame
    rejected_parts: DataFrame


def merge_reports(
    spark: SparkSession, root: str, target: str, folders: str = "*"
) -> MergedReports:
    """Merge the part files of each folder under ``root`` that matches ``folders`` into one CSV file.

    Overwrites these subfolders of ``target``:

    - ``merged/folder=<name>/topics.csv``: sorted by topic, with a single header and quotes escaped by doubling.
      The report columns come first, followed by extra columns from any part file. Duplicates are preserved.
    - ``files/``: the path of each folder's merged file.
    - ``bad_records/``: invalid lines, with their source file and rejection reason.
    - ``errors/``: folders without part files, or the pattern if nothing matches. Other folders are still merged.
    """
    with scratch_scope(spark):
        has_parts = F.count_if(matches_pattern("file_name", PART_FILE_GLOB)) > 0
        files = list_result_files(spark, root, folders)
        listing = files.groupBy("folder").agg(has_parts.alias("has_parts"))
        result_folders = ScratchTable(
            listing,
            "result-folders",
            n_folders=F.count("*"),
            n_merged=F.count_if("has_parts"),
        )
        n_folders = result_folders.metrics["n_folders"]
        n_merged = result_folders.metrics["n_merged"]
        folders_without_parts = result_folders.rows.filter(~F.col("has_parts"))
        if n_folders == 0:
            folders_without_parts = spark.range(1).select(
                F.lit(folders).alias("folder")
            )
        if n_merged < max(n_folders, 1):
            log.error(
                "only %d of %d result folders have part files; see %s/errors",
                n_merged,
                n_folders,
                target,
            )

        lines = materialize(read_report_lines(files, root), "report-lines")
        _write_merged_files(
            result_folders.rows.filter("has_parts"), lines, f"{target}/merged"
        )
        errors = folders_without_parts.select(
            "folder", F.lit("no part files").alias("error")
        )
        return MergedReports(
            files=write_table(
                _rename_merged_files(spark, f"{target}/merged"),
                f"{target}/files",
                replace=True,
            ),
            records=read_merged_reports(spark, f"{target}/merged"),
            bad_records=write_table(
                bad_records(lines), f"{target}/bad_records", replace=True
            ),
            errors=write_table(errors, f"{target}/errors", replace=True),
        )


def read_merged_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read ``folder`` and the report columns from all merged files under ``path``."""
    reader = spark.read.schema(f"{REPORT_SCHEMA}, folder string").options(
        header=True, escape='"', lineSep="\n"
    )
    with tune_for_small_files(spark):
        return reader.csv(escape_glob(path)).select("folder", *REPORT_COLUMNS)


def load_reports(
    spark: SparkSession, root: str, target: str, folders: str = "*"
) -> LoadedReports:
    """Load part files whose header exactly matches the report columns into a table, tracking each record's source.

    Overwrites ``records``, ``bad_records`` and ``rejected_parts`` (files with a mismatched header) in ``target``.
    """
    with scratch_scope(spark):
        lines = materialize(
            read_report_lines(list_result_files(spark, root, folders), root),
            "report-lines",
        )
        header_matches = F.col("header") == ",".join(REPORT_COLUMNS)
        rejected = lines.filter(
            ~header_matches & (F.col("status") == STATUS_HEADER)
        ).select("folder", "file_name", "header")
        return LoadedReports(
            records=write_table(
                get_valid_records(lines.filter(header_matches)),
                f"{target}/records",
                replace=True,
            ),
            bad_records=write_table(
                bad_records(lines.filter(header_matches)),
                f"{target}/bad_records",
                replace=True,
            ),
            rejected_parts=write_table(
                rejected, f"{target}/rejected_parts", replace=True
            ),
        )


def _resolve_folder_columns(folders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``folder, layout``: the report columns, followed by any extra columns in the folder's part files."""
    column_names = lines.filter(F.col("status") == STATUS_HEADER).select(
        "folder", F.explode("columns").alias("name")
    )
    extra_columns = column_names.filter(~F.col("name").isin(*REPORT_COLUMNS))
    layout = F.concat(F.lit(list(REPORT_COLUMNS)), F.sort_array(F.collect_set("name")))
    return (
        folders.unionByName(extra_columns, allowMissingColumns=True)
        .groupBy("folder")
        .agg(layout.alias("layout"))
    )


def _write_merged_files(folders: DataFrame, lines: DataFrame, path: str) -> None:
    """Write one CSV file per folder. Each file needs a single writer task, whose sort can spill to disk.

    Column names differ by folder, so each header is written as a row that sorts first. This lets all folders
    with the same number of columns share a single write.
    """
    layouts = ScratchTable(
        _resolve_folder_columns(folders, lines),
        "layouts",
        widths=F.collect_set(F.size("layout")),
    )
    values = F.transform(
        "layout",
        lambda name: get_field_by_name(name, F.col("columns"), F.col("fields")),
    )
    records = lookup_join(
        lines.filter(F.col("status") == STATUS_GOOD), layouts.rows, ["folder"]
    )
    headers = layouts.rows.withColumnRenamed("layout", "values")
    rows = records.select("folder", "topic", values.alias("values")).unionByName(
        headers, allowMissingColumns=True
    )

    for write_index, n_columns in enumerate(
        layouts.metrics["widths"] or [len(REPORT_COLUMNS)]
    ):
        sorted_rows = repartition_by_keys(
            rows.filter(F.size("values") == n_columns), "folder"
        ).sortWithinPartitions(*rows.columns)
        csv_rows = sorted_rows.select(
            "folder", *[F.col("values")[i] for i in range(n_columns)]
        )
        writer = csv_rows.write.partitionBy("folder").options(
            **PRESERVE_WHITESPACE_OPTIONS, escape='"'
        )
        writer.csv(path, mode="append" if write_index else "overwrite")


def _rename_merged_files(spark: SparkSession, path: str) -> DataFrame:
    """Rename the Spark-generated part files to `MERGED_NAME` and return ``folder, path``."""
    partition_dir = extract_folder("file_path")
    target = F.concat(partition_dir, F.lit(f"/{MERGED_NAME}"))
    part_files = list_files(spark, path, f"*/{PART_FILE_GLOB}").withColumn(
        "target", target
    )
    # Spark percent-encodes partition values but leaves plus signs unescaped.
    folder = F.url_decode(
        F.replace(
            F.substr(partition_dir, F.lit(len("folder=") + 1)), F.lit("+"), F.lit("%2B")
        )
    )
    absolute_path = F.concat(F.lit(f"{Location(spark, path)}/"), "target")
    return rename_files(part_files, path).select(
        folder.alias("folder"), absolute_path.alias("path")
    )
