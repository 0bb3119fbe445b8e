"""Topic reports: directories of CSV part files, each with a header and a few topics.

``termWordsStr`` and ``termWeightsStr`` are comma-separated lists. Terms may themselves contain commas, so the
word list is for display only and cannot be parsed back reliably.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from themeloom.functions.csv_lines import (
    disambiguate_names,
    get_field_by_name,
    is_well_quoted,
    number_text,
    split_fields,
    parse_strict_int,
)
from themeloom.functions.paths import extract_file_name, extract_folder, matches_pattern
from themeloom.functions.text import decode_utf8
from themeloom.sources.files import list_entries, read_files
from themeloom.sources.filesystem import escape_glob
from themeloom.sources.scratch import materialize

# Report format: columns, part file naming and the success marker.
REPORT_COLUMNS = ("topic", "termWordsStr", "termWeightsStr")
REPORT_SCHEMA = "topic int, termWordsStr string, termWeightsStr string"
PART_FILE_GLOB = "part-*.csv"
SUCCESS_MARKER = "_SUCCESS"

RECORD_SCHEMA = f"folder string, file_name string, {REPORT_SCHEMA}"
BAD_RECORD_SCHEMA = (
    "folder string, file_name string, line_number int, status string, line string"
)

# Spark's CSV writer trims whitespace from fields by default.
PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

STATUS_HEADER = "header"
STATUS_GOOD = "good"


def format_report(
    descriptions: DataFrame, keys: Sequence[str] = ("topic",)
) -> DataFrame:
    """``<keys>, termWordsStr, termWeightsStr`` from ``term_words`` and ``term_weights``; null if empty."""

    def join_or_null(values: Column) -> Column:
        return F.nullif(F.array_join(values, ","), F.lit(""))

    return descriptions.select(
        *keys,
        join_or_null(F.col("term_words")).alias("termWordsStr"),
        join_or_null(F.transform("term_weights", number_text)).alias("termWeightsStr"),
    )


def write_report(report: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with CSV part files, including headers. Embedded quotes are backslash-escaped."""
    report.write.options(**PRESERVE_WHITESPACE_OPTIONS).csv(
        folder, mode="overwrite", header=True
    )


def read_report(
    spark: SparkSession, folder: str, schema: StructType | str = REPORT_SCHEMA
) -> DataFrame:
    """Read a report written by `write_report`. Fails on a mismatched header or a malformed record."""
    reader = spark.read.schema(schema).options(
        header=True, enforceSchema=False, mode="FAILFAST", multiLine=True
    )
    return reader.csv(escape_glob(folder), pathGlobFilter=PART_FILE_GLOB)


def list_result_files(spark: SparkSession, root: str, dir_glob: str = "*") -> DataFrame:
    """Return a materialized listing of the directories under ``root`` that match ``dir_glob``.

    Each file has a ``folder, file_name, n_bytes`` row, and each directory has a row with only ``folder`` set.
    """
    entries = list_entries(spark, root, f"{dir_glob}/*", with_parents=True).select(
        *_source_file_columns(), "n_bytes"
    )
    files = entries.filter(F.isnotnull("n_bytes") | (F.col("file_name") == ""))
    return materialize(
        files.withColumn("file_name", F.nullif("file_name", F.lit(""))), "result-files"
    )


def read_report_lines(result_files: DataFrame, root: str) -> DataFrame:
    """Read the part files in a `list_result_files` listing and parse them with `report_lines`."""
    parts = result_files.filter(matches_pattern("file_name", PART_FILE_GLOB))
    return report_lines(
        read_files(
            parts.withColumn("file_path", F.concat_ws("/", "folder", "file_name")), root
        )
    )


def report_lines(files: DataFrame) -> DataFrame:
    """Parse ``file_path, file_bytes`` rows with `parse_report_parts`. Empty files yield no header or data rows."""
    parts = files.filter(F.octet_length("file_bytes") > 0)
    return parse_report_parts(
        parts.select(
            *_source_file_columns(), decode_utf8(F.col("file_bytes")).alias("file_text")
        )
    )


def parse_report_parts(parts: DataFrame) -> DataFrame:
    """Split ``folder, file_name, file_text`` rows into lines and validate each against its file's header.

    Returns ``folder, file_name, line_number, line, status, header, columns, fields, topic``. ``status`` is
    ``header``, ``good`` or an error code: ``bad_quoting``, ``wrong_field_count`` or ``bad_topic``.
    Blank lines after the header are skipped.
    """
    header = F.col("lines")[0]
    split_df = parts.select(
        "folder", "file_name", F.split("file_text", r"\r?\n").alias("lines")
    )
    column_names = F.when(is_well_quoted(header), split_fields(header))
    with_header_df = split_df.withColumns({"header": header, "columns": column_names})
    with_header_df = with_header_df.withColumn(
        "columns", disambiguate_names(F.col("columns"))
    )
    lines = with_header_df.select(
        "*", F.posexplode_outer("lines").alias("index", "line")
    ).drop("lines")
    lines = lines.filter((F.col("index") == 0) | (F.col("line") != ""))

    parsed = lines.withColumn("fields", split_fields(F.col("line")))
    parsed = parsed.withColumn(
        "topic",
        parse_strict_int(get_field_by_name("topic", F.col("columns"), F.col("fields"))),
    )
    status = (
        F.when(F.col("index") == 0, STATUS_HEADER)
        .when(F.isnull("columns") | ~is_well_quoted(F.col("line")), "bad_quoting")
        .when(F.size("fields") != F.size("columns"), "wrong_field_count")
        .when(F.isnull("topic"), "bad_topic")
        .otherwise(STATUS_GOOD)
    )
    return parsed.withColumns(
        {"line_number": F.col("index") + 1, "status": status}
    ).drop("index")


def get_valid_records(lines: DataFrame) -> DataFrame:
    """Return ``folder, file_name`` and the report columns for each valid line.

    Columns are resolved by header name. Missing and empty values become null.
    """
    values = {
        name: get_field_by_name(name, F.col("columns"), F.col("fields"))
        for name in REPORT_COLUMNS[1:]
    }
    return (
        lines.filter(F.col("status") == STATUS_GOOD)
        .withColumns(values)
        .to(StructType.fromDDL(RECORD_SCHEMA))
    )


def bad_records(lines: DataFrame) -> DataFrame:
    """Return ``folder, file_name, line_number, status, line`` for each line that failed validation."""
    return lines.filter(~F.col("status").isin(STATUS_HEADER, STATUS_GOOD)).to(
        StructType.fromDDL(BAD_RECORD_SCHEMA)
    )


def _source_file_columns() -> list[Column]:
    return [
        extract_folder("file_path").alias("folder"),
        extract_file_name("file_path").alias("file_name"),
    ]
