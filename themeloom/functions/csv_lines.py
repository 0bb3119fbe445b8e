"""Strict parsing of individual CSV lines.

Spark's CSV reader tolerates misplaced quotes and applies one header to all files. Neither is suitable
for merging reports, so lines are validated and split with the regular expressions below.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either quoted, with backslash escapes, or contains no quotes. Possessive quantifiers prevent
# recursion in Java's regex engine, so fields can be arbitrarily long.
_FIELD_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^",]*+'


def is_well_quoted(line: Column) -> Column:
    """Return whether every quote in the line opens a field, closes it or is escaped inside it."""
    return line.rlike(rf"(?s)\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z")


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into unescaped fields."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"(?s)\G({_FIELD_PATTERN}),"), 1
    )
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.regexp_replace(unquoted, r'\\(["\\])', "$1")
    ).otherwise(field)


def get_field_by_name(name: Column | str, columns: Column, fields: Column) -> Column:
    """Return the field for column ``name``, or null if it is empty or the header has no such column."""
    index = F.array_position(columns, F.lit(name)).cast("int") - 1
    return F.nullif(F.get(fields, index), F.lit(""))


def disambiguate_names(columns: Column) -> Column:
    """Add suffixes to duplicate column names: the second ``note`` becomes ``note.1``, the third ``note.2``."""

    def add_suffix(name: Column, index: Column) -> Column:
        n_previous = F.size(
            F.filter(F.slice(columns, 1, index), lambda other: other == name)
        )
        return F.when(n_previous == 0, name).otherwise(
            F.concat_ws(".", name, n_previous)
        )

    return F.transform(columns, add_suffix)


def parse_strict_int(field: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer. Return null for any other input."""
    return F.regexp_extract(field, r"\A[+-]?[0-9]+\z", 0).try_cast("int")


def number_text(value: Column) -> Column:
    """Format a double so it round-trips: decimal notation from 0.001 up, scientific (``2.5E-4``) below."""
    return F.when(F.abs(value) < 1e7, value.cast("string")).otherwise(
        F.format_string("%.10f", value)
    )
