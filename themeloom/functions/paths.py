"""Parsing and glob matching for slash-separated paths."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_WILDCARDS = {"*": "[^/]*", "?": "[^/]"}


def extract_language(path: Column | str) -> Column:
    """Return the parent folder name as the language, preserving case, or null for a bare file name."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def extract_file_name(path: Column | str) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def extract_folder(path: Column | str) -> Column:
    """Return everything before the last slash, or an empty string for a bare file name."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def is_hidden(path: Column | str) -> Column:
    """Return whether the file name starts with an underscore or a dot, which marks a non-data file."""
    return extract_file_name(path).rlike(r"\A[_.]")


def glob_to_regex(pattern: str) -> str:
    """Convert a glob pattern to a regular expression that behaves the same in Python and Java.

    ``*`` and ``?`` never match a slash, ``**`` is equivalent to ``*``, and everything else is literal.
    """
    return "".join(
        _WILDCARDS.get(char, re.escape(char)) for char in re.sub(r"\*+", "*", pattern)
    )


def matches_pattern(path: Column | str, pattern: str) -> Column:
    """Return whether the full path matches the glob ``pattern``. Depth and case must match exactly."""
    return F.rlike(path, F.lit(rf"\A{glob_to_regex(pattern)}\z"))
