"""Helpers for building test inputs and comparing results."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from themeloom.sources.filesystem import Location
from themeloom.sources.tables import CORPUS_SCHEMA, SCHEMAS


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a local DataFrame via Arrow, so reading it does not require a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, CORPUS_SCHEMA)


def create_documents_df(
    spark: SparkSession, terms_by_doc: dict[str, list[str]]
) -> DataFrame:
    rows = [(doc_id, None, terms) for doc_id, terms in terms_by_doc.items()]
    return create_df(spark, rows, "doc_id string, lang string, terms array<string>")


def write_tree(root: Path, files: Iterable[tuple[str, bytes]]) -> str:
    for path, content in files:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def write_result_folders(root: Path, files: Iterable[tuple[str, str, str]]) -> str:
    return write_tree(
        root, [(f"{folder}/{name}", text.encode()) for folder, name, text in files]
    )


class Stop(Exception):
    """Raised to simulate a killed job."""


def fail_before_commit(table: str):
    """Patch writes to a directory named ``table`` to raise `Stop` after writing data files but before committing."""
    original_publish = Location.publish_text

    def publish_or_fail(marker: Location, text: str) -> None:
        if f"/{table}/" in str(marker):
            raise Stop
        original_publish(marker, text)

    return patch.object(Location, "publish_text", publish_or_fail)


def plan_of(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_non_float_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def build_topic_matrix(
    rows: DataFrame, terms: list[str], n_topics: int = 10, min_distance: float = 0.05
) -> np.ndarray:
    """Pivot ``topic, term, probability`` rows into a matrix and assert that the topics are distinct distributions.

    The median total variation distance to the nearest other topic must be at least ``min_distance``. Topics that
    are only noise around a prior score below 0.01.
    """
    pdf = rows.select("topic", "term", "probability").toPandas()
    assert len(pdf) == n_topics * len(terms)
    matrix = (
        pdf.pivot(index="topic", columns="term", values="probability")
        .loc[range(n_topics), terms]
        .to_numpy()
    )
    assert (matrix > 0).all()
    np.testing.assert_allclose(matrix.sum(axis=1), 1, atol=1e-9)
    assert len(np.unique(matrix.round(9), axis=0)) == n_topics
    distances = np.abs(matrix[:, None] - matrix).sum(axis=2) / 2 + np.eye(n_topics)
    assert np.median(distances.min(axis=1)) >= min_distance, "the topics hardly differ"
    return matrix


def assert_ranked_topics(
    rows: list, n_topics: int = 10, n_terms: int = 10
) -> list[list[str]]:
    """Validate ``topic, rank, term, weight`` rows and return each topic's terms."""
    rows = sorted(rows, key=lambda row: (row.topic, row.rank))
    expected_keys = [
        (topic, rank) for topic in range(n_topics) for rank in range(1, n_terms + 1)
    ]
    assert [(row.topic, row.rank) for row in rows] == expected_keys
    weights = np.reshape([row.weight for row in rows], (n_topics, n_terms))
    assert (
        (weights > 0).all()
        and (np.diff(weights) <= 0).all()
        and (weights.sum(axis=1) <= 1 + 1e-9).all()
    )
    topic_terms = [
        [row.term for row in rows if row.topic == topic] for topic in range(n_topics)
    ]
    assert all(len(set(terms)) == n_terms for terms in topic_terms)
    return topic_terms


def _non_float_sort_key(value) -> str:
    if isinstance(value, tuple | list):
        return "|".join(map(_non_float_sort_key, value))
    return "" if isinstance(value, float) else repr(value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
