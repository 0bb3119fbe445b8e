"""Intermediate tables stored in the shared directory configured by ``spark.checkpoint.dir``.

Materializing a table there truncates its lineage and protects it against executor loss. Each application uses
its own subdirectory, which is deleted when the application exits.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from themeloom.session import session_defaults
from themeloom.sources.filesystem import ManagedFolder, escape_glob

# By default, Parquet buffers 100 rows before it first checks the row group size.
_LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}

_TEXT_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}

# Shuffle files are no longer needed once a table is written. By default, Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="themeloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create an empty directory, deleted when the current `scratch_scope` (or, if none, the application) exits."""
    return ManagedFolder(
        spark, _scope_folder.get() or _get_application_folder(spark), label
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path inside a new directory from `create_scratch_folder`."""
    return f"{create_scratch_folder(spark, label)}/output"


def _get_application_folder(spark: SparkSession) -> str:
    parent = get_checkpoint_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    if key not in _application_folders:
        folder = ManagedFolder(spark, parent, "themeloom")
        folder.remove_at_exit()
        _application_folders[key] = str(folder)
    return _application_folders[key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch tables on exit. DataFrames derived from them must not be used afterwards."""
    folder = create_scratch_folder(spark, "scope")
    token = _scope_folder.set(str(folder))
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


class ScratchTable:
    """A DataFrame materialized once and read back from the shared scratch directory.

    ``metrics`` are aggregates observed during the write, without an extra pass. They are exact because Spark
    counts each partition of a job's final stage once, regardless of task retries.
    ``large_rows`` tunes Parquet for multi-megabyte rows; ``wordy`` uses stronger compression for text-heavy tables.
    """

    def __init__(
        self,
        rows: DataFrame,
        label: str,
        large_rows: bool = False,
        wordy: bool = False,
        **metrics: Column,
    ):
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark, label)
        self.path = f"{self._folder}/rows"
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *[metric.alias(name) for name, metric in metrics.items()]
            )
        options = (_LARGE_ROW_OPTIONS if large_rows else {}) | (
            _TEXT_OPTIONS if wordy else {}
        )
        with session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
            rows.write.options(**options).parquet(self.path)
        self.metrics = observation.get if metrics else {}
        self.rows = spark.read.schema(rows.schema).parquet(escape_glob(self.path))

    def discard(self) -> None:
        """Delete the table's files early to free storage. ``rows`` cannot be read afterwards."""
        self._folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads it."""
    return ScratchTable(rows, label).rows


def materialize_steps(
    spark: SparkSession, build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate scratch tables it created."""
    outer_scope_folder = _scope_folder.get()
    with scratch_scope(spark):
        result_df = build_fn()
        _scope_folder.set(outer_scope_folder)
        return materialize(result_df, label)
