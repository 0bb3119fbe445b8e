"""Distributed listing and reading of whole files, identified by their path relative to a root directory.

Glob patterns are also relative, e.g. ``texts/*/*.txt``; see `themeloom.functions.paths.glob_to_regex`.

Executors list the directory tree once using ``pyarrow.fs``. Only paths and sizes are shuffled, to balance the tasks
that read the files. Spark's built-in file sources would hold the full listing on the driver, skip empty files
and fail on directory names containing a colon.
"""

import math
import os
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, suppress
from functools import partial
from itertools import islice

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeloom.functions.paths import is_hidden, glob_to_regex
from themeloom.session import SMALL_BATCH_BYTES, session_defaults
from themeloom.sources.filesystem import Location
from themeloom.sources.scratch import ScratchTable, materialize

LISTING_SCHEMA = "file_path string, n_bytes bigint"

_LISTING_ARROW_SCHEMA = pa.schema([("file_path", pa.string()), ("n_bytes", pa.int64())])
_LISTING_BATCH_ROWS = 10_000
_FAN_OUT_LEVELS = 3
_SCHEME_AND_HOST_PATTERN = r"\A([^:/]+):(?://([^/]*))?"

_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 8 << 10


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that tunes Spark's built-in readers for many small files."""
    settings = {
        # One listing task per core instead of one per path.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        # Up to a thousand files per task instead of 32.
        "spark.sql.files.openCostInBytes": 128 << 10,
    }
    return session_defaults(spark, settings)


def list_entries(
    spark: SparkSession,
    root: str,
    pattern: str | None = None,
    with_parents: bool = False,
) -> DataFrame:
    """List ``file_path, n_bytes`` for entries matching ``pattern``, or for all files if no pattern is given.

    Directories have a null size. The tree is traversed level by level, with each directory listed by a single task.
    Raises ``FileNotFoundError`` if ``root`` does not exist.

    :param with_parents: also include the directories listed at the last level, with a trailing slash.
    """
    location = Location(spark, root)
    if not location.exists():
        raise FileNotFoundError(f"there is no folder {root}")
    levels = pattern.split("/") if pattern else ["*"] * _FAN_OUT_LEVELS
    entries = spark.range(0, 1, 1, 1).select(
        F.lit("").alias("file_path"), F.lit(None).cast("bigint").alias("n_bytes")
    )
    for depth, name_glob in enumerate(levels):
        if pattern:
            entries = entries.filter(F.isnull("n_bytes"))
        if depth and re.search(r"[*?]", levels[depth - 1]):
            entries = entries.repartition(
                spark.sparkContext.defaultParallelism, "file_path"
            )
        is_last = depth == len(levels) - 1
        options = {
            "recursive": is_last and not pattern,
            "with_parents": is_last and with_parents,
        }
        entries = entries.mapInArrow(
            partial(_expand_folders, str(location), name_glob, **options),
            LISTING_SCHEMA,
        )
    return entries if pattern else entries.filter(F.isnotnull("n_bytes"))


def list_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """List entries as in `list_entries`, excluding directories and hidden files."""
    return list_entries(spark, root, pattern).filter(
        F.isnotnull("n_bytes") & ~is_hidden("file_path")
    )


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """Read exactly the listed files under ``root`` as ``file_path, file_bytes``. The listing is evaluated once."""
    spark = listing.sparkSession
    read_cost = F.sum(F.col("n_bytes") + _OPEN_COST_BYTES)
    files = ScratchTable(
        listing.select("file_path", "n_bytes"),
        "listing",
        n_files=F.count("*"),
        cost=read_cost,
    )
    min_tasks = min(spark.sparkContext.defaultParallelism, files.metrics["n_files"])
    n_tasks = max(1, min_tasks, math.ceil((files.metrics["cost"] or 0) / _TASK_BYTES))
    read_fn = partial(_read_contents, str(Location(spark, root)))
    return files.rows.repartition(n_tasks, "file_path").mapInArrow(
        read_fn, "file_path string, file_bytes binary"
    )


def rename_files(moves: DataFrame, root: str) -> DataFrame:
    """Move each ``file_path`` under ``root`` to its ``target`` and return the moves. Retries skip completed moves."""
    location = str(Location(moves.sparkSession, root))
    moves = materialize(moves, "moves")

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = arrow_filesystem(location)
        for batch in batches:
            for move in batch.to_pylist():
                if filesystem.get_file_info(f"{base}/{move['file_path']}").is_file:
                    filesystem.move(
                        f"{base}/{move['file_path']}", f"{base}/{move['target']}"
                    )
            yield batch

    moves.mapInArrow(move_files, moves.schema).write.format("noop").mode(
        "append"
    ).save()
    return moves


def arrow_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a ``pyarrow`` file system and path, for use on executors."""
    scheme, authority, path = re.fullmatch(
        f"(?s){_SCHEME_AND_HOST_PATTERN}(.*)", location.rstrip("/")
    ).groups()
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    filesystem, prefix = pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, prefix.rstrip("/") + path


def _expand_folders(
    root: str,
    names: str,
    batches: Iterator[pa.RecordBatch],
    recursive: bool,
    with_parents: bool,
) -> Iterator[pa.RecordBatch]:
    """Expand each directory into its entries matching the glob ``names``. File rows pass through unchanged."""
    filesystem, base = arrow_filesystem(root)
    name_regex = re.compile(glob_to_regex(names))

    def iter_entries() -> Iterator[dict]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            if entry["n_bytes"] is not None:
                yield entry
                continue
            if with_parents:
                yield {"file_path": f"{entry['file_path']}/", "n_bytes": None}
            for path, size in _iter_folder_entries(
                filesystem, f"{base}/{entry['file_path']}".rstrip("/"), recursive
            ):
                if name_regex.fullmatch(path.rpartition("/")[2]):
                    yield {"file_path": path[len(base) + 1 :], "n_bytes": size}

    entry_iter = iter_entries()
    while rows := list(islice(entry_iter, _LISTING_BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, _LISTING_ARROW_SCHEMA)


def _iter_folder_entries(
    filesystem: pyarrow.fs.FileSystem, folder: str, recursive: bool
) -> Iterator[tuple[str, int | None]]:
    """Yield ``(path, size)`` pairs. Local listings are lazy; ``pyarrow`` loads remote listings in full."""
    if not isinstance(filesystem, pyarrow.fs.LocalFileSystem):
        for file_info in filesystem.get_file_info(
            pyarrow.fs.FileSelector(folder, recursive=recursive)
        ):
            yield file_info.path, file_info.size if file_info.is_file else None
        return
    # In a watched directory tree, temporary files and directories can be deleted during listing.
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                yield entry.path, None if entry.is_dir() else entry.stat().st_size
            if recursive and entry.is_dir():
                yield from _iter_folder_entries(filesystem, entry.path, recursive)


def _read_contents(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = arrow_filesystem(root)
    buffer, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        with filesystem.open_input_file(f"{base}/{path}") as file:
            buffer.append({"file_path": path, "file_bytes": file.read()})
        buffered_bytes += len(buffer[-1]["file_bytes"])
        if buffered_bytes >= SMALL_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)
