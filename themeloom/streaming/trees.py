"""Streaming ingestion of whole files from a directory tree.

Spark's file source lists a tree in a single process and retains every path there indefinitely. Here, each
micro-batch distributes the listing across tasks and anti-joins it against a table of previously seen files. New
paths are committed before the files are read, so a replayed batch receives the same files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from themeloom.sources.buckets import BucketStore, KeyedTable
from themeloom.sources.files import LISTING_SCHEMA, list_files, read_files
from themeloom.sources.scratch import ScratchTable, scratch_scope
from themeloom.sources.tables import empty_table

_SEEN_FILES = KeyedTable("files", "file_path", fold=lambda df: df)


def watch_files(
    spark: SparkSession,
    root: str,
    pattern: str,
    state_dir: str,
    batch_handler: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``batch_handler(files, batch_id)`` with ``file_path, file_bytes`` for each micro-batch with new files.

    Each path is delivered once, regardless of modification time. Files must be created atomically, e.g. by a rename.

    :param state_dir: directory for the checkpoint and the table of seen files.
    :param interval: polling interval, such as ``"1 minute"``. If omitted, the query scans once and stops.
    """
    state_store = BucketStore(spark, f"{state_dir}/arrivals")
    if not state_store.exists():
        initial_version = state_store.first_version(n_buckets=1)
        initial_version.add(
            _SEEN_FILES, empty_table(spark, f"{LISTING_SCHEMA}, batch bigint")
        )
        state_store.commit(initial_version)

    def process_batch(_: DataFrame, batch_id: int) -> None:
        state = state_store.latest()
        with scratch_scope(spark):
            if state.facts.get("batch") != batch_id:
                unseen_df = list_files(spark, root, pattern).join(
                    state.read(_SEEN_FILES), "file_path", "left_anti"
                )
                new_files = ScratchTable(unseen_df, "arrivals", n_files=F.count("*"))
                if not new_files.metrics["n_files"]:
                    return
                state.add(
                    _SEEN_FILES,
                    new_files.rows.withColumn("batch", F.lit(batch_id).cast("bigint")),
                )
                state.facts["batch"] = batch_id
                state_store.commit(state)
            batch_handler(
                read_files(
                    state.read(_SEEN_FILES).filter(F.col("batch") == batch_id), root
                ),
                batch_id,
            )

    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = trigger_stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{state_dir}/checkpoint"
    )
    return writer.trigger(**trigger).start()
