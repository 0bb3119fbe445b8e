"""Read streaming feeds and process their micro-batches with ``foreachBatch``.

Each job stores its checkpoint in ``<folder>/checkpoint``, next to its tables. On restart, Spark replays the
last batch with the same batch ID, and each job either skips committed IDs or merges idempotently.
This gives exactly-once results.
The checkpoint and tables must stay in sync: to reprocess from scratch, use a new directory.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from themeloom.sources.filesystem import escape_glob
from themeloom.sources.scratch import ScratchTable, scratch_scope
from themeloom.sources.tables import SCHEMAS, corpus_from_paths

# The file source skips files more than maxFileAge older than the newest file. This effectively disables the limit.
UNLIMITED_FILE_AGE = "365000d"


def read_feed(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` as a corpus, using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return corpus_from_paths(reader.parquet(folder))


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``. Duplicates can arrive at any time, so there is no watermark; state holds only IDs."""
    return feed.mapInArrow(_deduplicate_within_partition, feed.schema).dropDuplicates(
        ["doc_id"]
    )


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit skew from hot keys, since streaming deduplication shuffles every row."""
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch["doc_id"]), batch["doc_id"]))


def start_foreach_batch(
    stream: DataFrame,
    folder: str,
    handler: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, batch_id)`` for every micro-batch.

    Each batch is materialized first, so it can be read repeatedly without re-running the stream's stateful
    operators. Scratch tables are deleted when their batch completes.

    :param interval: processing-time trigger interval, such as ``"1 minute"``. If omitted, the query processes
        all available data and stops.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            scratch_table = ScratchTable(batch_df, "batch")
            # Read with the original session, because the stream's cloned session has AQE disabled.
            handler(
                spark.read.schema(batch_df.schema).parquet(
                    escape_glob(scratch_table.path)
                ),
                batch_id,
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.trigger(**trigger).start()
