"""Read and write deduplicated WARC archives: each payload is stored once, and duplicates become revisit records.

Only headers are grouped by payload digest. All I/O uses Spark's built-in data sources, so any storage that Spark
supports will work, and output from failed tasks is never visible.
"""

import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from themeloom.llm.batches import to_record_batch
from themeloom.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Record,
    format_record,
    parse_records,
)
from themeloom.operators.lookup import lookup_join
from themeloom.sources.filesystem import Location, escape_glob
from themeloom.sources.scratch import materialize, scratch_scope

HEADER_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, date string, refers_to_id string, "
    "payload_digest string, payload_bytes bigint"
)

_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 512
_ROWS_PER_SLICE = 256
_MAX_MEMBER_BYTES = (1 << 24) - 1
_GZIP_LEVEL = 3


def write_archives(
    captures: DataFrame, path: str, min_payload_bytes: int = 100
) -> None:
    """Write one record per ``page_id, url, payload, date`` row to ``*.warc.gz`` files in the new directory ``path``.

    Identical payloads of at least ``min_payload_bytes`` are deduplicated: the capture with the lowest ``page_id``
    becomes a response and the rest become revisits. Null IDs sort last, and rows tied for the lowest ID all become
    responses. A null payload defaults to empty, a null URL to ``about:blank`` and a null date (an ISO 8601 string)
    to the time of this call. All headers are regenerated, and other columns are ignored. Each task writes one file.
    """
    spark = captures.sparkSession
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    captures = captures.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.coalesce(
            F.col("date").cast("string"),
            F.lit(f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        ).alias("date"),
        F.sha2(payload, 256).alias("payload_digest"),
        F.octet_length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    with scratch_scope(spark):
        first_capture = F.min(
            F.struct(F.isnull("page_id").alias("no_id"), "page_id", "url", "date")
        ).alias("original")
        candidates = captures.where(F.col("payload_bytes") >= min_payload_bytes)
        payloads = candidates.groupBy("payload_digest").agg(
            first_capture, F.count("*").alias("n_captures")
        )
        originals = materialize(
            payloads.where(F.col("n_captures") > 1).drop("n_captures"), "originals"
        )

        is_revisit = F.col("original").isNotNull() & ~F.col(
            "original.page_id"
        ).eqNullSafe(F.col("page_id"))
        updates = {
            "payload": F.when(~is_revisit, F.col("payload")),
            "original": F.when(is_revisit, F.col("original")),
        }
        records = lookup_join(
            captures, originals, ["payload_digest"], "left"
        ).withColumns(updates)
        members = records.mapInArrow(_compress_records, "member binary")
        members.select(F.col("member").cast("string")).write.text(
            path, compression="none", lineSep="\0"
        )
    Location(spark, path).replace_suffixes(".txt", ".warc.gz")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from the ``*.warc`` and ``*.warc.gz`` files in a directory.

    Returns the `HEADER_SCHEMA` columns, plus ``payload`` if ``payloads`` is true. A response's size and SHA-256
    are computed from the bytes read. A corrupt archive fails the job with an error naming the file. Each task
    holds one compressed file, which must be under 2 GB, and a few megabytes of records in memory.
    """
    schema = StructType.fromDDL(
        f"{HEADER_SCHEMA}, payload binary" if payloads else HEADER_SCHEMA
    )
    files = spark.read.format("binaryFile").load(
        escape_glob(path), pathGlobFilter="*.{warc,warc.gz}"
    )
    return files.select("path", "content").mapInArrow(
        partial(_read_files, to_arrow_schema(schema)), schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the payload columns of each revisit from `read_archives` by joining it to the response it references.

    Adds ``refers_to``, that response's ``page_id``. It is null for responses and for dangling revisits, whose
    response is missing from ``records`` and whose size and payload stay null. Duplicate responses match only once.
    """
    records = materialize(records, "records")
    payload_cols = [
        name
        for name in ("payload_digest", "payload_bytes", "payload")
        if name in records.columns
    ]
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )

    lookup_df = responses.select("record_id", F.struct("page_id", *payload_cols)).toDF(
        "refers_to_id", "original"
    )
    referenced_df = lookup_df.join(
        revisits.select("refers_to_id").distinct(), "refers_to_id", "left_semi"
    )
    originals = materialize(referenced_df.dropDuplicates(["refers_to_id"]), "revisited")
    resolved = lookup_join(revisits, originals, ["refers_to_id"], "left").withColumns(
        {
            "refers_to": F.col("original.page_id"),
            **{col: F.coalesce(f"original.{col}", col) for col in payload_cols},
        }
    )
    return responses.withColumn("refers_to", F.lit(None).cast("bigint")).unionByName(
        resolved.drop("original")
    )


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_payload_bytes: int = 100
) -> None:
    """Rewrite the HTML captures of multiple crawls, deduplicating payloads across all of them.

    Raises ``ValueError`` if a revisit's response is not in ``source``, because its payload would be lost.
    """
    with scratch_scope(spark):
        captures = resolve_revisits(read_archives(spark, source))
        if (
            dangling := captures.where(F.isnull("payload_bytes"))
            .select("record_id")
            .first()
        ):
            raise ValueError(
                f"{source} lacks the response that {dangling.record_id} revisits"
            )
        write_archives(captures, target, min_payload_bytes)


def _compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_SLICE):
            captures = batch.slice(offset, _ROWS_PER_SLICE).to_pylist()
            members = [
                _gzip_without_last_byte(format_record(capture, capture["original"]))
                for capture in captures
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the text writer restores as the line separator.

    A gzip member ends with the high byte of its uncompressed size, so records of 16 MiB or more are split into
    multiple members to keep that byte zero.
    """
    chunks = (
        record[start : start + _MAX_MEMBER_BYTES]
        for start in range(0, len(record), _MAX_MEMBER_BYTES)
    )
    return b"".join(
        zlib.compress(chunk, _GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS) for chunk in chunks
    )[:-1]


def _read_files(
    fields: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*batch.columns, strict=True):
            try:
                for records in _batched(parse_records(content.as_py())):
                    yield to_record_batch(
                        list(zip(*records, strict=True))[: len(fields)], fields
                    )
            except (ValueError, EOFError, OSError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


def _batched(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += _HEADER_BYTES + (record.payload_bytes or 0)
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
