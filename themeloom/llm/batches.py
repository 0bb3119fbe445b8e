"""Helpers for running numpy kernels over a text column in size-bounded chunks."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A kernel takes the text array followed by any extra columns, and returns one array per output field.
Kernel = Callable[..., Sequence]

# Small chunks keep a kernel's arrays in the CPU cache. Large chunks amortize work done once per distinct word.
SMALL_CHUNK_BYTES = 1 << 19
LARGE_CHUNK_BYTES = 3 << 19

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_text_columns(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    text_column: str,
    *extra_columns: Column,
    chunk_bytes: int = SMALL_CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using ``kernel``, which returns one value per row for each."""
    limit_arrow_batch_size(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch.flatten(), chunk_bytes):
                yield to_record_batch(kernel(*chunk), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on its result does not run the kernel a second time.
    kernel_udf = F.arrow_udf(apply, return_type).asNondeterministic()
    inputs = F.struct(
        *[
            column.alias(f"input{index}")
            for index, column in enumerate([sanitize_utf8(text_column), *extra_columns])
        ]
    )
    result_column = temp_column_name()
    output_columns = {name: F.col(result_column)[name] for name in return_type.names}
    return (
        df.withColumn(result_column, kernel_udf(inputs))
        .withColumns(output_columns)
        .drop(result_column)
    )


def map_texts(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    text_column: str,
    *extra_columns: Column,
    chunk_bytes: int = SMALL_CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each chunk of texts, producing any number of output rows per chunk."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch.columns, chunk_bytes):
                yield to_record_batch(kernel(*chunk), arrow_schema)

    inputs = [
        column.alias(f"input{index}")
        for index, column in enumerate([sanitize_utf8(text_column), *extra_columns])
    ]
    return df.select(*inputs).mapInArrow(apply, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``LARGE_CHUNK_BYTES``, unless the session already configures a limit.

    The JVM and the Python worker each hold several batch-sized buffers, and the default batch size is 64 MiB.
    The setting is not restored, because Spark reads it only when the caller executes the query.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, LARGE_CHUNK_BYTES)


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_chunks(
    columns: Sequence[pa.Array], chunk_bytes: int
) -> Iterator[list[pa.Array]]:
    """Split the columns at row boundaries into chunks of at most ``chunk_bytes`` of text plus one extra row."""
    texts, *extra_columns = columns
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = (sizes.cumsum(dtype=np.int64) - sizes) // chunk_bytes
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, end in pairwise([*chunk_starts, len(texts)]):
        yield [
            texts[start:end].cast(pa.string()),
            *(column[start:end] for column in extra_columns),
        ]


def sanitize_utf8(column_name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(column_name).cast("string"))


def content_hash(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256. Unlike an id, it is never null or shared by different texts."""
    content = F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")
    )
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"work_{uuid.uuid4().hex[:12]}"
