"""Schemas and I/O helpers for the book library's Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from themeloom.functions.paths import extract_language
from themeloom.sources.filesystem import Location, escape_glob

SCHEMAS = {
    "books": "file_path string, text string, author string",
    "new_books": "file_path string, text string, written_at timestamp, received_at timestamp",
    "book_changes": (
        "change_id bigint, file_path string, change_kind string, text string, "
        "changed_at timestamp, received_at timestamp"
    ),
    "raw_files": "file_path string, file_bytes binary, modified_at timestamp",
    "documents": "doc_id bigint, text string, lang string",
    "stop_words": "lang string, word string",
    "saved_model": "term string, term_index bigint, topic_weights array<double>",
    "saved_topics": "run_id bigint, topic int, term_indices array<int>, term_weights array<double>",
    "saved_searches": "search_id bigint, lang string, query_text string",
    "report_files": "folder string, file_name string, file_text string, modified_at timestamp",
}

CORPUS_SCHEMA = "doc_id string, lang string, text string"

_ROW_GROUP_BYTES = 128 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, hash_keys: Sequence[str] = ()
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Tokenizing costs far more than scanning, so a table with fewer row groups than cores is hash-partitioned
    by ``hash_keys``. Larger tables, and those with at least one file per core, are never shuffled.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(escape_glob(path))
    cores = spark.sparkContext.defaultParallelism
    if (
        hash_keys
        and Location(spark, path).total_bytes() < cores * _ROW_GROUP_BYTES
        and len(df.inputFiles()) < cores
    ):
        return df.repartition(cores, *hash_keys)
    return df


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition with an explicit partition count, so AQE does not coalesce small but compute-heavy partitions."""
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(n_partitions, *keys)


def write_table(
    df: DataFrame, path: str, replace: bool = False, compression: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet and return the written table. Fails if ``path`` exists, unless ``replace`` is set."""
    df.write.parquet(
        path, mode="overwrite" if replace else "errorifexists", compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any query plan."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*columns).limit(0)


def corpus_from_paths(books: DataFrame) -> DataFrame:
    """Build a corpus using ``file_path`` as the document ID and its directory name as the language."""
    other_columns = [name for name in books.columns if name != "file_path"]
    return books.select(
        F.col("file_path").alias("doc_id"),
        extract_language("file_path").alias("lang"),
        *other_columns,
    )


def checked_corpus(
    table: DataFrame, id_column: str, text_column: str, lang_column: str
) -> DataFrame:
    """Convert ``table`` to a corpus. Raises ``ValueError`` for missing columns and null or duplicate IDs."""
    missing_columns = [
        name
        for name in (id_column, text_column, lang_column)
        if name not in table.columns
    ]
    if missing_columns:
        raise ValueError(
            f"the table lacks the columns {missing_columns}; it has {table.columns}"
        )
    corpus = table.select(
        table[id_column].alias("doc_id"),
        table[lang_column].cast("string").alias("lang"),
        table[text_column].cast("string").alias("text"),
    )
    id_counts = corpus.groupBy("doc_id").count()
    invalid_rows = id_counts.filter(
        (F.col("count") > 1) | F.col("doc_id").isNull()
    ).take(3)
    if invalid_rows:
        invalid_ids = [row.doc_id for row in invalid_rows]
        raise ValueError(
            f"{id_column} must be unique and not null, but it holds {invalid_ids}"
        )
    return corpus
