"""Read a corpus stored as one UTF-8 file per document, in directories named by language."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from themeloom.functions.paths import extract_language
from themeloom.functions.text import decode_utf8
from themeloom.sources.files import list_files, read_files
from themeloom.sources.scratch import scratch_scope
from themeloom.sources.tables import CORPUS_SCHEMA, write_table

DEFAULT_PATTERN = "texts/*/*.txt"


def read_text_tree(
    spark: SparkSession,
    root: str,
    pattern: str = DEFAULT_PATTERN,
    include_empty: bool = True,
    first: int | None = None,
) -> DataFrame:
    """Read the files matching ``pattern`` as a corpus, skipping names that start with ``_`` or ``.``.

    The document ID is the path relative to ``root``. Zero-byte files are included by default and count toward IDF.

    :param first: read only this many files, in ascending path order. Useful for trial runs.
    """
    listing = list_files(spark, root, pattern)
    if not include_empty:
        listing = listing.filter(F.col("n_bytes") > 0)
    if first:
        listing = listing.orderBy("file_path").limit(first)
    return corpus_from_files(read_files(listing, root))


def import_text_tree(
    spark: SparkSession, root: str, target: str, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Compact the small text files under ``root`` into a new Parquet corpus at ``target`` and return it."""
    with scratch_scope(spark):
        return write_table(
            read_text_tree(spark, root, pattern).to(StructType.fromDDL(CORPUS_SCHEMA)),
            target,
        )


def corpus_from_files(files: DataFrame) -> DataFrame:
    """Convert ``file_path, file_bytes`` rows to a corpus."""
    return files.select(
        F.col("file_path").alias("doc_id"),
        extract_language("file_path").alias("lang"),
        decode_utf8(F.col("file_bytes")).alias("text"),
    )
