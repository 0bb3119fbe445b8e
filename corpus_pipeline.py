"""Preprocess raw documents into token ids for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory of corpus tables. Each result is materialized as Parquet to avoid recomputation.

All stages except the last return only the columns of ``documents``. They accept empty tables, nulls in any column
and duplicate rows or ids; each row is evaluated on its own text, even if it shares an id with another row.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeloom.llm.bpe import BpeTokenizer, encode_texts
from themeloom.llm.decontamination import flag_contaminated
from themeloom.llm.language_id import identify_languages, train_language_model
from themeloom.llm.queries import tokenizer_path
from themeloom.llm.simhash import drop_near_duplicates
from themeloom.llm.substrings import remove_repeated_spans
from themeloom.llm.tables import is_held_out, read_table, read_texts
from themeloom.sources.scratch import materialize_steps

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that contain a letter and whose top language probability exceeds `MIN_LANGUAGE_SCORE`.

    The model is trained on the labels of two thirds of ``docs``. Without labels, all texts with a letter are kept.
    """
    model = train_language_model(docs.filter(~is_held_out(3)))
    is_accepted = (
        F.col("score") > MIN_LANGUAGE_SCORE if model.languages else F.col("n_words") > 0
    )
    return identify_languages(docs, model).filter(is_accepted).select(DOCUMENT_COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (3-word SimHash, Hamming distance <= 3), keeping the lowest id per connected component."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 35-word window that occurs more than once, and drop documents left with no words as a result.

    ``n_chars`` is recomputed for modified texts. Other rows, including those with null or blank text, are unchanged.
    """
    is_modified = F.col("n_removed") > 0
    deduped = remove_repeated_spans(docs, window=35).filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    n_chars = F.when(is_modified, F.length("kept_text")).otherwise(F.col("n_chars"))
    return deduped.withColumns({"text": F.col("kept_text"), "n_chars": n_chars}).select(
        DOCUMENT_COLUMNS
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the 5-word shingles of any item in the ``benchmark`` table."""
    flagged = flag_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged.filter(~F.col("contaminated")).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` (empty for null text) and flag whether the round trip is lossless."""
    return encode_texts(
        docs, BpeTokenizer.load(spark, tokenizer_path()), round_trip=True
    ).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.array_size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    stages: Sequence[tuple[str, Callable]] = tuple(STAGES),
) -> DataFrame:
    """Run the stages on ``documents``, deleting each stage's input and scratch tables once its output is written."""
    if not stages:
        return read_texts(spark, sf_dir, "documents")
    *upstream_stages, (name, stage) = stages
    return materialize_steps(
        spark, lambda: stage(spark, run(spark, sf_dir, upstream_stages), sf_dir), name
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and store its token ids."
    )
    parser.add_argument(
        "source", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the table of token ids")
    options = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), options.source
    ).write.parquet(options.output)
