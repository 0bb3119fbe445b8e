"""Queries that run each operator with its default settings on a full table in a corpus directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeloom.llm.bpe import BpeTokenizer, encode_texts
from themeloom.llm.decontamination import flag_contaminated
from themeloom.llm.importance import (
    rank_by_gumbel_key,
    fit_importance,
    estimate_sample_size,
)
from themeloom.llm.language_id import identify_languages, train_language_model
from themeloom.llm.main_text import extract_main_text
from themeloom.llm.ppm import train_ppm
from themeloom.llm.repetition import apply_repetition_rules
from themeloom.llm.scoring import score_texts
from themeloom.llm.simhash import near_duplicate_groups
from themeloom.llm.substrings import remove_repeated_spans
from themeloom.llm.tables import is_held_out, read_table, read_texts
from themeloom.llm.unigram import train_unigram
from themeloom.llm.warc import read_archives, resolve_revisits, write_archives
from themeloom.operators.lookup import lookup_join
from themeloom.sources.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training to measure accuracy."""
    docs = read_texts(spark, data_dir, "documents")
    held_out = is_held_out(3)
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, storing duplicate payloads as revisits, then read the records back."""
    pages = read_texts(spark, data_dir, "pages")
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(
        pages.select(
            "page_id", "url", F.col("html").alias("payload"), F.lit(None).alias("date")
        ),
        archive_dir,
    )
    records_df = resolve_revisits(read_archives(spark, archive_dir, payloads=False))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    metrics_df = apply_repetition_rules(
        read_texts(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return metrics_df.select(
        *leading_columns,
        *[name for name in metrics_df.columns if name not in leading_columns],
    )


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under PPM (``score``) and word unigram models, with 20% held out."""
    docs = read_texts(spark, data_dir, "documents")
    held_out = is_held_out(5)
    train_df = docs.filter(~held_out)
    unigram = train_unigram(train_df)
    return score_texts(docs, {"words": unigram, "bytes": train_ppm(train_df)}).select(
        "doc_id",
        held_out.alias("held_out"),
        "words.n_tokens",
        "words.n_known",
        F.lit(unigram.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("words.score").alias("base_score"),
        "bytes.score",
        (-F.col("bytes.score") / F.log10(F.lit(2)) / F.col("bytes.n_tokens")).alias(
            "bits_per_symbol"
        ),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 35-word windows and return each document's removed word count and a hash of the remaining words."""
    deduped_df = remove_repeated_spans(read_texts(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("kept_text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
        )
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of the five-word shingles of any benchmark item."""
    flagged_df = flag_contaminated(
        read_texts(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.select(
        "doc_id", "contaminated", "n_items", "containment", "item_id"
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to those labelled high-quality and non-toxic, then sample by weight.

    20% of those documents are held out of the target set, and the sample is sized to just reach 98% recall on them.
    """
    docs = read_texts(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    positives_df = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    held_out = is_held_out(5)
    target_df = lookup_join(
        docs, positives_df.filter(~held_out).select("doc_id"), ["doc_id"], "left_semi"
    )
    ranked_df = rank_by_gumbel_key(docs, fit_importance(target_df, docs))
    is_selected = F.col("rank") <= estimate_sample_size(
        ranked_df, positives_df.filter(held_out)
    )
    return ranked_df.select(
        "doc_id",
        is_selected.alias("selected"),
        "log_weight",
        "gumbel_key",
        "rank",
        "n_grams",
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(read_texts(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_texts(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of its token ids and decoded text."""
    tokenizer = BpeTokenizer.load(spark, tokenizer_path())
    return encode_texts(
        read_texts(spark, data_dir, "documents"), tokenizer, round_trip=True
    ).select(
        "doc_id",
        F.array_size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def tokenizer_path(directory: str | None = None) -> str:
    """Return the default tokenizer file in ``directory``, or in the ``TOKENIZER_DIR`` environment variable's path."""
    return f"{directory or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER_FILE}"
