"""Select documents that resemble a target corpus using importance resampling (Xie et al., "DSIR", 2023).

The target and raw corpora each get a generative model: a distribution over hashed unigrams and bigrams. A document's
importance weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeloom.llm.batches import (
    LARGE_CHUNK_BYTES,
    iter_chunks,
    limit_arrow_batch_size,
    sanitize_utf8,
    with_text_columns,
)
from themeloom.llm.words import NON_WHITESPACE_TABLE, Words
from themeloom.operators.ranking import number_rows
from themeloom.sources.scratch import ScratchTable

# Treat each run of ASCII punctuation as a separate token.
_TOKEN_BYTE_CLASSES = bytes(
    2 if chr(byte) in string.punctuation else kind
    for byte, kind in enumerate(NON_WHITESPACE_TABLE)
)
_SMOOTHING = 0.5


@dataclass(frozen=True)
class HashedNgrams:
    """Hashed n-gram features of ASCII-lowercased text. All bigrams of two identical tokens share one bucket."""

    unigram_buckets: int = 1 << 18
    bigram_buckets: int = 1 << 16

    def __len__(self) -> int:
        return self.unigram_buckets + self.bigram_buckets + 1

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket and source text index of each unigram and bigram."""
        tokens = Words(pc.ascii_lower(texts), _TOKEN_BYTE_CLASSES)
        starts = tokens.windows(2)
        bigrams = self.unigram_buckets + _hashes_to_buckets(
            tokens.window_hashes(starts, 2), self.bigram_buckets
        )
        bigrams[tokens.hashes[starts] == tokens.hashes[starts + 1]] = len(self) - 1
        unigrams = _hashes_to_buckets(tokens.hashes, self.unigram_buckets)
        return np.concatenate([unigrams, bigrams]), np.concatenate(
            [tokens.owners, tokens.owners[starts]]
        )

    def count(self, docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Sum the per-``text`` counts and their square roots by bucket. Each task emits at most one row per bucket."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts, sqrt_sums = np.zeros((2, len(self)))
            for (texts,) in (
                chunk
                for batch in batches
                for chunk in iter_chunks(batch.columns, LARGE_CHUNK_BYTES)
            ):
                buckets, text_indices = self.of(texts)
                packed_keys, per_text_counts = np.unique(
                    text_indices << 32 | buckets, return_counts=True
                )
                counts += np.bincount(buckets, minlength=len(self))
                sqrt_sums += np.bincount(
                    packed_keys & 0xFFFFFFFF, np.sqrt(per_text_counts), len(self)
                )
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "bucket": nonzero,
                    "count": counts[nonzero],
                    "roots": sqrt_sums[nonzero],
                }
            )

        limit_arrow_batch_size(docs.sparkSession)
        schema = "bucket bigint, count double, roots double"
        partial_counts = docs.select(sanitize_utf8("text").alias("text")).mapInArrow(
            count_partition, schema
        )
        buckets, *sums = (
            partial_counts.groupBy("bucket").sum("count", "roots").toArrow().columns
        )
        return tuple(
            np.bincount(buckets.to_numpy(), column.to_numpy(), len(self))
            for column in sums
        )


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target to raw probability for each bucket of ``grams``."""

    grams: HashedNgrams
    log_ratios: np.ndarray


def fit_importance(
    target: DataFrame,
    raw: DataFrame,
    ngrams: HashedNgrams | None = None,
    doubt: float = 3.5,
) -> ImportanceModel:
    """Fit the target and raw models on each corpus's ``text``. If either has no tokens, all ratios are 1.

    The target corpus is small, so most of its buckets differ from the raw ones by chance. Summed over a document,
    this sampling noise would dominate the few informative buckets. The target model is therefore shrunk towards the
    raw model, and its own counts gain weight with the evidence for a difference, reaching half weight at ``doubt``
    standard deviations. Each text contributes the square root of its count as evidence, so no single text dominates.
    """
    ngrams = ngrams or HashedNgrams()
    (target_counts, target_sqrt_sums), (raw_counts, raw_sqrt_sums) = ngrams.count(
        target
    ), ngrams.count(raw)
    if not target_counts.any() or not raw_counts.any():
        return ImportanceModel(ngrams, np.zeros(len(ngrams)))
    expected_counts, expected_sqrt_sums = (
        sums * (ref.sum() / sums.sum())
        for sums, ref in (
            (raw_counts, target_counts),
            (raw_sqrt_sums, target_sqrt_sums),
        )
    )
    # A sum divided by its dispersion is approximately Poisson, so the Anscombe transform gives it unit variance
    # (Anscombe 1948).
    dispersion = (raw_counts + target_counts + 1) / (
        raw_sqrt_sums + target_sqrt_sums + 1
    )
    z_score = 2 * (
        np.sqrt(target_sqrt_sums / dispersion + 3 / 8)
        - np.sqrt(expected_sqrt_sums / dispersion + 3 / 8)
    )
    weight = z_score**4 / (z_score**4 + doubt**4) if doubt else np.ones(len(ngrams))
    pooled_ratio = ((1 - weight) @ target_counts + _SMOOTHING) / (
        (1 - weight) @ expected_counts + _SMOOTHING
    )

    raw_model = expected_counts + _SMOOTHING
    target_model = (target_counts + _SMOOTHING) ** weight * (
        pooled_ratio * raw_model
    ) ** (1 - weight)
    return ImportanceModel(
        ngrams,
        np.log(target_model / target_model.sum()) - np.log(raw_model / raw_model.sum()),
    )


def with_log_weights(
    docs: DataFrame, model: ImportanceModel, example_grams: int = 1024
) -> DataFrame:
    """Add ``n_grams`` and the importance ``log_weight`` of the full ``text``. Both are 0 for null or blank text.

    Weights are only comparable at equal text length, so the log ratio is normalized to ``example_grams`` n-grams.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def compute_log_weights(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        buckets, text_indices = model_bc.value.grams.of(texts)
        n_grams = np.bincount(text_indices, minlength=len(texts))
        log_ratio = np.bincount(
            text_indices, model_bc.value.log_ratios[buckets], len(texts)
        )
        return n_grams, log_ratio * example_grams / np.maximum(n_grams, 1)

    return with_text_columns(
        docs, compute_log_weights, "n_grams bigint, log_weight double", "text"
    )


def rank_by_gumbel_key(
    docs: DataFrame, model: ImportanceModel, seed: int = 42
) -> DataFrame:
    """Rank ``doc_id, text`` rows by descending Gumbel key, starting at 1. The top k rows form a weighted sample.

    Returns ``doc_id, n_grams, log_weight, gumbel_key, rank`` for every row; other columns are ignored. The noise is
    a hash of the seed, id and text, so it is deterministic across reruns and task retries. Texts with no tokens rank
    last. Ids may be null or duplicated; rows with the same id and text tie and get consecutive ranks. Ranking uses a
    range-partitioned sort of only these columns, so k can be arbitrarily large.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    key = (F.col("log_weight") - F.log(-F.log(uniform))).alias("gumbel_key")
    keyed = ScratchTable(
        with_log_weights(docs, model).select("doc_id", "n_grams", "log_weight", key),
        "weights",
    )

    sort_columns = {
        "is_blank": F.col("n_grams") == 0,
        "descending": -F.col("gumbel_key"),
    }
    ranked, _ = number_rows(
        keyed.rows.withColumns(sort_columns), [*sort_columns, "doc_id"], "rank", start=1
    )
    keyed.discard()
    return ranked.drop(*sort_columns)


def estimate_sample_size(
    ranked: DataFrame, holdout: DataFrame, recall: float = 0.98
) -> int:
    """Estimate the smallest k for which the top k of `rank_by_gumbel_key` achieve ``recall`` on ``holdout``.

    ``holdout`` should list the ``doc_id`` of high-quality documents that were not used to fit the target model.
    Documents with no tokens are ignored. If none remain, the total row count of ``ranked`` is returned.
    """
    ranks = ranked.filter(F.col("n_grams") > 0).join(
        holdout.select("doc_id"), "doc_id", "left_semi"
    )
    return ranks.agg(F.percentile_approx("rank", recall)).first()[0] or ranked.count()


def _hashes_to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)
