"""Score texts with language models whose tables are too large to broadcast.

A model assigns a log probability to each token. Its most frequent tokens are broadcast, up to a fixed memory
budget, and looked up during the scan. The remaining tokens are joined against the full model table. The budget
therefore affects performance but not scores, and neither texts nor frequent tokens are shuffled.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeloom.llm.batches import temp_column_name, with_text_columns
from themeloom.llm.words import to_list_array, sum_by_group
from themeloom.sources.scratch import materialize

DEFAULT_FREQUENT_BYTES = 16 << 20


class TokenLookups(NamedTuple):
    """Lookup results for a batch: ``bounds`` holds per-text token offsets, and ``rare`` lists the tokens not found."""

    bounds: np.ndarray
    positions: np.ndarray
    rare: pa.Array


class FrequentTokens(Protocol):
    """The subset of a model that is broadcast to executors."""

    log_probabilities: np.ndarray

    def look_up(self, texts: pa.Array) -> TokenLookups:
        """Tokenize the texts and find each token's index in ``log_probabilities``, or -1 if it is missing."""


class TokenModel(Protocol):
    token_type: str

    def frequent_tokens(self, budget: int) -> FrequentTokens:
        """Return the most frequent tokens that fit in ``budget`` bytes."""

    def with_probabilities(self, tokens: DataFrame) -> DataFrame:
        """Add ``log_probability`` and ``known`` (seen in training) for each ``token``, including unseen tokens."""


def score_texts(
    docs: DataFrame,
    models: Mapping[str, TokenModel],
    keep_columns: Sequence[str] = ("doc_id",),
    frequent_bytes: int = DEFAULT_FREQUENT_BYTES,
) -> DataFrame:
    """Score each full ``text`` with all ``models`` in a single scan.

    Returns ``keep_columns`` and one struct column named after each model, with ``n_tokens``, ``n_known`` and
    ``score`` (the log10 probability). Null texts are treated as empty. Each input row produces one output row,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    lookups = [model.frequent_tokens(frequent_bytes) for model in models.values()]
    lookups_bc = docs.sparkSession.sparkContext.broadcast(lookups)
    stats_cols = {name: temp_column_name() for name in models}
    row_id_col = temp_column_name()
    schema = ", ".join(
        f"{stats_cols[name]} struct<n_tokens: bigint, score: double, rare: array<{model.token_type}>>"
        for name, model in models.items()
    )
    stats_df = with_text_columns(
        docs,
        lambda texts: [
            _score_frequent_tokens(lookup, texts) for lookup in lookups_bc.value
        ],
        schema,
        "text",
    )
    indexed_df = stats_df.select(
        *keep_columns,
        *stats_cols.values(),
        F.monotonically_increasing_id().alias(row_id_col),
    )
    materialized_df = materialize(indexed_df, "tallies")

    scored_df, score_cols = materialized_df, []
    for name, model in models.items():
        stats = F.col(stats_cols[name])
        rare_stats_col = temp_column_name()
        rare_df = model.with_probabilities(
            materialized_df.select(row_id_col, F.explode(stats["rare"]).alias("token"))
        )
        rare_agg = F.struct(
            F.sum("log_probability").alias("score"),
            F.count_if(~F.col("known")).alias("n_unknown"),
        )
        scored_df = scored_df.join(
            rare_df.groupBy(row_id_col).agg(rare_agg.alias(rare_stats_col)),
            row_id_col,
            "left",
        )
        totals = F.struct(
            stats["n_tokens"].alias("n_tokens"),
            (
                stats["n_tokens"]
                - F.coalesce(F.col(rare_stats_col)["n_unknown"], F.lit(0))
            ).alias("n_known"),
            (
                stats["score"] + F.coalesce(F.col(rare_stats_col)["score"], F.lit(0.0))
            ).alias("score"),
        )
        score_cols.append(totals.alias(name))
    return scored_df.select(*keep_columns, *score_cols)


def _score_frequent_tokens(
    frequent_tokens: FrequentTokens, texts: pa.Array
) -> pa.Array:
    offsets, positions, rare_tokens = frequent_tokens.look_up(texts)
    rare_offsets = np.searchsorted(np.flatnonzero(positions < 0), offsets)
    scores = sum_by_group(
        frequent_tokens.log_probabilities[positions[positions >= 0]],
        offsets - rare_offsets,
    )
    fields = [np.diff(offsets), scores, to_list_array(rare_tokens, rare_offsets)]
    return pa.StructArray.from_arrays(fields, ["n_tokens", "score", "rare"])
