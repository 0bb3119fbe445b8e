"""Byte-level prediction by partial matching (PPM), pretrained on a corpus (Cleary and Witten 1984; Moffat 1990).

A text's symbols are the UTF-8 bytes of its words, ASCII-lowercased and joined by single spaces, followed by an
end symbol. Each symbol is coded in the longest context in which it was observed. Every longer context codes an
escape, estimated by method C, and its symbols are excluded from shorter contexts. The empty context backs off to
a uniform distribution. A text's code length in bits is its score divided by ``-log10(2)``.

The context trie is stored as a table with one row per branch, so it can grow to any size. A branch's ``key`` packs
a leading 1 bit, the context bytes and the symbol. A context's escape is stored as an ordinary branch.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themeloom.llm.batches import LARGE_CHUNK_BYTES, map_texts
from themeloom.llm.lexicon import select_most_frequent
from themeloom.llm.scoring import TokenLookups
from themeloom.llm.words import Words, strings_to_bytes, to_list_array
from themeloom.sources.scratch import ScratchTable, materialize

# Sentinel bytes that never occur in valid UTF-8.
START, ESCAPE, END = 0xFD, 0xFE, 0xFF
ALPHABET_SIZE = 254
MAX_ORDER = 6

_ENTRY_BYTES = 16
_UNIFORM_LOG_PROBABILITY = -math.log10(ALPHABET_SIZE)


@dataclass(frozen=True)
class FrequentNgrams:
    order: int
    grams: pd.Index
    log_probabilities: np.ndarray

    def look_up(self, texts: pa.Array) -> TokenLookups:
        ngrams, offsets = _grams(self.order, texts)
        positions = self.grams.get_indexer(ngrams)
        return TokenLookups(offsets, positions, pa.array(ngrams[positions < 0]))


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM model, in which a token is a symbol with its full context.

    ``trie`` has the columns ``key, order, count, log_probability``.
    """

    trie: DataFrame
    order: int

    token_type = "bigint"

    def frequent_tokens(self, budget: int) -> FrequentNgrams:
        max_order_df = self.trie.where(
            (F.col("order") == self.order) & ~_is_escape(F.col("key"))
        )
        ngram = F.col("key") - _marker(self.order)
        frequent_df = select_most_frequent(max_order_df, F.lit(_ENTRY_BYTES), budget)
        ngrams, log_probs = (
            frequent_df.select(ngram, "log_probability").toArrow().columns
        )
        return FrequentNgrams(
            self.order, pd.Index(ngrams.to_numpy()), log_probs.to_numpy()
        )

    def with_probabilities(self, tokens: DataFrame) -> DataFrame:
        """Score each distinct token once, combining its longest trie match with the escapes of all longer contexts."""
        symbol_keys = [
            _branch_key(F.col("token"), order) for order in range(self.order + 1)
        ]
        keys = F.array(*symbol_keys, *map(_escape_key, symbol_keys))
        entries_df = (
            tokens.select("token")
            .distinct()
            .withColumn("key", F.explode(keys))
            .join(self.trie, "key")
        )
        entry = F.struct("order", "log_probability")
        is_escape = _is_escape(F.col("key"))
        paths_df = entries_df.groupBy("token").agg(
            F.max(F.when(~is_escape, entry)).alias("match"),
            F.collect_list(F.when(is_escape, entry)).alias("escapes"),
        )
        uniform = F.lit(_UNIFORM_LOG_PROBABILITY)
        match_order = F.coalesce("match.order", F.lit(-1))
        escapes = F.filter(
            F.sort_array("escapes"), lambda escape: escape["order"] > match_order
        )
        log_prob = F.aggregate(
            escapes["log_probability"],
            F.coalesce("match.log_probability", uniform),
            lambda acc, x: acc + x,
        )
        scored_df = paths_df.select(
            "token",
            log_prob.alias("log_probability"),
            (match_order == self.order).alias("known"),
        )
        defaults = {"log_probability": _UNIFORM_LOG_PROBABILITY, "known": False}
        return tokens.join(materialize(scored_df, "ppm-walks"), "token", "left").fillna(
            defaults
        )


def train_ppm(docs: DataFrame, order: int = 4) -> PpmModel:
    """Train a PPM model by counting each symbol of ``text`` in contexts of up to ``order`` bytes, without pruning.

    Null texts are treated as empty, and duplicate rows are counted each time. Empty input yields a uniform model.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}, not {order}")
    count_sum = F.sum("count").alias("count")
    schema = "gram bigint, count bigint"
    ngrams_df = map_texts(
        docs,
        partial(_count_ngrams, order),
        schema,
        "text",
        chunk_bytes=LARGE_CHUNK_BYTES,
    )
    keys = F.array(*[_branch_key(F.col("gram"), length) for length in range(order + 1)])
    suffixes_df = (
        ngrams_df.groupBy("gram")
        .agg(count_sum)
        .select(F.posexplode(keys).alias("order", "key"), "count")
    )
    # Method C counts one escape per distinct symbol in a context. Each context has at most 254 branches.
    mass = F.sum(F.col("count") + 1).over(Window.partitionBy(F.shiftright("key", 8)))
    branches = ScratchTable(
        suffixes_df.groupBy("key", "order").agg(count_sum).withColumn("mass", mass),
        "ppm-counts",
    )

    symbols_df = branches.rows.withColumn(
        "log_probability", F.log10(F.col("count") / F.col("mass"))
    ).drop("mass")
    trie = materialize(
        symbols_df.unionByName(_build_escape_branches(branches.rows, order)), "ppm-trie"
    )
    branches.discard()
    return PpmModel(trie, order)


def _build_escape_branches(branches: DataFrame, order: int) -> DataFrame:
    """Build each context's escape branch, including the renormalization factor for symbol exclusion.

    Every symbol of a context also occurs in the next shorter context. Excluding them there removes their counts
    from the denominator, which scales all remaining probabilities, including the next escape, by the same factor.
    """
    backoff_keys = F.array(
        F.lit(None).cast("bigint"),
        *[_branch_key(F.col("key"), length) for length in range(order)],
    )
    backoff_df = branches.select(
        *[F.col(name).alias(f"shorter_{name}") for name in ("key", "count", "mass")]
    )
    joined_df = branches.withColumn("shorter_key", backoff_keys[F.col("order")]).join(
        backoff_df, "shorter_key", "left"
    )
    contexts_df = joined_df.groupBy(
        _escape_key(F.col("key")).alias("key"), "order", "mass"
    ).agg(
        F.count("*").alias("count"),
        F.sum(F.coalesce("shorter_count", F.lit(1))).alias("excluded"),
        F.max(F.coalesce("shorter_mass", F.lit(ALPHABET_SIZE))).alias("shorter_mass"),
    )
    exclusion_factor = F.col("shorter_mass") / (
        F.col("shorter_mass") - F.col("excluded")
    )
    log_probability = F.log10(F.col("count") / F.col("mass") * exclusion_factor)
    return contexts_df.select(
        "key", "order", "count", log_probability.alias("log_probability")
    )


def _marker(order: int) -> int:
    return 1 << 8 * (order + 1)


def _branch_key(ngram: Column, order: int) -> Column:
    """Return the trie key for the last symbol of ``ngram``, with the preceding ``order`` bytes as context."""
    return ngram.bitwiseAND(_marker(order) - 1).bitwiseOR(_marker(order))


def _escape_key(key: Column) -> Column:
    return key.bitwiseAND(~0xFF).bitwiseOR(ESCAPE)


def _is_escape(key: Column) -> Column:
    return key.bitwiseAND(0xFF) == ESCAPE


def _grams(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol and its ``order`` preceding bytes packed into an integer, along with per-text offsets."""
    words = Words(pc.ascii_lower(texts))
    normalized = pc.binary_join(to_list_array(words.strings(), words.bounds), " ").cast(
        pa.binary()
    )
    data, offsets = strings_to_bytes(
        pc.binary_join_element_wise(
            bytes([START] * order), normalized, bytes([END]), b""
        )
    )
    byte_windows = np.ndarray(
        len(data), ">i8", np.concatenate([np.zeros(7, np.uint8), data]), strides=(1,)
    )
    ngrams = byte_windows & (_marker(order) - 1)
    return ngrams[data != START], offsets - order * np.arange(len(offsets))


def _count_ngrams(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_grams(order, texts)[0], return_counts=True)
