"""Per-language stop lists."""

import math
from collections import defaultdict
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from themeloom.operators.lookup import get_broadcast_budget
from themeloom.sources.scratch import ScratchTable, materialize

# Folder names and ISO 639-1 codes of the languages that have a default stop list.
DEFAULT_LANGUAGES = {
    "English": "en",
    "German": "de",
    "French": "fr",
    "Spanish": "es",
    "Italian": "it",
    "Dutch": "nl",
}

MAX_INLINE_ENTRIES = 10_000

_ENTRY_BYTES = 32


class StopLists:
    """Stop words to remove from documents of each language, given as a table of ``lang, word``.

    Both columns must match exactly, and only whole tokens match. Languages without a list keep all their tokens.
    Regardless of list size, a row's terms depend only on its own ``lang`` and ``tokens``, and documents are not
    shuffled. Up to ``max_inline_entries`` rows are inlined in the query plan as hash sets. Larger lists are broadcast
    to an Arrow UDF in shards sized to fit the broadcast budget, with one pass over the tokens per shard.
    """

    def __init__(self, table: DataFrame, max_inline_entries: int = MAX_INLINE_ENTRIES):
        self._rows = table.select("lang", "word").dropna()
        self._max_inline_entries = max_inline_entries

    @classmethod
    def builtin(cls, spark: SparkSession) -> "StopLists":
        """Load Spark's built-in stop lists for `DEFAULT_LANGUAGES`, keyed by both folder name and ISO code."""
        rows = [
            {"lang": lang, "word": word}
            for name, code in DEFAULT_LANGUAGES.items()
            for word in StopWordsRemover.loadDefaultStopWords(name.lower())
            for lang in (name, code)
        ]
        return cls(spark.createDataFrame(pa.Table.from_pylist(rows)))

    @property
    def entries(self) -> DataFrame:
        """The distinct ``lang, word`` rows."""
        return self._rows.distinct()

    def remove_from(self, tokenized: DataFrame) -> DataFrame:
        """Replace ``tokens`` with ``terms`` by removing stop words, preserving order and duplicates."""
        *initial_filters, last_filter = (
            self._broadcast_filters
            if self._inline_filter is None
            else [self._inline_filter]
        )
        for shard_filter in initial_filters:
            tokenized = materialize(
                tokenized.withColumn("tokens", shard_filter), "tokens"
            )
        return tokenized.withColumn("terms", last_filter).drop("tokens")

    @cached_property
    def _broadcast_filters(self) -> list[Column]:
        spark = self._rows.sparkSession
        # Length-prefix the language so the concatenated (lang, word) key is unambiguous.
        prefix = F.concat(F.length("lang").cast("string"), F.lit(":"), "lang")
        keys = self._rows.select(F.concat(prefix, "word").alias("key")).distinct()
        key_table = ScratchTable(
            keys, "stop-words", size=F.sum(F.octet_length("key") + _ENTRY_BYTES)
        )
        n_shards = math.ceil(key_table.metrics["size"] / get_broadcast_budget(spark))
        shards = (
            key_table.rows.filter(F.pmod(F.hash("key"), n_shards) == shard_id)
            for shard_id in range(n_shards)
        )
        return [_make_stop_word_filter(shard)("tokens", prefix) for shard in shards]

    @cached_property
    def _inline_filter(self) -> Column | None:
        rows = self._rows.take(self._max_inline_entries + 1)
        if len(rows) > self._max_inline_entries:
            return None
        if not rows:
            return F.col("tokens")
        words_by_lang = defaultdict(list)
        for lang, word in sorted(set(rows)):
            words_by_lang[lang].append(word)
        # A single SQL expression is much cheaper to send to the JVM than one literal Column per word.
        cases = " ".join(
            f"WHEN {_literal(lang)} THEN filter(tokens, t -> t NOT IN ({', '.join(map(_literal, words))}))"
            for lang, words in words_by_lang.items()
        )
        return F.expr(f"CASE lang {cases} ELSE tokens END")


def _make_stop_word_filter(keys: DataFrame):
    """Build an Arrow UDF that drops a token if its row's prefix concatenated with the token is in ``keys``."""
    broadcast_keys = keys.sparkSession.sparkContext.broadcast(
        keys.toArrow()["key"].combine_chunks()
    )

    @F.arrow_udf("array<string>")
    def remove_stop_words(token_lists: pa.Array, prefixes: pa.Array) -> pa.Array:
        tokens = token_lists.flatten()
        rows = pc.list_parent_indices(token_lists)
        keep_mask = pc.invert(
            pc.is_in(
                pc.binary_join_element_wise(prefixes.take(rows), tokens, ""),
                broadcast_keys.value,
            )
        )
        offsets = np.searchsorted(
            rows.filter(keep_mask).to_numpy(), np.arange(len(token_lists) + 1)
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32),
            tokens.filter(keep_mask),
            mask=token_lists.is_null(),
        )

    return remove_stop_words


def _literal(text: str) -> str:
    """Return a SQL string constant. Non-alphanumeric text is hex-encoded to avoid escaping."""
    return (
        f"'{text}'" if text.isalnum() else f"CAST(X'{text.encode().hex()}' AS STRING)"
    )
