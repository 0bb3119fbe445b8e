"""A word unigram model with additive smoothing, used as a baseline for other language models.

Each text is tokenized into ASCII-lowercased words followed by one end-of-text token.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themeloom.llm.batches import LARGE_CHUNK_BYTES, map_texts
from themeloom.llm.lexicon import Lexicon, select_most_frequent
from themeloom.llm.scoring import TokenLookups
from themeloom.llm.words import Words, group_offsets, strings_to_bytes, bytes_to_strings
from themeloom.sources.scratch import ScratchTable

_ENTRY_BYTES = 24


@dataclass(frozen=True)
class FrequentWords:
    words: Lexicon
    log_probabilities: np.ndarray

    def look_up(self, texts: pa.Array) -> TokenLookups:
        tokens, offsets = _tokenize(texts)
        encoded = tokens.dictionary_encode()
        positions = self.words.find(encoded.dictionary)[encoded.indices.to_numpy()]
        return TokenLookups(offsets, positions, tokens.filter(positions < 0))


@dataclass(frozen=True)
class UnigramModel:
    """A trained unigram model. ``counts`` has ``n_distinct`` rows of ``token, count`` that sum to ``n_tokens``."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    smoothing: float

    token_type = "string"

    def frequent_tokens(self, budget_bytes: int) -> FrequentWords:
        frequent_df = select_most_frequent(
            self.counts, F.octet_length("token") + _ENTRY_BYTES, budget_bytes
        )
        words, log_probs = (
            frequent_df.select("token", self._log_probability(F.col("count")))
            .toArrow()
            .columns
        )
        return FrequentWords(Lexicon(words.combine_chunks()), log_probs.to_numpy())

    def with_probabilities(self, tokens: DataFrame) -> DataFrame:
        count = F.coalesce("count", F.lit(0))
        score_cols = {
            "log_probability": self._log_probability(count),
            "known": count > 0,
        }
        return (
            tokens.join(self.counts, "token", "left")
            .withColumns(score_cols)
            .drop("count")
        )

    def _log_probability(self, count: Column) -> Column:
        """Return the smoothed log10 probability. All out-of-vocabulary tokens share one extra vocabulary entry."""
        return F.log10(
            (count + self.smoothing)
            / (self.n_tokens + self.smoothing * (self.n_distinct + 1))
        )


def train_unigram(docs: DataFrame, smoothing: float = 0.5) -> UnigramModel:
    """Train a model by counting the tokens in ``text``. Nulls are treated as empty, and duplicate rows all count.

    With empty input, the vocabulary is empty and every token gets probability 1.
    """
    partial_counts = map_texts(
        docs,
        _count_tokens,
        "token string, count bigint",
        "text",
        chunk_bytes=LARGE_CHUNK_BYTES,
    )
    counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    table = ScratchTable(
        counts, "unigrams", n_tokens=F.sum("count"), n_distinct=F.count("*")
    )
    return UnigramModel(
        table.rows,
        table.metrics["n_tokens"] or 0,
        table.metrics["n_distinct"],
        smoothing,
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all tokens and per-text offsets. The end token is the empty string, so it cannot collide with a word."""
    words = Words(pc.ascii_lower(texts))
    data, offsets = strings_to_bytes(words.strings())
    text_ends = words.bounds[1:]
    return bytes_to_strings(
        data, np.insert(offsets, text_ends, offsets[text_ends])
    ), group_offsets(words.counts + 1)


def _count_tokens(texts: pa.Array) -> list[pa.Array]:
    return _tokenize(texts)[0].value_counts().flatten()
