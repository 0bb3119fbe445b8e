"""Language identification by word-first backoff (Jauhiainen, Lindén and Jauhiainen, "HeLI", 2016).

A word in any language's vocabulary is scored by its log relative frequency in each language, with a penalty where it
is missing. An out-of-vocabulary word backs off to the mean score of its longest known character n-grams.
Words are lowercased runs of letters and their combining marks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeloom.llm.batches import LARGE_CHUNK_BYTES, map_texts, with_text_columns
from themeloom.llm.lexicon import Lexicon
from themeloom.llm.words import (
    Words,
    group_offsets,
    strings_to_bytes,
    hash_spans,
    positions_in_group,
    is_code_point_start,
    sum_by_group,
)
from themeloom.operators.lookup import lookup_join
from themeloom.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_WORD_TABLE_INDEX = 0
_UNSEEN_FEATURE_PENALTY = 1.0


@dataclass(frozen=True)
class FrequencyTable:
    """Frequencies of words or of n-grams of one length. ``scores[language, feature]`` is a log10 relative frequency."""

    features: Lexicon
    scores: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Frequency tables for words (``tables[0]``) and character n-grams (``tables[n]``).

    Languages are ordered by descending training word count.
    """

    languages: list[str]
    tables: list[FrequencyTable]

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language, its posterior probability and the word count for each text."""
        tokens = Words(texts)
        encoded_tokens = tokens.strings().dictionary_encode()
        words, word_to_token = _extract_words(encoded_tokens.dictionary)
        words_per_token = np.bincount(
            word_to_token, minlength=len(encoded_tokens.dictionary)
        )
        token_ids = encoded_tokens.indices.to_numpy()
        word_offsets = group_offsets(words_per_token)
        n_words = sum_by_group(words_per_token[token_ids], tokens.bounds)
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts)), n_words

        token_scores = (
            sum_by_group(scores, word_offsets) for scores in self._score_words(words)
        )
        totals = np.array(
            [sum_by_group(scores[token_ids], tokens.bounds) for scores in token_scores]
        )
        predictions = np.array(self.languages, object)[totals.argmax(axis=0)]
        posterior = 1 / (10 ** (totals - totals.max(axis=0))).sum(axis=0)
        return (
            np.where(n_words > 0, predictions, UNDETERMINED),
            np.where(n_words > 0, posterior, 0),
            n_words,
        )

    def _score_words(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(self.languages), len(words)), np.float32)
        word_ids = self.tables[_WORD_TABLE_INDEX].features.find(words)
        known = np.flatnonzero(word_ids >= 0)
        unknown = np.flatnonzero(word_ids < 0)
        scores[:, known] = self.tables[_WORD_TABLE_INDEX].scores[:, word_ids[known]]
        scores[:, unknown] = self._back_off(words.take(unknown))
        return scores

    def _back_off(self, words: pa.Array) -> np.ndarray:
        """Score words by backing off to shorter n-grams. Words with no known letters score equally in all languages."""
        data, offsets = strings_to_bytes(
            pc.binary_join_element_wise(" ", words, " ", "")
        )
        char_offsets = np.append(np.flatnonzero(is_code_point_start(data)), len(data))
        word_starts = np.searchsorted(char_offsets, offsets)
        lengths = np.diff(word_starts)

        scores = np.zeros((len(self.languages), len(words)), np.float32)
        pending = np.arange(len(words))
        for n in range(len(self.tables) - 1, _WORD_TABLE_INDEX, -1):
            n_grams = np.maximum(lengths[pending] - n + 1, 0)
            starts = np.repeat(word_starts[pending], n_grams) + positions_in_group(
                n_grams
            )
            ids = self.tables[n].features.find_hashes(
                hash_spans(data, char_offsets[starts], char_offsets[starts + n])
            )
            n_known = sum_by_group(ids >= 0, group_offsets(n_grams))
            known_ids = ids[ids >= 0]
            known_offsets = group_offsets(n_known)
            for row, frequencies in zip(scores, self.tables[n].scores, strict=True):
                row[pending] = sum_by_group(
                    frequencies[known_ids], known_offsets
                ) / np.maximum(n_known, 1)
            pending = pending[n_known == 0]
        return scores


def train_language_model(
    labelled: DataFrame,
    max_ngram: int = 5,
    min_share: float = 2e-6,
    max_model_bytes: int = 256 << 20,
) -> LanguageModel:
    """Train a model from the word and character n-gram counts of ``text, lang`` rows.

    Rows with a null in either column or with no letters are ignored. Duplicate rows are counted each time.

    :param min_share: the minimum relative frequency for a feature to be kept for a language. This limits the model
        to ``1 / min_share`` features of each kind per language, regardless of corpus size.
    :param max_model_bytes: the model size limit. Exceeding it raises ``ValueError`` before the model is collected.
    """
    labelled = labelled.filter(F.col("lang").isNotNull())
    lang = F.col("lang").cast("string")
    with scratch_scope(labelled.sparkSession):
        schema = "lang string, feature string, count bigint"
        partial_counts = map_texts(
            labelled, _count_words, schema, "text", lang, chunk_bytes=LARGE_CHUNK_BYTES
        )
        word_counts = materialize(
            _sum_counts(partial_counts, "lang", "feature"), "language-words"
        )
        ngram_counts = materialize(
            _count_ngrams(word_counts, max_ngram), "language-grams"
        )
        counts = word_counts.withColumn("n", F.lit(_WORD_TABLE_INDEX)).unionByName(
            ngram_counts
        )
        totals = materialize(
            counts.groupBy("lang", "n").agg(F.sum("count").alias("total")),
            "language-totals",
        )
        freqs = lookup_join(counts, totals, ["lang", "n"]).withColumn(
            "share", F.col("count") / F.col("total")
        )
        vocab = materialize(
            freqs.filter(F.col("share") >= min_share).select(
                "lang", "n", "feature", "share"
            ),
            "known",
        )

        languages = totals.filter(F.col("n") == _WORD_TABLE_INDEX).orderBy(
            F.desc("total"), "lang"
        )
        feature_bytes = F.octet_length("feature") + 16 + 4 * languages.count()
        model_bytes = (
            vocab.select("n", "feature").distinct().agg(F.sum(feature_bytes)).first()[0]
            or 0
        )
        if model_bytes > max_model_bytes:
            raise ValueError(
                f"the model would take {model_bytes} bytes; raise min_share or max_model_bytes"
            )
        labels = [row.lang for row in languages.collect()]
        features = vocab.toArrow()
    tables = [
        _build_frequency_table(features.filter(pc.field("n") == n), labels)
        for n in range(max_ngram + 1)
    ]
    return LanguageModel(labels, tables)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score`` and ``n_words``, based only on the full ``text``.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken by highest training word count, then by language name. Rows are classified independently,
    including duplicates. Existing columns with the same names are overwritten.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, n_words bigint"
    return with_text_columns(
        docs,
        lambda texts: model_bc.value.identify(texts),
        schema,
        "text",
        chunk_bytes=LARGE_CHUNK_BYTES,
    )


def _extract_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words in ``tokens`` and the index of each word's source token."""
    pieces = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\p{L}\p{M}]+")
    has_letter = pc.match_substring_regex(pieces.flatten(), r"\p{L}")
    return (
        pieces.flatten().filter(has_letter),
        pc.list_parent_indices(pieces).filter(has_letter).to_numpy(),
    )


def _count_words(
    texts: pa.Array, langs: pa.Array
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    tokens = Words(texts)
    langs = langs.dictionary_encode()
    encoded_tokens = tokens.strings().dictionary_encode()
    pairs = (
        langs.indices.to_numpy().astype(np.int64)[tokens.owners] << 32
        | encoded_tokens.indices.to_numpy()
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    words, word_to_pair = _extract_words(
        encoded_tokens.dictionary.take(pairs & 0xFFFFFFFF)
    )
    return langs.dictionary.take(pairs[word_to_pair] >> 32), words, counts[word_to_pair]


def _count_ngrams(word_counts: DataFrame, max_ngram: int) -> DataFrame:
    """Count the character n-grams of space-padded words. Shorter n-grams are counted as prefixes of the longest."""
    longest = F.regexp_extract_all(
        F.concat(F.lit(" "), "feature", F.lit(" ")),
        F.lit(f"(?=(.{{1,{max_ngram}}}))."),
        1,
    )
    longest_counts = _sum_counts(
        word_counts.select("lang", "count", F.explode(longest).alias("tail")),
        "lang",
        "tail",
    )
    prefixes = longest_counts.withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.length("tail")))
    )
    ngrams = prefixes.withColumn("feature", F.left("tail", "n")).filter(
        F.col("feature") != " "
    )
    return _sum_counts(ngrams, "lang", "n", "feature")


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("count").alias("count"))


def _build_frequency_table(freqs: pa.Table, languages: list[str]) -> FrequencyTable:
    """Build the score table. Features unseen in a language get the lowest overall score minus a fixed penalty."""
    features = freqs["feature"].combine_chunks().dictionary_encode()
    log_freqs = np.log10(freqs["share"].to_numpy())
    scores = np.full(
        (len(languages), len(features.dictionary)),
        log_freqs.min(initial=0) - _UNSEEN_FEATURE_PENALTY,
        np.float32,
    )
    lang_indices = pc.index_in(
        freqs["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    scores[lang_indices, features.indices.to_numpy()] = log_freqs
    return FrequencyTable(Lexicon(features.dictionary), scores)
