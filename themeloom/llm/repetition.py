"""Repetition-based quality filters, following Rae et al., "Gopher", 2021.

Words are split on ASCII whitespace and compared without normalization. N-grams and lines are compared by
64-bit hash within each text. No shuffle is required.
"""

from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeloom.llm.batches import with_text_columns
from themeloom.llm.words import (
    Words,
    group_offsets,
    range_mask,
    hash_spans,
    mix,
    is_code_point_start,
    sum_by_group,
)

SYMBOLS = b"#*$%&|<>"

_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
]
_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition thresholds that a text must meet to be kept. The ``max_*`` values are percentages.

    ``max_gram_chars`` maps an n-gram length to the maximum share of word characters in repeated n-grams. First
    occurrences count too, so the defaults are twice the published thresholds, which count only later occurrences.
    Up to ``free_dup_lines`` duplicate lines, such as a repeated heading, are allowed regardless of the line count.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_words: float = 30
    max_dup_lines: float = 30
    free_dup_lines: int = 2
    max_dup_line_chars: float = 20
    max_gram_chars: dict[int, float] = field(
        default_factory=lambda: {5: 30, 6: 28, 7: 26, 8: 24, 9: 22, 10: 20}
    )


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Add repetition metrics computed over each full ``text``, and a ``kept`` flag for rows that pass the rules.

    ======================== =====================================================================
    ``n_words``              word count
    ``word_chars``           code points in words
    ``n_symbols``            characters listed in `SYMBOLS`
    ``n_lines``              non-blank lines, split on line feeds
    ``n_dup_lines``          non-blank lines that duplicate an earlier line
    ``dup_line_chars``       word characters in those duplicate lines
    ``n_repeat_words``       words in windows of ``repeat_window`` words that occur more than once
    ``dup_<n>gram_chars``    word characters in n-grams that occur more than once
    ``base_failed``          the text has too few words or too many repeated words
    ``kept``                 the text passes the base checks and the line and n-gram thresholds
    ======================== =====================================================================

    Null or empty texts have all-zero metrics and fail. Thresholds are inclusive. Rows are evaluated independently,
    including duplicates, and existing columns with the same names are overwritten.
    """
    rules = rules or RepetitionRules()
    ngram_columns = {n: f"dup_{n}gram_chars" for n in sorted(rules.max_gram_chars)}
    schema = ", ".join(
        f"{name} bigint" for name in [*_COUNT_COLUMNS, *ngram_columns.values()]
    )
    metrics_df = with_text_columns(
        docs,
        partial(_measure_repetition, rules.repeat_window, list(ngram_columns)),
        schema,
        "text",
    )

    def within_limit(count_col: str, max_percent: float, total_col: str):
        return 100 * F.col(count_col) <= max_percent * F.col(total_col)

    base_passed = (F.col("n_words") >= rules.min_words) & within_limit(
        "n_repeat_words", rules.max_repeat_words, "n_words"
    )
    checks = [
        within_limit("n_dup_lines", rules.max_dup_lines, "n_lines")
        | (F.col("n_dup_lines") <= rules.free_dup_lines),
        within_limit("dup_line_chars", rules.max_dup_line_chars, "word_chars"),
        *(
            within_limit(name, rules.max_gram_chars[n], "word_chars")
            for n, name in ngram_columns.items()
        ),
    ]
    return metrics_df.withColumns(
        {"base_failed": ~base_passed, "kept": reduce(and_, checks, base_passed)}
    )


def _measure_repetition(
    repeat_window: int, gram_lengths: list[int], texts: pa.Array
) -> list[np.ndarray]:
    words = Words(texts)
    continuation_word_indices = np.searchsorted(
        words.ends, np.flatnonzero(~is_code_point_start(words.data)), "right"
    )
    word_chars = (
        words.ends
        - words.starts
        - np.bincount(continuation_word_indices, minlength=len(words))
    )
    symbol_offsets = np.flatnonzero(
        np.frombuffer(words.data.tobytes().translate(_IS_SYMBOL), bool)
    )
    repeat_masks = _find_repeated_words(words, sorted({repeat_window, *gram_lengths}))
    return [
        words.counts,
        sum_by_group(word_chars, words.bounds),
        np.diff(np.searchsorted(symbol_offsets, words.text_bounds)),
        *_measure_duplicate_lines(words, word_chars),
        sum_by_group(repeat_masks[repeat_window], words.bounds),
        *(
            sum_by_group(word_chars * repeat_masks[n], words.bounds)
            for n in gram_lengths
        ),
    ]


def _find_repeated_words(words: Words, lengths: list[int]) -> dict[int, np.ndarray]:
    """Return a mask of the words covered by repeated n-grams for each n-gram length.

    ``lengths`` must be ascending: a repeated n-gram can only start where a shorter one does, so each pass prunes
    the candidates for the next.
    """
    starts, masks = np.arange(len(words)), {}
    for n in lengths:
        starts = starts[words.remaining[starts] >= n]
        starts = starts[
            _per_text_keys(
                words.window_hashes(starts, n), words.owners[starts]
            ).duplicated(keep=False)
        ]
        masks[n] = range_mask(len(words), starts, starts + n)
    return masks


def _measure_duplicate_lines(
    words: Words, word_chars: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    line_chars = np.diff(
        group_offsets(word_chars)[np.searchsorted(words.starts, ends)], prepend=0
    )
    starts, ends, line_chars = (
        values[line_chars > 0] for values in (starts, ends, line_chars)
    )

    text_indices = np.searchsorted(words.text_bounds, starts, "right")
    is_duplicate = _per_text_keys(
        hash_spans(words.data, starts, ends), text_indices
    ).duplicated(keep="first")
    offsets = np.searchsorted(starts, words.text_bounds)
    return (
        np.diff(offsets),
        sum_by_group(is_duplicate, offsets),
        sum_by_group(line_chars * is_duplicate, offsets),
    )


def _per_text_keys(hashes: np.ndarray, text_indices: np.ndarray) -> pd.Index:
    """Salt hashes with their text index so that duplicates are only detected within the same text."""
    return pd.Index(hashes + mix(text_indices.astype(np.uint64)))
