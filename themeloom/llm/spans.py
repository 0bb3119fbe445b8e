"""Half-open ranges of word positions, stored as arrays of ``struct<start, end>``."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeloom.llm.words import Words, list_lengths, group_indices


def merge_spans(spans: DataFrame, key_col: str) -> DataFrame:
    """Aggregate ``start, end`` rows into one sorted ``spans`` array per key, merging adjacent or overlapping spans.

    Each key identifies a single text, which bounds the array size. No span may be strictly contained in another
    span with the same key.
    """
    grouped_df = spans.groupBy(key_col).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("parts")
    )
    parts = F.col("parts")
    first_spans = F.filter(
        parts,
        lambda span, i: F.coalesce(
            span["start"] > F.get(parts, i - 1)["end"], F.lit(True)
        ),
    )
    last_spans = F.filter(
        parts,
        lambda span, i: F.coalesce(
            span["end"] < F.get(parts, i + 1)["start"], F.lit(True)
        ),
    )
    merged_spans = F.arrays_zip(
        first_spans["start"].alias("start"), last_spans["end"].alias("end")
    )
    return grouped_df.select(key_col, merged_spans.alias("spans"))


def spans_to_word_ranges(
    words: Words, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-text span arrays, returning each span's text index and its start and end indices in ``words``."""
    text_indices = group_indices(list_lengths(spans))
    starts, ends = (
        words.bounds[text_indices] + positions.to_numpy()
        for positions in spans.flatten().flatten()
    )
    return text_indices, starts, ends
