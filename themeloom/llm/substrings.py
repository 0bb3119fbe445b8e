"""Exact substring deduplication: remove every word window that occurs more than once in a corpus.

Most windows are unique and can be left out of the de Bruijn graph used to find duplicates. Each window has an
anchor: its shorter n-gram with the minimum hash (Roberts et al., "minimizers", 2004). Identical windows have the
same anchor, and adjacent windows usually share one. Counting about one anchor per ten words therefore prefilters
unique windows with no false negatives. The remaining passages are deduplicated before the graph is built.

All counts are pre-aggregated and every join reads materialized tables, so adaptive execution can split skewed keys.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeloom.llm.batches import (
    content_hash,
    map_texts,
    temp_column_name,
    with_text_columns,
)
from themeloom.llm.de_bruijn import repeated_paths
from themeloom.llm.spans import merge_spans, spans_to_word_ranges
from themeloom.llm.words import (
    Words,
    group_offsets,
    list_lengths,
    to_list_array,
    bytes_to_strings,
    sum_by_group,
)
from themeloom.operators.lookup import lookup_join
from themeloom.sources.scratch import materialize, materialize_steps


def remove_repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` consecutive words that also occurs elsewhere.

    Words are split on ASCII whitespace and compared without normalization. Duplicates within one text count too,
    and all occurrences are removed. Adds ``n_words``, ``n_removed``, ``removed_spans`` (half-open word ranges) and
    ``kept_text``, the text without the removed words and their trailing whitespace.

    A null text has no words and stays null. IDs are not used, so they may be null or non-unique, and duplicate rows
    count as duplicate text. Every row is returned, and the new columns overwrite any with the same name.
    """
    key_col = temp_column_name()
    spans_col = temp_column_name()
    spans_df = repeated_spans(docs, window).toDF(key_col, spans_col)
    joined_df = lookup_join(
        docs.withColumn(key_col, content_hash("text")), spans_df, [key_col], "left"
    )
    schema = "n_words bigint, n_removed bigint, kept_text string"
    deduped_df = with_text_columns(
        joined_df, _remove_spans, schema, "text", F.col(spans_col)
    )
    return deduped_df.withColumn(
        "removed_spans", F.coalesce(spans_col, F.array())
    ).drop(key_col, spans_col)


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return a materialized ``text_key, spans`` table with one row per distinct ``text`` that has a repeated window."""
    if window < 2:
        raise ValueError(f"a window has at least 2 words, not {window}")
    spark = docs.sparkSession
    texts = docs.select("text", content_hash("text").alias("text_key"))

    def find_spans() -> DataFrame:
        candidates = materialize_steps(
            spark, partial(_find_candidate_passages, texts, window), "passage-sources"
        )
        passage_counts = candidates.groupBy("passage_key", "text").agg(
            F.count("*").alias("copies")
        )
        passages = materialize(
            passage_counts.withColumn("passage_id", F.monotonically_increasing_id()),
            "passages",
        )

        passage_spans = merge_spans(repeated_paths(passages, window), "passage_id")
        keyed_spans = passage_spans.join(
            passages.select("passage_id", "passage_key"), "passage_id"
        )
        joined = (
            candidates.drop("text")
            .join(keyed_spans, "passage_key")
            .select("text_key", "offset", F.inline("spans"))
        )
        text_spans = joined.withColumns(
            {bound: F.col(bound) + F.col("offset") for bound in ("start", "end")}
        )
        return merge_spans(text_spans, "text_key")

    return materialize_steps(spark, find_spans, "repeated-spans")


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return the text and source location of each run of windows whose anchors occur more than once."""
    schema = "text_key binary, anchor array<bigint>, start array<int>, end array<int>"
    anchors = materialize(
        map_texts(
            texts, partial(_find_anchor_runs, window), schema, "text", F.col("text_key")
        ),
        "anchors",
    )
    anchor_counts = (
        anchors.select(F.explode("anchor").alias("anchor")).groupBy("anchor").count()
    )
    repeated = materialize(
        anchor_counts.filter(F.col("count") > 1).select("anchor"), "repeated-anchors"
    )

    runs = anchors.select("text_key", F.inline(F.arrays_zip("anchor", "start", "end")))
    candidates = materialize(
        merge_spans(runs.join(repeated, "anchor", "left_semi"), "text_key"),
        "suspect-windows",
    )
    joined = lookup_join(texts, candidates, ["text_key"])
    schema = "text_key binary, offset int, text string"
    passages = map_texts(
        joined,
        partial(_extract_passages, window),
        schema,
        "text",
        F.col("text_key"),
        F.col("spans"),
    )
    return passages.withColumn("passage_key", content_hash("text"))


def _find_anchor_runs(window: int, texts: pa.Array, keys: pa.Array) -> tuple:
    """Return each text's anchors, along with the range of windows that share each anchor."""
    words = Words(texts)
    anchor_length = (window + 1) // 2
    positions = np.arange(max(len(words) - anchor_length + 1, 0))
    hashes = words.window_hashes(positions, anchor_length)
    # Pack the position into the low 32 bits so the minimum also gives the argmin, with ties going to the leftmost.
    minima = _sliding_minimum(
        hashes >> 32 << 32 | positions.view(np.uint64), window - anchor_length + 1
    )
    windows = words.windows(window)
    argmins = (minima[windows] & 0xFFFFFFFF).view(np.int64)

    run_starts = np.flatnonzero(np.diff(argmins, prepend=-1))
    word_starts = windows[run_starts]
    starts = words.positions[word_starts]
    ends = starts + np.diff(run_starts, append=len(windows))
    offsets = np.searchsorted(word_starts, words.bounds)
    return keys, *(
        to_list_array(values, offsets)
        for values in (hashes[argmins[run_starts]].view(np.int64), starts, ends)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_passages(
    window: int, texts: pa.Array, keys: pa.Array, window_spans: pa.Array
) -> tuple:
    words = Words(texts)
    text_indices, starts, ends = spans_to_word_ranges(words, window_spans)
    return (
        keys.take(text_indices),
        starts - words.bounds[text_indices],
        list(words.joined(starts, ends + window - 1)),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    words = Words(texts)
    text_indices, starts, ends = spans_to_word_ranges(words, spans)
    text_ends = words.text_bounds[1:] - 1
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[text_indices]
    )

    segment_sizes = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    keep_mask[text_ends] = False
    span_offsets = group_offsets(list_lengths(spans))
    kept_sizes = (
        text_ends
        - words.text_bounds[:-1]
        - sum_by_group(byte_ends - byte_starts, span_offsets)
    )
    kept_texts = bytes_to_strings(words.data[keep_mask], group_offsets(kept_sizes))
    return (
        words.counts,
        sum_by_group(ends - starts, span_offsets),
        pc.if_else(texts.is_valid(), kept_texts, None),
    )
