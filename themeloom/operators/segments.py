"""Topic segmentation of documents using the Viterbi algorithm (Viterbi, 1967).

Scores are fixed-point log-probabilities in units of 1e-6, so sums are exact and rounding errors cannot break ties.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from themeloom.functions.numbers import LOG_DECIMALS, rounded_sort_key
from themeloom.models.topic_model import TopicModel
from themeloom.operators.lookup import fits_broadcast, lookup_join

_SEGMENT_SCHEMA = "segment int, topic int, first_position bigint, last_position bigint, n_known bigint, score double"
_FIXED_POINT_SCALE = 10**LOG_DECIMALS
_CHUNK_TERMS = 250_000


def segment_by_topic(
    documents: DataFrame, model: TopicModel, change_cost: float = 10.0
) -> DataFrame:
    """Return ``doc_id, segment, topic, first_position, last_position, n_known, score`` for each topic segment.

    Each in-vocabulary term occurrence is assigned a topic so as to maximize the document's total log-probability
    minus ``change_cost`` per topic transition. Ties go to the path with the lower topic index at the first position
    where they differ. Positions are 0-based indices into ``terms``, including out-of-vocabulary terms. Documents
    with no in-vocabulary terms produce no rows. ``doc_id`` must be unique.

    A model within the broadcast budget is broadcast to avoid a shuffle. A larger model is joined to the
    exploded terms, with the same result.
    """
    if change_cost < 0:
        raise ValueError(
            f"a change of topic cannot have a negative cost, got {change_cost}"
        )
    cost = round(change_cost * _FIXED_POINT_SCALE)
    scores = F.transform(
        model.probabilities(),
        lambda p: rounded_sort_key(F.log(p), LOG_DECIMALS).cast("bigint"),
    )
    term_scores = model.terms.select("term", scores.alias("scores"))
    schema = StructType(
        [documents.schema["doc_id"], *StructType.fromDDL(_SEGMENT_SCHEMA)]
    )
    if fits_broadcast(term_scores):
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            term_scores.toArrow()
        )
        return documents.select("doc_id", "terms").mapInArrow(
            partial(_segment_terms, broadcast_model, cost), schema
        )

    occurrences = documents.select(
        "doc_id", F.posexplode_outer("terms").alias("position", "term")
    )
    steps = F.sort_array(F.collect_list(F.struct("position", "scores"))).alias("steps")
    scored_docs = (
        lookup_join(occurrences, term_scores, ["term"]).groupBy("doc_id").agg(steps)
    )
    return scored_docs.mapInArrow(partial(_segment_scored_terms, cost), schema)


def find_best_segments(
    scores: np.ndarray, doc_offsets: np.ndarray, cost: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start row and topic of each segment on the documents' Viterbi paths.

    ``scores`` has one row per occurrence and one column per topic. Consecutive ``doc_offsets`` delimit each
    document's rows.
    """
    # Backward pass, vectorized across documents: compute the best suffix score for each row and topic.
    suffix_scores = scores.copy()
    doc_lengths = np.diff(doc_offsets)
    doc_ends = doc_offsets[1:]
    for prev_length, length in pairwise(np.unique([1, *doc_lengths])):
        rows = doc_ends[doc_lengths >= length] - prev_length
        next_scores = suffix_scores[rows]
        for _ in range(prev_length, length):
            rows -= 1
            next_scores = scores[rows] + np.maximum(
                next_scores, next_scores.max(axis=1, keepdims=True) - cost
            )
            suffix_scores[rows] = next_scores

    # Forward pass: switch topics only if that improves the score, or ties it with a lower topic index.
    best_topics = suffix_scores.argmax(axis=1)
    switch_gain = suffix_scores.max(axis=1, keepdims=True) - cost - suffix_scores
    is_boundary = (switch_gain > 0) | (
        (switch_gain == 0) & (best_topics[:, None] < np.arange(scores.shape[1]))
    )
    is_boundary[doc_offsets[:-1]] = True
    boundary_rows = np.full((len(scores) + 1, scores.shape[1]), len(scores))
    np.copyto(boundary_rows[:-1], np.arange(len(scores))[:, None], where=is_boundary)
    next_boundary = np.minimum.accumulate(boundary_rows[::-1])[::-1]
    starts = [0]
    while (row := next_boundary[starts[-1] + 1, best_topics[starts[-1]]]) < len(scores):
        starts.append(row)
    return np.array(starts), best_topics[starts]


def _segment_terms(
    model: Broadcast, cost: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary, scores = (column.combine_chunks() for column in model.value.columns)
    for doc_ids, terms in _iter_chunks(batches):
        term_ids = pc.index_in(terms.flatten(), vocabulary)
        in_vocab = np.flatnonzero(term_ids.is_valid().to_numpy(zero_copy_only=False))
        if len(in_vocab):
            doc_indices = pc.list_parent_indices(terms).to_numpy()
            positions = in_vocab - np.searchsorted(doc_indices, doc_indices[in_vocab])
            yield _build_segment_batch(
                doc_ids,
                doc_indices[in_vocab],
                positions,
                scores.take(term_ids.drop_null()),
                cost,
            )


def _segment_scored_terms(
    cost: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, steps in _iter_chunks(batches):
        positions, scores = steps.flatten().flatten()
        yield _build_segment_batch(
            doc_ids,
            pc.list_parent_indices(steps).to_numpy(),
            positions.to_numpy(),
            scores,
            cost,
        )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Split (id, list) batches on row boundaries into chunks of at most `_CHUNK_TERMS` entries plus one document."""
    for batch in batches:
        lengths = pc.list_value_length(batch[1]).fill_null(0).to_numpy()
        chunk_ids = (lengths.cumsum(dtype=np.int64) - lengths) // _CHUNK_TERMS
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            yield batch.take(np.arange(start, end)).columns


def _build_segment_batch(
    doc_ids: pa.Array,
    doc_indices: np.ndarray,
    positions: np.ndarray,
    scores: pa.Array,
    cost: int,
) -> pa.RecordBatch:
    """Build a batch of segment rows from occurrences sorted by their index into ``doc_ids``, then by position."""
    matrix = scores.flatten().to_numpy().reshape(len(doc_indices), -1)
    starts, topics = find_best_segments(
        matrix, np.flatnonzero(np.diff(doc_indices, prepend=-1, append=-1)), cost
    )
    segment_lengths = np.diff(starts, append=len(doc_indices))
    segment_docs = doc_indices[starts]
    path_scores = matrix[
        np.arange(len(doc_indices)), np.repeat(topics, segment_lengths)
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(segment_docs),
            "segment": (
                np.arange(len(segment_docs))
                - np.searchsorted(segment_docs, segment_docs)
            ).astype(np.int32),
            "topic": topics.astype(np.int32),
            "first_position": positions[starts].astype(np.int64),
            "last_position": positions[starts + segment_lengths - 1].astype(np.int64),
            "n_known": segment_lengths,
            "score": np.add.reduceat(path_scores, starts) / _FIXED_POINT_SCALE,
        }
    )
