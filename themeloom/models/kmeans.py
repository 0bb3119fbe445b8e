"""K-means on L2-normalized vectors, with the centroids partitioned by term as in the other models."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from themeloom.models.block import Block, keyed_uniform
from themeloom.models.matrix import DocumentMatrix
from themeloom.operators.vectors import Features, normalize_vectors

_UNASSIGNED = -1


def cluster_documents(
    features: Features,
    n_clusters: int = 10,
    max_iterations: int = 20,
    seed: int = 42,
    tolerance: float = 0.002,
) -> DataFrame:
    """Cluster documents with non-zero vectors using Lloyd's algorithm and return ``doc_id, cluster_id, distance``.

    ``distance`` is the squared distance to the centroid of the document's final cluster. Training stops early
    once the fraction of documents that change cluster is at most ``tolerance``.
    """
    with DocumentMatrix(
        normalize_vectors(features.rows), n_clusters, features.count_entries()
    ) as matrix:
        doc_keys_df = matrix.document_table(
            lambda block, *_: {"lot": _random_doc_keys(block, seed)}, None, "lot double"
        )
        centroid_keys = [
            row.lot
            for row in doc_keys_df.select("lot")
            .distinct()
            .orderBy("lot")
            .take(n_clusters)
        ]
        sums = matrix.iterate(
            [partial(_init_centroids, centroid_keys, seed)], None, _summarize
        )
        squared_lengths, sizes, n_reassigned = _read_summary(sums.summary())
        for _ in range(max_iterations):
            sums = matrix.iterate(
                [partial(_reassign_clusters, squared_lengths, sizes)], sums, _summarize
            )
            squared_lengths, sizes, n_reassigned = _read_summary(sums.summary())
            if n_reassigned <= tolerance * matrix.n_docs:
                break

    def get_assignments(
        block: Block, cluster_sums: np.ndarray, clusters: np.ndarray
    ) -> dict[str, np.ndarray]:
        distances = _squared_distances(block, cluster_sums, squared_lengths, sizes)[
            np.arange(block.n_docs), clusters
        ]
        return {"cluster_id": clusters.astype(np.int32), "distance": distances}

    return matrix.document_table(
        get_assignments, sums, "cluster_id int, distance double"
    )


def _random_doc_keys(block: Block, seed: int) -> np.ndarray:
    """Return a random key per document. Identical vectors share a key, so duplicates cannot seed two clusters."""
    projection = block.project(keyed_uniform(block.keys, 1, seed))[:, 0]
    return keyed_uniform(np.rint(projection * 1e12).astype(np.int64), 1, seed)[:, 0]


def _init_centroids(
    winning_lots: list[float], seed: int, block: Block, *_
) -> tuple[np.ndarray, np.ndarray]:
    key_matches = _random_doc_keys(block, seed)[:, None] == winning_lots
    clusters = np.where(
        key_matches.any(axis=1), key_matches.argmax(axis=1), _UNASSIGNED
    )
    return _cluster_sums(block, clusters, clusters, len(winning_lots)), clusters


def _reassign_clusters(
    squared_lengths: np.ndarray,
    sizes: np.ndarray,
    block: Block,
    sums: np.ndarray,
    before: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    # Round off floating-point noise so that ties go to the lowest cluster ID.
    clusters = (
        _squared_distances(block, sums, squared_lengths, sizes).round(12).argmin(axis=1)
    )
    return _cluster_sums(block, clusters, before, len(sizes)), clusters


def _cluster_sums(
    block: Block, clusters: np.ndarray, before: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return a column per cluster with its vector sum and size, plus a last column whose total counts reassignments."""
    membership = (clusters[:, None] == np.arange(n_clusters + 1)).astype(float)
    sums = block.to_terms(membership, block.weights)
    membership[:, -1] = clusters != before
    return block.add_totals(sums, membership)


def _summarize(keys: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return np.stack([(sums[keys >= 0] ** 2).sum(axis=0), sums[keys < 0].sum(axis=0)])


def _read_summary(summary: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    squared_lengths, totals = np.split(summary, 2)
    return squared_lengths[:-1], totals[:-1], totals[-1:].sum()


def _squared_distances(
    block: Block, sums: np.ndarray, squared_lengths: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    divisors = np.maximum(sizes, 1)
    distances = (
        1 - 2 * block.project(sums)[:, :-1] / divisors + squared_lengths / divisors**2
    )
    return np.where(sizes > 0, np.maximum(distances, 0), np.inf)
