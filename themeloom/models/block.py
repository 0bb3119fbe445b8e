"""A task-local block of the document-term matrix, with the sparse matrix products used by the models.

Dense matrices here have one column per topic, cluster or component. A *document matrix* has one row per
document in the block, and a *term matrix* has one row per element of the block's ``keys``.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

_MAX_STRIP_LENGTH = 32
_CELLS_PER_RUN = 1_000_000


@dataclass(frozen=True)
class Block:
    """A sparse block of documents, each with at least one entry.

    Each document's entries are split into fixed-length *strips*, the last padded with zero weights, so
    that a product over all documents is a single batched matrix multiplication.

    ``keys`` holds the term indices that occur in the block, plus one negative sentinel key per corpus. A
    sentinel's row holds that corpus's totals, so totals are aggregated across blocks the same way as terms.
    """

    keys: np.ndarray
    # Per strip: each entry's row index in a term matrix, each entry's weight, and the strip's document index.
    term_rows: np.ndarray
    weights: np.ndarray
    owners: np.ndarray
    # Per document.
    first_strips: np.ndarray
    n_entries: np.ndarray
    total_rows: np.ndarray
    vocabulary_sizes: np.ndarray

    @classmethod
    def of(
        cls,
        n_entries: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        corpora: np.ndarray,
        vocabulary_sizes: np.ndarray,
        n_shards: int,
    ) -> "Block":
        """Build a block from the documents' concatenated entries, with keys sorted by shard."""
        keys, rows = np.unique(
            np.concatenate([terms, -1 - corpora]), return_inverse=True
        )
        shard_order = np.argsort(keys % n_shards, kind="stable")
        rows = np.argsort(shard_order)[rows]

        strip_length = int(np.clip(n_entries.mean() / 2, 2, _MAX_STRIP_LENGTH))
        n_strips = -(-n_entries // strip_length)
        doc_indices = np.repeat(np.arange(len(n_entries)), n_strips)
        first_strips = np.cumsum(n_strips) - n_strips
        ends = np.cumsum(n_entries)
        starts = (ends - n_entries)[doc_indices] + (
            np.arange(len(doc_indices)) - first_strips[doc_indices]
        ) * strip_length
        padded_indices = starts[:, None] + np.arange(strip_length)
        entry_indices = np.minimum(padded_indices, ends[doc_indices, None] - 1)
        return cls(
            keys=keys[shard_order],
            term_rows=rows[entry_indices],
            weights=weights[entry_indices] * (padded_indices == entry_indices),
            owners=doc_indices,
            first_strips=first_strips,
            n_entries=n_entries,
            total_rows=rows[len(terms) :],
            vocabulary_sizes=vocabulary_sizes[:, None],
        )

    @property
    def n_docs(self) -> int:
        return len(self.n_entries)

    def only(self, doc_mask: np.ndarray) -> "Block":
        """Return a block filtered to the documents in ``doc_mask``, with ``keys`` unchanged."""
        strip_mask = doc_mask[self.owners]
        doc_indices = (np.cumsum(doc_mask) - 1)[self.owners[strip_mask]]
        return replace(
            self,
            term_rows=self.term_rows[strip_mask],
            weights=self.weights[strip_mask],
            owners=doc_indices,
            first_strips=np.flatnonzero(np.diff(doc_indices, prepend=-1)),
            **{
                name: getattr(self, name)[doc_mask]
                for name in ("n_entries", "total_rows", "vocabulary_sizes")
            },
        )

    def rows_of(self, terms: np.ndarray) -> np.ndarray:
        """Return the term matrix row indices of ``terms``, which must occur in the block."""
        sort_order = np.argsort(self.keys)
        return sort_order[np.searchsorted(self.keys[sort_order], terms)]

    def per_entry(self, term_matrix: np.ndarray) -> np.ndarray:
        """Gather each entry's term matrix row, in the layout expected by `mix` and `to_documents`."""
        return term_matrix.take(self.term_rows, axis=0)

    def mix(self, doc_matrix: np.ndarray, entry_rows: np.ndarray) -> np.ndarray:
        """Compute the dot product of each entry's document row and term row."""
        return (entry_rows @ doc_matrix.take(self.owners, axis=0)[:, :, None])[:, :, 0]

    def to_documents(self, entry_rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted sum of term rows for each document."""
        return np.add.reduceat((weights[:, None] @ entry_rows)[:, 0], self.first_strips)

    def to_terms(self, doc_matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted sum of document rows for each term."""
        rows = self.term_rows.ravel()
        columns = doc_matrix[self.owners].T[:, :, None]
        sums = np.empty((len(columns), len(self.keys)))
        for i, column in enumerate(columns):
            sums[i] = np.bincount(rows, (column * weights).ravel(), len(self.keys))
        return sums.T

    def project(self, term_matrix: np.ndarray) -> np.ndarray:
        """Multiply the document vectors by a term matrix."""
        return self.to_documents(self.per_entry(term_matrix), self.weights)

    def sum_per_document(self, entry_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entry_values.sum(axis=1), self.first_strips)

    def add_totals(self, term_matrix: np.ndarray, doc_matrix: np.ndarray) -> np.ndarray:
        """Add each document's row to the totals row of its corpus, in place."""
        np.add.at(term_matrix, self.total_rows, doc_matrix.astype(term_matrix.dtype))
        return term_matrix

    def totals(self, term_matrix: np.ndarray) -> np.ndarray:
        """Return the corpus totals row for each document."""
        return term_matrix[self.total_rows]


class Allocation:
    """Distributes each entry's weight across topics in proportion to ``doc_topics * topics``.

    This is the E-step shared by LDA and PLSA. It is computed in the dtype of ``topics``.
    """

    def __init__(self, block: Block, topics: np.ndarray):
        self._block, self._topics = block, topics

    def only(self, doc_mask: np.ndarray) -> "Allocation":
        return Allocation(self._block.only(doc_mask), self._topics)

    def runs(self) -> Iterator[tuple[np.ndarray, "Allocation"]]:
        """Iterate over small chunks of whole documents as ``(doc_indices, allocation)`` pairs.

        Per-entry rows are materialized only for the current chunk.
        """
        cells_per_strip = self._block.term_rows.shape[1] * self._topics.shape[1]
        chunk_ids = self._block.first_strips * cells_per_strip // _CELLS_PER_RUN
        doc_masks = (chunk_ids == chunk_id for chunk_id in np.unique(chunk_ids))
        return (
            (np.flatnonzero(doc_mask), self.only(doc_mask)) for doc_mask in doc_masks
        )

    def per_document(self, doc_topics: np.ndarray) -> np.ndarray:
        """Return the expected topic counts for each document."""
        return doc_topics * self._block.to_documents(
            self._entry_topics, self._ratios(doc_topics)
        )

    def per_term(
        self, doc_topics: np.ndarray, doc_topic_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected topic counts for each term, including the corpus totals rows."""
        ratios = np.concatenate(
            [
                chunk._ratios(doc_topics[doc_indices])
                for doc_indices, chunk in self.runs()
            ]
        )
        term_topic_counts = self._block.to_terms(doc_topics, ratios)
        term_topic_counts *= self._topics
        return self._block.add_totals(term_topic_counts, doc_topic_counts)

    @cached_property
    def _entry_topics(self) -> np.ndarray:
        return self._block.per_entry(self._topics)

    @cached_property
    def _weights(self) -> np.ndarray:
        return self._block.weights.astype(self._topics.dtype)

    def _ratios(self, doc_topics: np.ndarray) -> np.ndarray:
        return self._weights / self._block.mix(
            doc_topics.astype(self._weights.dtype), self._entry_topics
        )


def keyed_uniform(keys: np.ndarray, n_columns: int, seed: int) -> np.ndarray:
    """Generate ``n_columns`` uniform values in (0, 1) per key, determined only by the key and the seed.

    Blocks that share a term get the same random initialization without communication, regardless of partitioning.
    """
    salts = np.random.default_rng(seed).integers(
        1 << 63, size=n_columns, dtype=np.uint64
    )
    # The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
    bits = keys.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + salts
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (((bits ^ (bits >> 31)) >> 12) + 0.5) / 2.0**52
