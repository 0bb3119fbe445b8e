"""Vocabularies small enough to broadcast, and frequency-based pruning to fit a size limit."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themeloom.llm.words import hash_strings


class Lexicon:
    """A vectorized string-to-index lookup that avoids creating a Python object per string."""

    def __init__(self, strings: pa.Array):
        self._strings = strings.cast(pa.string())
        hashes, positions = np.unique(hash_strings(self._strings), return_index=True)
        self._hashes = pd.Index(hashes)
        self._positions = np.append(positions, -1).astype(np.int32)

    def find_hashes(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of the string with each hash, or -1 if not found."""
        return self._positions[self._hashes.get_indexer(hashes)]

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the position of each string, or -1 if not found. Matches are verified to rule out hash collisions."""
        positions = self.find_hashes(hash_strings(strings))
        hits = np.flatnonzero(positions >= 0)
        is_collision = pc.not_equal(
            self._strings.take(positions[hits]), strings.take(hits)
        )
        positions[hits[is_collision.to_numpy(zero_copy_only=False)]] = -1
        return positions


def select_most_frequent(
    counts: DataFrame, entry_bytes: Column, budget_bytes: int
) -> DataFrame:
    """Return the rows with the highest ``count`` whose total size fits within ``budget_bytes``.

    Rows are kept or dropped in whole power-of-two buckets of ``count``, so at most 64 sums are collected.
    """
    bucket_col = F.floor(F.log2("count"))
    for bucket, bucket_bytes in sorted(
        counts.groupBy(bucket_col).agg(F.sum(entry_bytes)).collect(), reverse=True
    ):
        budget_bytes -= bucket_bytes
        if budget_bytes < 0:
            return counts.where(bucket_col > bucket)
    return counts
