"""Pack and aggregate the rows exchanged between block stacks and vocabulary shards. All of this runs on executors.

Each row holds all the data for one (stack, shard) pair: the ``keys`` and their ``sums`` as packed arrays.
Shards treat a stack as one large block, so the ``block`` column holds the stack ID.
"""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from themeloom.models.block import Block
from themeloom.models.packing import pack_keys, pack_sparse, unpack_sparse
from themeloom.models.stack import (
    Stack,
    merge_partial_sums,
    iter_block_keys,
    union,
    union_with_duplicate_mask,
)

PARTIAL_SUMS_SCHEMA = "block int, shard int, keys binary, sums binary, state binary, summary array<double>"

_CELLS_PER_CHUNK = 1_000_000


def pack_partial_sums(
    stack_id: int,
    keys: np.ndarray,
    partial_sums: np.ndarray,
    state,
    n_shards: int,
    offsets: np.ndarray | None = None,
) -> pa.Table:
    """Pack a stack's partial sums into one row per shard.

    One row also carries the stack's state on the round trip. The row is chosen by stack ID, to avoid the
    skew of sending every document's state to the same shard.
    """
    shards, starts = np.unique(keys % n_shards, return_index=True)
    return pa.table(
        {
            "block": np.full(len(shards), stack_id, np.int32),
            "shard": shards.astype(np.int32),
            "keys": _column(map(pack_keys, np.split(keys, starts[1:]))),
            "sums": _column(
                pack_sparse(shard_sums, offsets)
                for shard_sums in np.split(partial_sums, starts[1:])
            ),
            "state": _null_except_at(
                stack_id % len(shards), len(shards), pickle.dumps(state), pa.binary()
            ),
            "summary": pa.nulls(len(shards), pa.list_(pa.float64())),
        }
    )


def reply(
    rows: pa.Table, summarize: Callable | None, offsets: np.ndarray | None = None
) -> pa.Table:
    """Return a shard's input rows with each partial sum replaced by the total across all stacks."""
    unique_keys, is_duplicate = union_with_duplicate_mask(iter_block_keys(rows))
    key_indices = [np.searchsorted(unique_keys, keys) for keys in iter_block_keys(rows)]
    stack_order = np.argsort(rows["block"].to_numpy())
    partial_sums = (
        (key_indices[row], unpack_sparse(rows["sums"][row].as_buffer()))
        for row in stack_order
    )
    sums = merge_partial_sums(partial_sums, is_duplicate, np.float64)
    rows = _replace_column(
        rows,
        "sums",
        _column(pack_sparse(sums.take(idx, axis=0), offsets) for idx in key_indices),
    )
    return with_summary(rows, summarize, unique_keys, sums) if summarize else rows


def with_summary(
    rows: pa.Table, summarize: Callable, keys: np.ndarray, sums: np.ndarray
) -> pa.Table:
    """Apply ``summarize`` to a term matrix in chunks and accumulate the results into the ``summary`` column."""
    summary = sum(summarize(*chunk).ravel() for chunk in _iter_chunks(keys, sums))
    summary = sum(map(np.array, rows["summary"].drop_null().to_pylist()), summary)
    return _replace_column(
        rows, "summary", _null_except_at(0, len(rows), summary, pa.list_(pa.float64()))
    )


def unpack_replies(stack: Stack | Block, rows: pa.Table | None) -> tuple:
    """Rebuild a stack's term matrix and state from shard replies or from ``term_index, weights`` rows."""
    if rows is None:
        return None, None
    if "term_index" in rows.column_names:
        matrix = np.zeros((len(stack.keys), len(rows["weights"][0])))
        for batch in filter(len, rows.to_batches()):
            values = (
                pc.list_flatten(batch["weights"]).to_numpy().reshape(len(batch), -1)
            )
            matrix[stack.rows_of(batch["term_index"].to_numpy())] = values
        return matrix, None
    return _gather_matrix(rows, len(stack.keys), stack.rows_of), next(iter_states(rows))


def iter_states(rows: pa.Table | pa.RecordBatch) -> Iterator:
    """Deserialize the non-null states in ``rows``, one per stack."""
    return (
        pickle.loads(state.as_buffer()) for state in rows["state"] if state.is_valid
    )


def iter_shard_terms(replies: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct terms in a shard's replies and their sums, in chunks of bounded size."""
    unique_keys = union(iter_block_keys(replies))
    for keys, sums in _iter_chunks(
        unique_keys, _gather_matrix(replies, len(unique_keys), unique_keys.searchsorted)
    ):
        yield keys[keys >= 0], sums[keys >= 0].astype(np.float64)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a vector to a primitive Arrow array, or a matrix to a list array with one list per row."""
    if values.ndim == 1:
        return pa.array(values)
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
    )


def _gather_matrix(
    replies: pa.Table, n_keys: int, get_row_indices: Callable
) -> np.ndarray:
    matrix = None
    for keys, packed_sums in zip(
        iter_block_keys(replies), replies["sums"], strict=True
    ):
        sums = unpack_sparse(packed_sums.as_buffer())
        if matrix is None:
            matrix = np.zeros((n_keys, sums.shape[1]), sums.dtype)
        matrix[get_row_indices(keys)] = sums
    return matrix


def _iter_chunks(
    keys: np.ndarray, sums: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    size = max(1, _CELLS_PER_CHUNK // max(1, sums.shape[1]))
    return (
        (keys[start : start + size], sums[start : start + size])
        for start in range(0, len(keys), size)
    )


def _column(values: Iterator[bytes]) -> pa.ChunkedArray:
    """Build a binary column with one chunk per value.

    The values are few but large, and a single contiguous array would hold a second copy of them all.
    """
    return pa.chunked_array([pa.array([value], pa.binary()) for value in values])


def _replace_column(
    rows: pa.Table, name: str, column: pa.Array | pa.ChunkedArray
) -> pa.Table:
    return rows.set_column(rows.column_names.index(name), name, column)


def _null_except_at(
    row_index: int, n_rows: int, value, data_type: pa.DataType
) -> pa.ChunkedArray:
    return pa.chunked_array(
        [
            pa.array([value if i == row_index else None], data_type)
            for i in range(n_rows)
        ]
    )
