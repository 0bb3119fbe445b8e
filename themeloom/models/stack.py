"""Block serialization, and the *stack* of blocks that one task processes. This module runs on executors."""

import pickle
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from themeloom.models.block import Block
from themeloom.models.packing import pack, pack_keys, unpack, unpack_keys

# A language that fills less than this fraction of a block shares the block with the next language.
_MIN_DENSITY = 0.05
_KEYS_AT_A_TIME = 1_000_000


def block_schema(id_type: str) -> str:
    return f"kin int, keys binary, packed binary, doc_ids array<{id_type}>, n_entries long, weight double"


def pack_block(vectors: pa.Table) -> pa.Table:
    """Serialize a block's vectors into a single row. The result is independent of the input order."""
    vectors = vectors.sort_by("doc_id")
    block = Block.of(
        n_entries=pc.list_value_length(vectors["indices"]).to_numpy().astype(np.int64),
        terms=pc.list_flatten(vectors["indices"]).to_numpy(),
        weights=pc.list_flatten(vectors["weights"]).to_numpy(),
        corpora=vectors["corpus"].to_numpy(),
        vocabulary_sizes=vectors["vocabulary_size"].to_numpy(),
        n_shards=1,
    )
    fields = vars(block) | {
        "term_rows": block.term_rows.astype(np.min_scalar_type(len(block.keys)))
    }
    packed = {
        name: pack(values, by_byte=name != "weights")
        for name, values in fields.items()
        if name != "keys"
    }
    return pa.table(
        {
            "kin": np.sort(vectors["kin"].to_numpy())[[len(vectors) // 2]],
            "keys": [pack_keys(block.keys)],
            "packed": [pickle.dumps(packed)],
            "doc_ids": pa.ListArray.from_arrays(
                [0, len(vectors)], vectors["doc_id"].combine_chunks()
            ),
            "n_entries": [block.n_entries.sum()],
            "weight": [block.weights.sum()],
        }
    )


def pack_blocks(
    max_entries: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split vectors sorted by ``kin`` into packed blocks. Only a single-document block may exceed ``max_entries``."""
    buffered, n_buffered, last_kin = [], 0, None
    for batch in batches:
        start = 0
        sizes = pc.list_value_length(batch["indices"]).to_pylist()
        for row, (kin, size) in enumerate(
            zip(batch["kin"].to_pylist(), sizes, strict=True)
        ):
            if n_buffered and (
                n_buffered + size > max_entries
                or (kin != last_kin and n_buffered >= _MIN_DENSITY * max_entries)
            ):
                yield from pack_block(
                    pa.Table.from_batches([*buffered, batch[start:row]])
                ).to_batches()
                buffered, n_buffered, start = [], 0, row
            n_buffered, last_kin = n_buffered + size, kin
        buffered.append(batch[start:])
    if n_buffered:
        yield from pack_block(pa.Table.from_batches(buffered)).to_batches()


def iter_block_keys(rows: pa.Table) -> Iterator[np.ndarray]:
    return (unpack_keys(keys.as_buffer()) for keys in rows["keys"])


def union(key_lists: Iterable[np.ndarray]) -> np.ndarray:
    """Return the sorted distinct keys. Deduplicates incrementally, so memory scales with the output, not the input."""
    return _merge_keys(key_lists, 1)


def union_with_duplicate_mask(
    key_lists: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `union` and a boolean mask of the keys that appear in more than one list."""
    keys = _merge_keys(key_lists, 2)
    is_duplicate = keys[1:] == keys[:-1]
    is_first = np.concatenate([[True], ~is_duplicate])
    return keys[is_first], np.append(is_duplicate, False)[is_first]


def _merge_keys(key_lists: Iterable[np.ndarray], max_copies: int) -> np.ndarray:
    buffered, n_unmerged = [], 0
    for keys in key_lists:
        if n_unmerged > _KEYS_AT_A_TIME:
            buffered = [_limit_duplicates(buffered, max_copies)]
            n_unmerged = 0
        buffered.append(keys)
        n_unmerged += len(keys)
    return _limit_duplicates(buffered, max_copies)


def _limit_duplicates(key_lists: list[np.ndarray], max_copies: int) -> np.ndarray:
    keys = np.concatenate(key_lists)
    keys.sort()
    keep_mask = np.ones(len(keys), bool)
    keep_mask[max_copies:] = keys[max_copies:] != keys[:-max_copies]
    return keys[keep_mask]


def merge_partial_sums(
    partial_sums: Iterable[tuple[np.ndarray, np.ndarray]],
    is_repeated: np.ndarray,
    accumulator_dtype: type | None = None,
    spare: np.ndarray | None = None,
) -> np.ndarray:
    """Merge ``(row_indices, rows)`` partial sums into one term matrix with the same dtype as the rows.

    Most terms are rare and appear in a single partial sum. Only those marked by ``is_repeated`` need an accumulator.

    :param accumulator_dtype: the dtype of the accumulator. Defaults to the dtype of the rows.
    :param spare: an output buffer to reuse if its shape and dtype match. A row is not overwritten until its last
        partial sum has been produced.
    """
    accumulator_indices = np.cumsum(is_repeated, dtype=np.int32) - 1
    total = None
    for row_indices, rows in partial_sums:
        if total is None:
            array_spec = (len(accumulator_indices), rows.shape[1]), rows.dtype
            total = (
                spare
                if spare is not None and (spare.shape, spare.dtype) == array_spec
                else np.empty(*array_spec)
            )
            accumulator = np.zeros(
                (accumulator_indices[-1] + 1, rows.shape[1]),
                accumulator_dtype or rows.dtype,
            )
        repeated_mask = is_repeated[row_indices]
        total[row_indices[~repeated_mask]] = rows.compress(~repeated_mask, axis=0)
        accumulator[accumulator_indices[row_indices[repeated_mask]]] += rows.compress(
            repeated_mask, axis=0
        )
    total[is_repeated] = accumulator
    return total


class Stack:
    """Blocks that share one term matrix, whose ``keys`` are ordered by shard. One block is unpacked at a time."""

    def __init__(self, rows: pa.Table, n_shards: int):
        self._rows = rows
        self._order = np.argsort(rows["serial"].to_numpy())
        self._ascending, is_repeated = union_with_duplicate_mask(iter_block_keys(rows))
        shard_order = np.argsort(self._ascending % n_shards, kind="stable")
        self.keys = self._ascending[shard_order]
        self.is_repeated = is_repeated[shard_order]
        self._places = np.empty(len(shard_order), np.int32)
        self._places[shard_order] = np.arange(len(shard_order), dtype=np.int32)

    @property
    def number(self) -> int:
        return self._rows["block"][0].as_py()

    def rows_of(self, terms: np.ndarray) -> np.ndarray:
        """Return the term matrix row indices of ``terms``, which must belong to this stack."""
        return self._places[np.searchsorted(self._ascending, terms)]

    def doc_ids(self) -> list[pa.Array]:
        return [self._rows["doc_ids"][row].values for row in self._order]

    def blocks(
        self, term_matrix: np.ndarray | None = None, states: Sequence | None = None
    ) -> Iterator[tuple]:
        """Yield each block with its rows of the stack's term matrix and its state."""
        return (inputs for _, inputs in self.placed_blocks(term_matrix, states))

    def placed_blocks(
        self, term_matrix: np.ndarray | None, states: Sequence | None
    ) -> Iterator[tuple]:
        """Yield the term matrix row indices of each block's keys, paired with the tuple that `blocks` yields."""
        for block_index, row in enumerate(self._order):
            packed = pickle.loads(self._rows["packed"][row].as_buffer())
            fields = {name: unpack(values) for name, values in packed.items()}
            fields["term_rows"] = fields["term_rows"].astype(np.intp)
            block = Block(
                keys=unpack_keys(self._rows["keys"][row].as_buffer()), **fields
            )
            row_indices = self.rows_of(block.keys)
            block_rows = (
                None if term_matrix is None else term_matrix.take(row_indices, axis=0)
            )
            yield row_indices, (
                block,
                block_rows,
                states[block_index] if states else None,
            )
