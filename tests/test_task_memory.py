"""Task memory usage: a task holds one term matrix and processes documents in batches without changing results."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from themeloom.models.block import Block
from themeloom.models.exchange import reply, pack_partial_sums
from themeloom.models.lda import Lda, _train_step
from themeloom.models.matrix import _run_stack_step
from themeloom.models.packing import unpack_sparse
from themeloom.models.stack import Stack, pack_blocks
from themeloom.sources.files import _read_contents

WIDTH = 10


def measure_peak_memory(func, *args):
    """Call ``func`` and return its result and the peak bytes allocated by Python and numpy."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def create_stack(key_lists: list[np.ndarray]) -> Stack:
    """Create a stack with one single-document block per key list."""
    base_row = {"doc_id": 0, "corpus": 0, "vocabulary_size": 1, "kin": 0}
    rows = [
        base_row | {"indices": keys, "weights": np.ones(len(keys))}
        for keys in key_lists
    ]
    blocks = pa.Table.from_batches(pack_blocks(1, [pa.RecordBatch.from_pylist(rows)]))
    return Stack(blocks.append_column("serial", [range(len(rows))]), 3)


@pytest.fixture(scope="module")
def key_lists():
    """Return 40 key lists, each with 100 shared terms and 5,000 unique terms."""
    return [np.r_[:100, start : start + 5000] for start in range(100, 200_100, 5000)]


def test_stack_step_updates_sums_in_place(key_lists):
    stack = create_stack(key_lists)
    sums = (
        np.random.default_rng(0)
        .integers(100, size=(len(stack.keys), WIDTH))
        .astype(np.float32)
    )
    expected = (sums + 1) * np.where(stack.keys < 100, 40, 1)[:, None]
    (total, _), peak = measure_peak_memory(
        _run_stack_step, stack, lambda _, rows, state: (rows + 1, state), sums, None
    )
    np.testing.assert_array_equal(total, expected)
    assert peak < sums.nbytes / 2


@pytest.mark.parametrize(
    ("width", "kind"), [(2, np.float32), (2, np.float64), (3, np.float32)]
)
def test_stack_step_sums_all_blocks_and_preserves_output_shape_and_dtype(width, kind):
    with patch("themeloom.models.stack._KEYS_AT_A_TIME", 2):
        stack = create_stack(
            [np.array(keys) for keys in ([0, 1], [2, 3], [3], [3, 4], [0, 5])]
        )
    old_sums = np.full((7, 2), 9, np.float32)
    total, _ = _run_stack_step(
        stack,
        lambda block, *_: (np.ones((len(block.keys), width), kind), None),
        old_sums,
        None,
    )
    expected = np.tile(kind([5, 2, 1, 1, 3, 1, 1]), (width, 1)).T
    np.testing.assert_array_equal(total[np.argsort(stack.keys)], expected, strict=True)


def test_shard_uses_float64_only_for_terms_shared_across_stacks(key_lists):
    rng = np.random.default_rng(0)
    partial_sums = rng.random((40, 5100, WIDTH), np.float32) * (
        rng.random((40, 5100, WIDTH)) < 0.2
    )
    messages = pa.concat_tables(
        pack_partial_sums(i, keys, partial_sums[i], None, 1)
        for i, keys in enumerate(key_lists)
    )
    replies, peak = measure_peak_memory(reply, messages, None)
    partial_sums[:, :100] = partial_sums[:, :100].sum(axis=0, dtype=np.float64)
    np.testing.assert_array_equal(
        [unpack_sparse(sums) for sums in replies["sums"].to_pylist()],
        partial_sums,
        strict=True,
    )
    assert peak < 2 * partial_sums.nbytes


def test_train_step_does_not_allocate_a_row_per_block_entry():
    n_docs = 4000
    doc_length = 128
    lda = Lda(WIDTH, 10)
    terms = np.random.default_rng(0).integers(15_000, size=n_docs * doc_length)
    zeros = np.zeros(n_docs, int)
    block = Block.of(
        zeros + doc_length, terms, np.ones(len(terms)), zeros, zeros + 15_000, 1
    )
    args = ([lda], lda.first_doc_priors, 0, 1.0, block, None, None)
    (sums, _), peak = measure_peak_memory(_train_step, *args)
    assert peak < len(terms) * WIDTH * sums.itemsize
    with patch("themeloom.models.block._CELLS_PER_RUN", 10**9), patch(
        "themeloom.models.lda._TERMS_AT_A_TIME", 10**9
    ):
        np.testing.assert_array_equal(_train_step(*args)[0], sums)


def test_files_are_read_in_bounded_batches(tmp_path):
    contents = {f"{i}.txt": bytes([i]) * 100_000 for i in range(50)}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    batches = list(
        _read_contents(
            f"file:{tmp_path}", [pa.record_batch({"file_path": list(contents)})]
        )
    )
    assert {
        row["file_path"]: row["file_bytes"]
        for batch in batches
        for row in batch.to_pylist()
    } == contents
    assert max(batch.nbytes for batch in batches) < 2 << 20
