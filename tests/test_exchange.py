"""Tests that aggregating partial sums across blocks and shards matches the dense matrix computation."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from themeloom.models.block import Block
from themeloom.models.exchange import unpack_replies, reply, pack_partial_sums

N_BLOCKS = 5


def create_block(dense: np.ndarray) -> Block:
    doc_indices, term_indices = np.nonzero(dense)
    zeros = np.zeros(len(dense), int)
    return Block.of(
        np.bincount(doc_indices),
        term_indices,
        dense[doc_indices, term_indices],
        zeros,
        zeros + dense.shape[1],
        N_BLOCKS,
    )


@pytest.fixture(
    params=[0.002, 0.05, 0.9], ids=["short documents", "mixed", "long documents"]
)
def dense(request):
    rng = np.random.default_rng(0)
    matrix = rng.random((40, 200)) * (
        rng.random((40, 200)) < request.param * rng.random((40, 1))
    )
    matrix[np.arange(40), rng.integers(200, size=40)] = 1
    return matrix


def test_block_sums_match_dense_product(dense):
    basis = np.random.default_rng(1).random((200, 3))
    blocks, messages = [
        create_block(submatrix) for submatrix in np.split(dense, N_BLOCKS)
    ], []
    for block_id, block in enumerate(blocks):
        projected = block.project(basis[block.keys])
        partial_sums = block.add_totals(
            block.to_terms(projected, block.weights), projected
        )
        messages.append(
            pack_partial_sums(block_id, block.keys, partial_sums, projected, N_BLOCKS)
        )
    messages = pa.concat_tables(reversed(messages))
    shards = reversed(pc.unique(messages["shard"]).to_pylist())
    replies = pa.concat_tables(
        reply(messages.filter(pc.field("shard") == shard), None) for shard in shards
    )

    expected = np.vstack([dense.T @ dense @ basis, (dense @ basis).sum(axis=0)])
    for block_id, (block, submatrix) in enumerate(
        zip(blocks, np.split(dense, N_BLOCKS), strict=True)
    ):
        sums, state = unpack_replies(
            block, replies.filter(pc.field("block") == block_id)
        )
        np.testing.assert_allclose(sums, expected[block.keys])
        np.testing.assert_allclose(state, submatrix @ basis)


def test_block_states_are_routed_to_distinct_shards():
    block = create_block(np.ones((2, 20)))
    partial_sums = np.ones((len(block.keys), 2))
    messages = pa.concat_tables(
        pack_partial_sums(block_id, block.keys, partial_sums, np.ones(2), N_BLOCKS)
        for block_id in range(N_BLOCKS)
    )
    assert sorted(
        messages.filter(pc.field("state").is_valid())["shard"].to_pylist()
    ) == list(range(N_BLOCKS))
