"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force all-pairs comparison."""

import random
from itertools import combinations, pairwise

import pytest

from tests.helpers import assert_same_rows, create_df
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, create_docs_df, generate_text
from themeloom.llm.components import connected_components
from themeloom.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    index_masks,
    near_duplicate_groups,
)

NEAR_DUPLICATES = [(n, f"{generate_text(3000, 7)} edit{n}") for n in (32, 30, 31)] + [
    (33, generate_text(3000, 7).upper())
]


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_computes_fingerprints_and_groups_for_edge_case_rows(spark):
    rows = EDGE_CASE_ROWS + NEAR_DUPLICATES
    group_ids = dict.fromkeys([30, 31, 32, 33], 30)
    expected = [
        (
            doc_id,
            to_signed_int64(brute_force.simhash(text)),
            group_ids.get(doc_id, doc_id) if brute_force.words_of(text) else 1,
        )
        for doc_id, text in rows
    ]
    assert_same_rows(near_duplicate_groups(create_docs_df(spark, rows)), expected)


def test_dedup_keeps_one_complete_row_per_group(spark):
    docs_df = create_docs_df(spark, EDGE_CASE_ROWS + NEAR_DUPLICATES)
    deduped_df = drop_near_duplicates(docs_df)
    expected = {row for row in EDGE_CASE_ROWS if brute_force.words_of(row[1])} | {
        (1, None),
        NEAR_DUPLICATES[1],
    }
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("max_distance", range(8))
def test_fingerprints_within_max_distance_share_an_index_key(max_distance):
    masks = index_masks(8 - max_distance)
    for byte_positions in combinations(range(8), max_distance):
        assert any(
            not mask & sum(0xFF << 8 * i for i in byte_positions) for mask in masks
        )


@pytest.mark.parametrize(
    ("max_distance", "max_list"), [(3, 1024), (3, 8), (1, 2), (5, 64)]
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, max_distance, max_list
):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(900)
    )
    fingerprints = {
        to_signed_int64(rng.choice(centres + centres[:1] * 10) ^ mask)
        for mask in flip_masks
    }
    edges = build_fingerprint_edges(
        create_df(spark, zip(fingerprints), "fingerprint bigint"),
        max_distance,
        max_list,
    ).collect()
    expected = brute_force.simhash_components(
        {value: value for value in fingerprints}, max_distance
    )
    assert brute_force.components(fingerprints, edges) == expected


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(0).sample(range(-50, 50), 100)
    edges = [
        *pairwise(chain),
        *((700, n) for n in range(500, 900)),
        (1000, 1001),
        (1001, 1000),
        (2000, 2000),
    ]
    expected_roots = brute_force.components(
        [node for edge in edges for node in edge], edges
    )
    roots_df = connected_components(
        create_df(spark, edges, "node bigint, neighbour bigint")
    )
    assert_same_rows(
        roots_df,
        [(node, root) for node, root in expected_roots.items() if node != root],
    )


def test_handles_empty_input_and_rejects_invalid_max_distance(spark):
    assert near_duplicate_groups(create_docs_df(spark, [])).collect() == []
    assert drop_near_duplicates(create_docs_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_distance"):
        build_fingerprint_edges(
            create_df(spark, [], "fingerprint bigint"), max_distance=8
        )
