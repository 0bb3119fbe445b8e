"""Tests that topic segmentation finds the globally optimal topic assignment."""

import math
from itertools import groupby, pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, create_documents_df, create_df, plan_of
from themeloom.models.topic_model import TopicModel
from themeloom.operators.segments import find_best_segments, segment_by_topic
from themeloom.sources.tables import SCHEMAS

LIKELY, UNLIKELY, EVEN = (
    round(math.log(probability), 6) for probability in (0.499, 0.001, 0.1)
)
SCORE_ROWS = st.lists(
    st.lists(st.integers(-3, 0), min_size=3, max_size=3), min_size=1, max_size=5
)


def create_topic_model(spark):
    weights = {"sea": [499.0, 1.0], "war": [1.0, 499.0]} | {
        f"even{n}": [100.0, 100.0] for n in range(5)
    }
    rows = [
        (term, index, values) for index, (term, values) in enumerate(weights.items())
    ]
    return TopicModel.of(create_df(spark, rows, SCHEMAS["saved_model"]))


def brute_force_best_path(rows, switch_cost):
    def score_path(path):
        return sum(row[topic] for row, topic in zip(rows, path)) - switch_cost * sum(
            a != b for a, b in pairwise(path)
        )

    return max(product(range(3), repeat=len(rows)), key=score_path)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(SCORE_ROWS, min_size=1, max_size=4), st.integers(0, 3))
def test_best_paths_match_brute_force_including_ties(documents, cost):
    expected_runs = [
        (topic, len(list(run)))
        for rows in documents
        for topic, run in groupby(brute_force_best_path(rows, cost))
    ]
    offsets = np.cumsum([0, *map(len, documents)])
    starts, topics = find_best_segments(np.concatenate(documents), offsets, cost)
    assert list(zip(topics, np.diff(starts, append=offsets[-1]))) == expected_runs


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_topic_switches_only_when_gain_covers_switch_cost(request, session):
    spark = request.getfixturevalue(session)
    terms = {
        "turns": ["?", "war", "war", "even0", "?", "sea", "sea", "?"],
        "aside": ["sea", "sea", "war"],
        "tied": ["even1"],
        "unknown": ["?"],
        "empty": [],
        "null": None,
    }
    expected = [
        ("turns", 0, 1, 1, 2, 2, 2 * LIKELY),
        ("turns", 1, 0, 3, 6, 3, EVEN + 2 * LIKELY),
        ("aside", 0, 0, 0, 2, 3, 2 * LIKELY + UNLIKELY),
        ("tied", 0, 0, 0, 0, 1, EVEN),
    ]
    segments = segment_by_topic(
        create_documents_df(spark, terms), create_topic_model(spark)
    )
    assert ("Exchange" in plan_of(segments)) == (session == "cramped_spark")
    assert_same_rows(segments, expected)
    assert (
        segment_by_topic(
            create_documents_df(spark, {}), create_topic_model(spark)
        ).collect()
        == []
    )


def test_long_documents_are_not_split_across_chunks(spark):
    terms = {doc_id: ["sea"] * 3 + ["?"] * 260_000 + ["war"] * 3 for doc_id in "ab"}
    expected_segments = [
        (0, 0, 0, 2, 3, 3 * LIKELY),
        (1, 1, 260_003, 260_005, 3, 3 * LIKELY),
    ]
    segments = segment_by_topic(
        create_documents_df(spark, terms).coalesce(1), create_topic_model(spark)
    )
    assert_same_rows(
        segments,
        [(doc_id, *segment) for doc_id in terms for segment in expected_segments],
    )
