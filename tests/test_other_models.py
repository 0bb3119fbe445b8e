"""Tests for PLSA inference and topic refinement against dense NumPy reference implementations."""

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import assert_same_rows, build_topic_matrix
from themeloom.operators.vectors import tf_idf_features
from themeloom.queries import saved_topics


@pytest.fixture(
    params=[("spark", "small_dir"), ("cramped_spark", "awkward_dir")], ids="-".join
)
def library(request):
    """Return (spark, data_dir) for the small dataset with default settings, or the edge-case dataset split into many blocks."""
    return tuple(map(request.getfixturevalue, request.param))


def test_inferred_topic_mixtures_match_brute_force(library):
    spark, data_dir = library
    new_books, (terms, topics) = brute_force.books(
        data_dir, "new_books"
    ), brute_force.saved_topics(data_dir)
    counts = new_books.count_matrix(terms)
    nonempty_indices = np.flatnonzero(counts.sum(axis=1))
    mixtures = brute_force.infer_topic_distributions(
        counts[nonempty_indices], topics, 20
    )
    expected = [
        (new_books.ids[nonempty_indices[row]], topic, share)
        for (row, topic), share in np.ndenumerate(mixtures)
    ]
    assert_same_rows(saved_topics.infer_topic_mixtures(spark, data_dir), expected)


def test_refined_topics_match_brute_force(library):
    spark, data_dir = library
    terms, topics = brute_force.saved_topics(data_dir)
    counts = brute_force.books(data_dir).count_matrix(terms)
    expected = brute_force.refine_topics(counts[counts.sum(axis=1) > 0], topics, 10)
    refined_topics = build_topic_matrix(
        saved_topics.refine_saved_topics(spark, data_dir), terms
    )
    np.testing.assert_allclose(refined_topics, expected, rtol=1e-9)
