"""Tests that sketch-based estimates stay within their error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import assert_same_rows, create_documents_df, create_df
from themeloom.operators import sketches
from themeloom.queries import estimates


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_vocabulary_sizes(spark, data_dir):
    exact_counts = defaultdict(Counter)
    for path, counts in brute_force.books(data_dir).counts.items():
        exact_counts["lang", brute_force.language(path)].update(counts)
        exact_counts["all", None].update(counts)
    rows = estimates.approx_vocabulary_size(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, counts.total()) for key, counts in exact_counts.items()],
    )
    for row in rows:
        assert row.n_distinct == pytest.approx(
            len(exact_counts[row.scope, row.lang]), rel=0.03
        )


def test_frequent_terms(spark, data_dir):
    exact_counts = Counter(
        term
        for counts in brute_force.books(data_dir).counts.values()
        for term in counts.elements()
    )
    total = exact_counts.total()
    rows = estimates.approx_frequent_terms(spark, data_dir).collect()
    assert {row.term for row in rows} >= {
        term for term, count in exact_counts.items() if count >= 0.001 * total
    }
    for row in rows:
        assert row.n_terms == total
        assert exact_counts[row.term] >= 0.0005 * total
        assert abs(row.occurrences - exact_counts[row.term]) <= 0.00025 * total


def test_weight_quantiles(spark, data_dir):
    weights_by_lang = defaultdict(list)
    for path, *_, weight in brute_force.books(data_dir).weights():
        weights_by_lang[brute_force.language(path)].append(weight)
    rows = estimates.approx_weight_quantiles(spark, data_dir).collect()
    expected = [
        (lang, pct, len(values))
        for lang, values in weights_by_lang.items()
        for pct in (25, 50, 75, 90, 99)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for row in rows:
        n_below, n_at_or_below = np.searchsorted(
            sorted(weights_by_lang[row.lang]), [row.tfidf - 1e-9, row.tfidf + 1e-9]
        )
        rank_tolerance = 0.001 * row.n_values + 1
        assert n_below < n_at_or_below
        assert (
            n_below + 1 - rank_tolerance
            <= row.n_values * row.pct / 100
            <= n_at_or_below + rank_tolerance
        )


def test_document_frequencies(spark, data_dir):
    reference = brute_force.books(data_dir)
    rows = estimates.approx_document_frequency(spark, data_dir).collect()
    assert sorted(row.term for row in rows) == sorted(
        brute_force.saved_topics(data_dir)[0]
    )
    assert {row.n_pairs for row in rows} == {reference.df.total()}
    overcounts = np.array([row.df - reference.df[row.term] for row in rows])
    assert overcounts.min() >= 0
    assert np.mean(overcounts <= 0.00001 * reference.df.total() + 1) >= 0.99


def test_saturated_sketch_has_bounded_size_and_caps_estimates_at_corpus_size(
    spark, tmp_path
):
    documents = create_documents_df(
        spark,
        {str(doc_id): [f"w{n}" for n in range(doc_id * 100)] for doc_id in range(4)},
    )
    sketches.FrequencySketch(spark, str(tmp_path / "sketch")).build(
        documents, width=8, depth=2
    )
    assert spark.read.parquet(str(tmp_path / "sketch/counters")).count() <= 16
    reopened = sketches.FrequencySketch(spark, str(tmp_path / "sketch"))
    assert_same_rows(
        reopened.estimate(create_df(spark, [("w0",)], "term string")), [("w0", 4, 600)]
    )


@pytest.mark.parametrize("texts", [{}, {"a": []}], ids=["no documents", "no terms"])
def test_sketches_handle_empty_input(spark, texts):
    documents = create_documents_df(spark, texts)
    assert ("all", None, 0, 0) in sketches.estimate_vocabulary_size(documents).collect()
    assert sketches.frequent_terms(documents).collect() == []
