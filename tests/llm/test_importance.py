"""Test that importance weights distinguish target text from other text and that sampling follows the weights."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_docs_df, generate_text
from themeloom.llm.importance import (
    HashedNgrams,
    ImportanceModel,
    rank_by_gumbel_key,
    fit_importance,
    estimate_sample_size,
    with_log_weights,
)

# Synthetic corruptions that simulate low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", "!! "),
    lambda text: text.replace(" ", " grumbleweed ", 6),
    lambda text: " ".join(word for word in text.split()[:12] for _ in range(10)),
]


def test_samples_unseen_clean_texts_before_corrupted_texts(spark):
    clean_rows = [(n, generate_text(150, n)) for n in range(300)]
    raw = create_docs_df(
        spark,
        clean_rows
        + [
            (n, TEXT_CORRUPTIONS[n % 3](generate_text(150, n))) for n in range(300, 420)
        ],
    )
    ranked = rank_by_gumbel_key(raw, fit_importance(raw.filter("doc_id < 150"), raw))
    k = estimate_sample_size(ranked, raw.filter("doc_id BETWEEN 150 AND 199"))
    sampled_ids = {row.doc_id for row in ranked.collect() if row.rank <= k}
    assert len(sampled_ids & set(range(200, 300))) >= 90 and max(sampled_ids) < 300


def test_weight_is_smoothed_frequency_ratio_without_shrinkage(spark):
    target = create_docs_df(spark, enumerate("aaab"))
    raw = create_docs_df(spark, enumerate("aabbbbbb"))
    weighted = with_log_weights(
        create_docs_df(spark, enumerate("Abc")),
        fit_importance(target, raw, doubt=0),
        example_grams=2,
    )
    log_ratio = math.log(3.5 / 1.5)
    assert_same_rows(
        weighted.select("text", "log_weight"),
        [("A", 2 * log_ratio), ("b", -2 * log_ratio), ("c", 0.0)],
    )


def test_sampling_is_proportional_to_weights_and_deterministic(spark):
    ngrams = HashedNgrams()
    log_ratios = np.zeros(len(ngrams))
    log_ratios[ngrams.of(pa.array(["heavy"]))[0]] = math.log(4) / 1024
    model = ImportanceModel(ngrams, log_ratios)
    rows = [(n, ("light", "heavy")[n % 2]) for n in range(20_000)]

    def get_top_ids(docs, **options):
        return [
            row.doc_id
            for row in rank_by_gumbel_key(docs, model, **options)
            .filter("rank <= 500")
            .sort("rank")
            .collect()
        ]

    sampled_ids = get_top_ids(create_docs_df(spark, rows))
    assert np.mean([doc_id % 2 for doc_id in sampled_ids]) == pytest.approx(
        0.8, abs=0.05
    )
    assert (
        sampled_ids
        == get_top_ids(create_docs_df(spark, reversed(rows), partitions=5))
        != get_top_ids(create_docs_df(spark, rows), seed=1)
    )


def test_ranks_all_edge_case_rows_with_blank_texts_last(spark):
    docs = create_docs_df(spark, EDGE_CASE_ROWS)
    rows = (
        rank_by_gumbel_key(docs, fit_importance(docs.filter("doc_id > 10"), docs))
        .sort("rank")
        .collect()
    )
    assert [row.rank for row in rows] == list(range(1, len(EDGE_CASE_ROWS) + 1))
    assert [row.n_grams == 0 for row in rows] == [False] * (len(EDGE_CASE_ROWS) - 4) + [
        True
    ] * 4
    assert all(math.isfinite(row.gumbel_key) for row in rows)


def test_handles_empty_tables(spark):
    docs = create_docs_df(spark, EDGE_CASE_ROWS[:5])
    empty_docs = create_docs_df(spark, [])
    model = fit_importance(empty_docs, docs)
    assert not model.log_ratios.any()
    assert [
        estimate_sample_size(rank_by_gumbel_key(docs, model), target)
        for target in (empty_docs, docs)
    ] == [5, 2]
    assert rank_by_gumbel_key(empty_docs, model).collect() == []
