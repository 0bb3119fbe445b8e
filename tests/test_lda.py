"""Tests for LDA topic recovery on synthetic data, held-out perplexity and invariance to partitioning."""

import math
import random

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import (
    assert_ranked_topics,
    create_corpus_df,
    create_documents_df,
    build_topic_matrix,
)
from themeloom.models.lda import Lda, LdaRun, exp_digamma, get_topic_mixtures, train_lda
from themeloom.models.matrix import BLOCK_CELLS_SETTING
from themeloom.operators.vectors import count_features, tf_idf_features
from themeloom.operators.vocabulary import EmptyVocabularyError
from themeloom.plans import modelling


def generate_topic_documents(
    topics: str = "ab", n_docs: int = 60, seed: int = 0
) -> dict[str, list[str]]:
    """Generate single-topic documents whose IDs and words are prefixed with the topic's letter."""
    rng = random.Random(seed)
    doc_topics = [topics[n % len(topics)] for n in range(n_docs)]
    return {
        f"{topic}{n}": [f"{topic}{rng.randrange(20)}" for _ in range(50)]
        for n, topic in enumerate(doc_topics)
    }


def assert_languages_cluster(rows: list) -> None:
    paths = sorted({row.file_path for row in rows})
    mixtures = np.reshape([row.share for row in sorted(rows)], (len(paths), 10))
    assert (mixtures >= 0).all()
    np.testing.assert_allclose(mixtures.sum(axis=1), 1, atol=1e-9)
    languages = np.array([str(brute_force.language(path)) for path in paths])
    distances = np.abs(mixtures[:, None] - mixtures).sum(axis=2)
    same_language = languages[:, None] == languages
    assert (
        distances[same_language & ~np.eye(len(paths), dtype=bool)].mean()
        < 0.8 * distances[~same_language].mean()
    )


def test_exp_digamma_matches_numerical_derivative_of_log_gamma():
    values = np.array([0.02, 0.1, 0.5, 1.0, 3.0, 50.0, 1e4])
    digamma = [
        (math.lgamma(x * 1.00001) - math.lgamma(x * 0.99999)) / (x * 0.00002)
        for x in values
    ]
    np.testing.assert_allclose(exp_digamma(values), np.exp(digamma), rtol=2e-5)


def test_recovers_synthetic_topics(spark):
    model = train_lda(
        tf_idf_features(create_documents_df(spark, generate_topic_documents())),
        Lda(n_topics=2, iterations=6),
    )
    topic_terms = assert_ranked_topics(
        model.top_terms(20).collect(), n_topics=2, n_terms=20
    )
    assert sorted("".join({term[0] for term in terms}) for terms in topic_terms) == [
        "a",
        "b",
    ]


def test_model_is_invariant_to_block_size_row_order_and_joint_training(spark, settings):
    texts = generate_topic_documents("abc")
    lda = Lda(n_topics=3, iterations=4)
    single_model = train_lda(count_features(create_documents_df(spark, texts)), lda)
    with settings({BLOCK_CELLS_SETTING: 1000}):
        features = count_features(
            create_documents_df(spark, dict(reversed(texts.items()))).repartition(3)
        )
        joint_model = LdaRun.on(features, [Lda(3, 4, seed=7), lda]).model(
            features.vocabulary
        )
    single_weights = np.array(
        [row.topic_weights for row in single_model.terms.sort("term").collect()]
    )
    joint_weights = np.array(
        [row.topic_weights for row in joint_model.terms.sort("term").collect()]
    )
    np.testing.assert_allclose(joint_weights[:, 3:], single_weights, rtol=1e-3)
    assert not np.allclose(joint_weights[:, :3], single_weights, rtol=1e-3)


def test_rejects_empty_vocabulary(spark):
    with pytest.raises(EmptyVocabularyError, match="vocabulary is empty"):
        train_lda(tf_idf_features(create_documents_df(spark, {"a": []})), Lda())


def test_single_document_produces_topics_despite_zero_tf_idf_weights(spark):
    model = train_lda(
        tf_idf_features(create_documents_df(spark, {"a": ["x", "y", "z"]})),
        Lda(iterations=2),
    )
    build_topic_matrix(model.matrix(), ["x", "y", "z"], min_distance=0)
    with pytest.raises(AssertionError, match="hardly differ"):
        build_topic_matrix(model.matrix(), ["x", "y", "z"])
    assert_ranked_topics(model.top_terms(10).collect(), n_terms=3)


def test_large_topic_count_does_not_underflow(spark):
    lda = Lda(n_topics=300, iterations=8)
    model = train_lda(
        count_features(create_documents_df(spark, generate_topic_documents(n_docs=10))),
        lda,
    )
    assert sum(model.totals) == pytest.approx(10 * 50 + model.n_terms, rel=1e-3)


def test_explicit_priors_smooth_term_weights_and_topic_mixtures(spark):
    features = count_features(create_documents_df(spark, generate_topic_documents()))
    run = LdaRun.on(
        features, [Lda(n_topics=2, iterations=8, doc_prior=5, term_prior=3)]
    )
    assert run.model(features.vocabulary).matrix().agg({"raw_weight": "min"}).first()[
        0
    ] == pytest.approx(3, rel=0.1)
    assert min(run.scores().first().shares) == pytest.approx(5 / 60, abs=0.01)


def test_learned_doc_prior_reflects_topic_frequency_and_is_saved(spark, tmp_path):
    model = train_lda(
        count_features(create_documents_df(spark, generate_topic_documents("aaab"))),
        Lda(2, 6, learn_doc_prior=True),
    )
    rare_prior, common_prior = (
        prior for _, prior in sorted(zip(model.totals, model.doc_priors, strict=True))
    )
    assert 1.5 * rare_prior < common_prior and rare_prior < 0.5
    modelling.save_model(model, str(tmp_path))
    assert modelling.load_model(spark, str(tmp_path)).doc_priors == model.doc_priors


@pytest.mark.parametrize(
    "wrong", [{"n_topics": 1}, {"iterations": 0}, {"seed": -1}, {"doc_prior": 0}]
)
def test_rejects_invalid_hyperparameters(wrong):
    with pytest.raises(ValueError, match="LDA needs"):
        Lda(**wrong)


def test_topics_per_language_is_empty_when_no_language_has_enough_data(spark):
    assert (
        modelling.topics_per_language(
            create_documents_df(spark, generate_topic_documents()), Lda(iterations=2)
        ).collect()
        == []
    )


def test_reloaded_model_reproduces_topic_mixtures(spark, stop_lists, tmp_path):
    texts = generate_topic_documents() | {"mixed": ["a1", "a2", "b1"], "termless": []}
    features = tf_idf_features(create_documents_df(spark, texts))
    run = LdaRun.on(features, [Lda(n_topics=2, iterations=4)])
    modelling.save_model(run.model(features.vocabulary), str(tmp_path / "model"))
    corpus_df = create_corpus_df(
        spark, [(doc_id, None, " ".join(terms)) for doc_id, terms in texts.items()]
    )
    mixtures_df = modelling.apply_saved_model(
        corpus_df, stop_lists, str(tmp_path / "model"), str(tmp_path / "mixtures")
    )
    expected = {
        (row.doc_id, row.topic): row.share
        for row in get_topic_mixtures(run.scores()).collect()
    }
    actual = {(row.doc_id, row.topic): row.share for row in mixtures_df.collect()}
    assert actual == pytest.approx(expected, abs=0.005)


def test_sufficient_topic_count_reaches_true_perplexity(spark):
    features = count_features(
        create_documents_df(spark, generate_topic_documents("abcd", 120))
    )
    held_out_df = create_documents_df(
        spark, generate_topic_documents("abcd", 20, seed=1)
    )
    two_topic_row, eight_topic_row = sorted(
        modelling.compare_topic_counts(
            features, held_out_df, [2, 8], Lda(iterations=8)
        ).collect()
    )
    assert eight_topic_row.is_best and not two_topic_row.is_best
    assert eight_topic_row.log_perplexity == pytest.approx(math.log(20), abs=0.1)


def test_true_topics_are_stable_across_seeds_and_noise_is_not(spark):
    noise_docs = {
        f"d{doc_id}": [f"w{doc_id}-{n}" for n in range(10)] * 3 for doc_id in range(200)
    }
    topic_rows, noise_rows = (
        modelling.compare_seeds(
            count_features(create_documents_df(spark, texts)),
            [1, 2, 3],
            Lda(n_topics, 6),
        ).collect()
        for texts, n_topics in ((generate_topic_documents(), 2), (noise_docs, 8))
    )
    assert len(topic_rows) == 6 and all(
        row.is_stable and row.similarity > 0.99 for row in topic_rows
    )
    assert len(noise_rows) == 24 and not any(row.is_stable for row in noise_rows)
