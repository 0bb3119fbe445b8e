"""Tests for TF-IDF, vocabularies and vectors on inputs small enough to verify by hand."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.linalg import SparseVector

from tests import brute_force
from tests.helpers import assert_same_rows, create_corpus_df, create_documents_df
from themeloom.operators.stop_lists import DEFAULT_LANGUAGES, StopLists
from themeloom.operators.terms import preprocess
from themeloom.operators.vectors import tf_idf_features, to_ml_vectors, vectorize
from themeloom.operators.weights import score_documents, tf_idf
from themeloom.queries import weighting

COMMON, RARE = math.log(5 / 4), math.log(5)


@pytest.fixture(scope="module")
def features(spark):
    rows = [
        ("a", "English", "The cat sat\non the  MAT. cat"),
        ("b", "English", "the, cat die"),
        ("c", "German", "Die Katze und the cat"),
        ("d", "Russian", "И кот — cat"),
        ("e", "English", "the and of"),
    ]
    return tf_idf_features(
        preprocess(create_corpus_df(spark, rows), StopLists.builtin(spark))
    )


def test_vocabulary_is_in_code_point_order(features):
    terms = ["cat", "die", "katze", "mat.", "sat", "the", "the,", "и", "кот", "—"]
    assert_same_rows(
        features.vocabulary.terms.select("term_index", "term"), enumerate(terms)
    )


def test_document_without_terms_counts_toward_idf_but_has_no_vector(features):
    expected = [
        ("a", 10, [0, 3, 4], [2 * COMMON, RARE, RARE]),
        ("b", 10, [0, 1, 6], [COMMON, RARE, RARE]),
        ("c", 10, [0, 2, 5], [COMMON, RARE, RARE]),
        ("d", 10, [0, 7, 8, 9], [COMMON, RARE, RARE, RARE]),
    ]
    assert_same_rows(features.vectors, expected)


def test_out_of_vocabulary_terms_score_zero_and_produce_empty_vector(spark, features):
    new_documents = create_documents_df(spark, {"z": ["zebra"], "termless": []})
    scores = score_documents(new_documents, features.vocabulary.terms)
    assert_same_rows(scores.select("term", "known", "tfidf"), [("zebra", False, 0.0)])
    assert_same_rows(
        vectorize(new_documents, features.vocabulary, keep_empty=True),
        [("z", 10, [], [])],
    )


def test_term_in_every_document_is_kept_with_zero_weight(spark):
    documents = create_documents_df(spark, {"a": ["x", "x"], "b": ["x", "y"]})
    assert_same_rows(
        tf_idf_features(documents).vectors,
        [("a", 2, [0], [0.0]), ("b", 2, [0, 1], [0.0, math.log(2)])],
    )


def test_empty_corpus_has_no_weights(spark):
    assert tf_idf(create_documents_df(spark, {})).collect() == []
    assert tf_idf_features(create_documents_df(spark, {})).vectors.collect() == []


def test_mllib_vectors_preserve_precision(features):
    expected = {
        row.doc_id: SparseVector(10, row.indices, row.weights)
        for row in features.vectors.collect()
    }
    assert dict(to_ml_vectors(features.vectors).collect()) == expected


@pytest.mark.parametrize("library", ["medium_dir", "awkward_dir"])
def test_hashed_features_sum_colliding_terms(spark, request, library):
    data_dir = request.getfixturevalue(library)
    hashed_counts = {
        path: Counter(zlib.crc32(term.encode()) % 262_144 for term in bag.elements())
        for path, bag in brute_force.books(data_dir).counts.items()
    }
    assert_same_rows(
        weighting.hashed_tf_idf(spark, data_dir),
        brute_force.Corpus(hashed_counts).weights(),
    )


@pytest.mark.parametrize("library", ["small_dir", "awkward_dir"])
def test_documents_tf_idf_uses_builtin_stop_lists(spark, request, library):
    data_dir = request.getfixturevalue(library)
    stop_lists = {
        code: StopWordsRemover.loadDefaultStopWords(name.lower())
        for name, code in DEFAULT_LANGUAGES.items()
    }
    counts = {}
    for row in brute_force.rows_of(data_dir, "documents"):
        stop_words = set(stop_lists.get(row["lang"], []))
        counts[row["doc_id"]] = Counter(
            token
            for token in (row["text"] or "").lower().split()
            if token not in stop_words
        )
    assert_same_rows(
        weighting.documents_tf_idf(spark, data_dir),
        brute_force.Corpus(counts).weights(),
    )
