"""Tests for phrase detection and proper name extraction against hand-computed results."""

import math
import time

import pytest

from tests.helpers import (
    assert_same_rows,
    create_corpus_df,
    create_documents_df,
    create_df,
)
from themeloom.operators.names import extract_proper_names
from themeloom.operators.phrases import apply_phrases, learn_phrases
from themeloom.plans.phrases import write_phrase_tables

SESSIONS = pytest.mark.parametrize("session", ["spark", "cramped_spark"])


def test_phrase_requires_five_occurrences_of_distinct_adjacent_terms(spark):
    terms = {f"city{n}": ["new", "york"] for n in range(5)} | {
        f"rare{n}": ["old", "port"] for n in range(4)
    }
    terms |= {"refrain": ["la"] * 9, "empty": []}
    assert_same_rows(
        learn_phrases(create_documents_df(spark, terms)),
        [("new", "york", 5, 5, 5, 1.0)],
    )


@pytest.mark.parametrize(("n_others", "n_phrases"), [(60, 1), (59, 0)])
def test_phrase_score_threshold_is_inclusive(spark, n_others, n_phrases):
    terms = {f"pair{n}": ["a", "b"] for n in range(5)} | {
        "a": ["a"] * 5,
        "b": ["b"] * 5,
        "others": ["x"] * n_others,
    }
    assert math.log(5 * 80 / (10 * 10)) / math.log(80 / 5) == pytest.approx(0.5)
    assert_same_rows(
        learn_phrases(create_documents_df(spark, terms)),
        [("a", "b", 5, 10, 10, 0.5)] * n_phrases,
    )


@SESSIONS
def test_overlapping_phrases_merge_left_to_right(request, session):
    spark = request.getfixturevalue(session)
    bigrams = [
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        *((f"unused{n}", "z") for n in range(9)),
    ]
    cases = {
        "abc": "a b|c",
        "abca": "a b|c a",
        "xbcabxab": "x|b c|a b|x|a b",
        "abab": "a b|a b",
        "ba": "b|a",
    }
    documents = create_documents_df(spark, {text: list(text) for text in [*cases, ""]})
    expected = [
        (text, None, merged.split("|"), merged.count(" "))
        for text, merged in cases.items()
    ]
    merged = apply_phrases(
        documents, create_df(spark, bigrams, "first string, second string")
    )
    assert_same_rows(merged, [*expected, ("", None, [], 0)])


@pytest.mark.parametrize("n_docs", [5, 0])
def test_writes_phrase_and_document_tables(spark, tmp_path, n_docs):
    write_phrase_tables(
        create_documents_df(spark, {str(n): ["a", "b"] for n in range(n_docs)}),
        str(tmp_path),
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/phrases"), [("a", "b", 5, 5, 5, 1.0)][:n_docs]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/documents"),
        [(str(n), None, ["a b"], 1) for n in range(n_docs)],
    )


def test_proper_names_require_mid_sentence_capitalization(spark):
    texts = {
        "three": "Ada met «Ada», Ada and Ada! Ada",
        "two": "Bo met Bo and Bo. Bo 7 Bo; Bo",
        "capitals": "so CY and CY and CY and I and I and I",
        "nine tenths": "so" + " Di" * 9 + " di",
        "eight ninths": "so" + " Ed" * 8 + " ed",
        "greek": "και ΟδυσσέαΣ, Οδυσσέας 𝒜 Οδυσσέας",
        "null": None,
    }
    expected = [
        ("three", None, "ada", 5, 3, 3, 1),
        ("nine tenths", None, "di", 10, 10, 9, 1),
        ("greek", None, "οδυσσέας", 3, 3, 3, 1),
    ]
    assert_same_rows(
        extract_proper_names(
            create_corpus_df(
                spark, [(doc_id, None, text) for doc_id, text in texts.items()]
            )
        ),
        expected,
    )


@SESSIONS
def test_proper_names_respect_max_document_frequency_per_language(request, session):
    rows = []
    for lang, n_docs in [("English", 20), ("English drafts", 19), (None, 20), ("", 3)]:
        texts = ["so Ada, Ada, Ada, Bo, Bo, Bo", "ada.", *[None] * (n_docs - 2)]
        rows += [(f"{lang}{n}", lang, text) for n, text in enumerate(texts)]
    expected = [(f"{lang}0", lang, "ada", 3, 3, 3, 2) for lang in ("English", None)]
    expected += [
        (f"{lang}0", lang, "bo", 3, 3, 3, 1)
        for lang in ("English", "English drafts", None, "")
    ]
    assert_same_rows(
        extract_proper_names(create_corpus_df(request.getfixturevalue(session), rows)),
        expected,
    )


def test_proper_name_extraction_runs_in_linear_time_on_long_document(spark):
    text = " ".join(f"w{n}x Ada" for n in range(100_000))
    start_time = time.monotonic()
    names = extract_proper_names(
        create_corpus_df(spark, [("long", None, text)]).repartition(1)
    )
    assert_same_rows(names, [("long", None, "ada", 100_000, 100_000, 100_000, 1)])
    assert time.monotonic() - start_time < 60


def test_empty_corpus_has_no_proper_names(spark):
    assert extract_proper_names(create_corpus_df(spark, [])).collect() == []
