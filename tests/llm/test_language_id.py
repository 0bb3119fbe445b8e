"""Tests for language identification by word lookup, with backoff to shorter n-grams for unknown words."""

import math

import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from themeloom.llm.language_id import identify_languages, train_language_model


def create_labelled_df(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, "text string, lang string"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(200, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    return train_language_model(
        create_labelled_df(
            spark,
            [*rows, (None, "xx"), ("42 !", "yy"), (generate_text(900, 0, "ru"), None)],
        )
    )


def identify(model, *texts):
    return list(zip(*model.identify(pa.array(texts)), strict=True))


def test_identifies_language_of_unseen_texts(spark, model):
    expected_langs = dict(enumerate(list(SYLLABLES) * 10))
    docs_df = create_docs_df(
        spark,
        [
            (n, generate_text(6, 100 + n, lang).title() + "!")
            for n, lang in expected_langs.items()
        ],
    )
    assert_same_rows(
        identify_languages(docs_df, model)
        .filter("score > 0.9")
        .select("doc_id", "lang_pred"),
        expected_langs.items(),
    )


def test_training_ignores_rows_without_label_or_words(model):
    assert sorted(model.languages) == sorted(SYLLABLES)


def test_unknown_words_back_off_to_character_unigrams(model):
    results = identify(model, "schungkeittzeichungsch", "bbßbb", "bbçbb", "漢字")
    assert [lang for lang, *_ in results] == ["de", "de", "fr", model.languages[0]]
    assert results[-1][1] == pytest.approx(1 / 4)


def test_known_words_are_scored_by_log_frequency_instead_of_ngrams(spark):
    model = train_language_model(
        create_labelled_df(
            spark, [("xxxx ab ab ab", "a"), ("xxxxx xxxxxx xxxxxxx ab", "b")]
        )
    )
    assert model.languages == ["a", "b"]
    (word_lang, word_score, _), (ngram_lang, *_), (_, shared_score, n_words) = identify(
        model, "XXXX", "x" * 9, "ab,ab"
    )
    assert (word_lang, ngram_lang, n_words) == ("a", "b", 2)
    assert word_score == pytest.approx(10 / 11)
    assert shared_score == pytest.approx(9 / 10)


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = identify_languages(create_docs_df(spark, EDGE_CASE_ROWS), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert (
                row.lang_pred in SYLLABLES
                and 1 / 4 <= row.score <= 1
                and not math.isnan(row.score)
            )
        else:
            assert (row.lang_pred, row.score, row.n_words) == ("und", 0, 0)
    assert identify_languages(create_docs_df(spark, []), model).collect() == []


def test_predicts_undetermined_with_empty_training_set(spark):
    assert identify(train_language_model(create_labelled_df(spark, [])), "word") == [
        ("und", 0, 1)
    ]


def test_prunes_rare_features_and_rejects_oversized_model(spark):
    train_df = create_labelled_df(spark, [(generate_text(3000, 0), "en")])
    assert all(
        table.scores.size <= 50
        for table in train_language_model(train_df, min_share=1 / 50).tables
    )
    with pytest.raises(ValueError, match="raise min_share"):
        train_language_model(train_df, max_model_bytes=1000)
