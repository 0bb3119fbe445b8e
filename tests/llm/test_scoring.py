"""Tests that PPM and unigram scores match brute force regardless of how much of the model is broadcast."""

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, create_docs_df, generate_text
from themeloom.llm.ppm import END, START, train_ppm
from themeloom.llm.scoring import score_texts
from themeloom.llm.unigram import train_unigram

TRAINING_TEXTS = [
    generate_text(400, 1),
    generate_text(300, 2, "fr").upper(),
    "la la la",
    "la la la",
    None,
    "",
    "nul\0byte",
]


@pytest.fixture(scope="module")
def models(spark):
    train_df = create_docs_df(spark, enumerate(TRAINING_TEXTS))
    return {"words": train_unigram(train_df), "bytes": train_ppm(train_df)}


@pytest.mark.parametrize(
    "frequent_bytes", [0, 3000, 10**7], ids=["all joined", "mixed", "all broadcast"]
)
def test_scores_match_brute_force(spark, models, frequent_bytes):
    rows = [*EDGE_CASE_ROWS, (20, TRAINING_TEXTS[0])]
    ppm = brute_force.Ppm(TRAINING_TEXTS, 4)
    unigram_scores = brute_force.unigram_scores(
        TRAINING_TEXTS, [text for _, text in rows]
    )
    expected = [
        (doc_id, text, *unigram, ppm.score(text))
        for (doc_id, text), unigram in zip(rows, unigram_scores, strict=True)
    ]
    scored_df = score_texts(
        create_docs_df(spark, rows), models, ["doc_id", "text"], frequent_bytes
    )
    assert_same_rows(
        scored_df.select("doc_id", "text", "words.*", "bytes.score"), expected
    )


def test_ppm_escapes_and_exclusions_match_hand_computed_scores(spark):
    model = train_ppm(create_docs_df(spark, [(1, "aab")]), order=1)
    # "b": escape from the start context (1/2), P(b) = 1/(7 - 2) with "a" excluded, then P(END | b) = 1/2.
    # "z": two escapes (1/2, 3/5), uniform over 251 unseen symbols, then P(END) = 1/7 in the empty context.
    expected = [
        (1, math.log10(1 / 2 / 5 / 2)),
        (2, math.log10(1 / 2 * 3 / 5 / 251 / 7)),
    ]
    scored_df = score_texts(create_docs_df(spark, [(1, "B"), (2, "z")]), {"ppm": model})
    assert_same_rows(scored_df.select("doc_id", "ppm.score"), expected)


def test_ppm_probabilities_sum_to_one_with_exclusion(spark, models):
    contexts = [b"ther", b"zzth", b"zzzz", bytes([START] * 4)]
    tokens = [
        (int.from_bytes(context + bytes([symbol])),)
        for context in contexts
        for symbol in [*range(START), END]
    ]
    probabilities_df = models["bytes"].with_probabilities(
        create_df(spark, tokens, "token bigint")
    )
    sums_df = probabilities_df.groupBy(F.shiftright("token", 8)).agg(
        F.sum(10 ** F.col("log_probability"))
    )
    assert [total for _, total in sums_df.collect()] == pytest.approx(
        [1] * len(contexts)
    )


def test_handles_empty_input_and_rejects_invalid_order(spark, models):
    empty_df = create_docs_df(spark, [])
    uniform_models = {
        "words": train_unigram(empty_df),
        "bytes": train_ppm(empty_df, order=0),
    }
    scored_df = score_texts(create_docs_df(spark, [(1, "ab")]), uniform_models)
    assert_same_rows(scored_df, [(1, (2, 0, 0.0), (3, 0, -3 * math.log10(254)))])
    assert score_texts(empty_df, models).collect() == []
    with pytest.raises(ValueError, match="order must be"):
        train_ppm(empty_df, order=7)
