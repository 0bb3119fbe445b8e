"""Tests for the NumPy kernels shared by all operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df
from tests.llm import brute_force
from themeloom.llm.batches import iter_chunks, with_text_columns
from themeloom.llm.lexicon import Lexicon, select_most_frequent
from themeloom.llm.words import Words, hash_strings

TEXTS = st.lists(
    st.none() | st.text("ab é\t\n\r\x0b\x1c\xa0\0\U0001d11e", max_size=40),
    min_size=1,
    max_size=8,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_and_windows_match_regex_tokenization(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = list(map(brute_force.words_of, texts))
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == [word for row in expected for word in row]

    starts = words.windows(2)
    bigrams = [
        " ".join(bigram) for row in expected for bigram in brute_force.windows(row, 2)
    ]
    assert [bigram.decode() for bigram in words.joined(starts, starts + 2)] == bigrams
    hashes = words.window_hashes(starts, 2).tolist()
    assert (
        len(set(zip(bigrams, hashes, strict=True)))
        == len(set(bigrams))
        == len(set(hashes))
    )


def test_hash_strings_avoids_known_polynomial_hash_collisions():
    thue_morse = "".join("ab"[n.bit_count() % 2] for n in range(4096))
    strings = [
        thue_morse,
        thue_morse.translate(str.maketrans("ab", "ba")),
        "",
        "\0",
        "\0" * 8,
        "\0" * 9,
    ]
    assert len(set(hash_strings(pa.array(strings)).tolist())) == len(strings)


def test_chunking_keeps_texts_intact_and_columns_aligned():
    texts = pa.array(["aaaa", None, "b" * 50, "cc", "", "dd"])
    chunks = [
        [column.to_pylist() for column in chunk]
        for chunk in iter_chunks([texts, pa.array(range(6))], 10)
    ]
    assert chunks == [
        [["aaaa", None, "b" * 50], [0, 1, 2]],
        [["cc", "", "dd"], [3, 4, 5]],
    ]


def test_lexicon_lookup_returns_index_or_minus_one():
    assert Lexicon(pa.array(["b", "", "é"])).find(
        pa.array(["é", "x", "", "b"])
    ).tolist() == [2, -1, 1, 0]
    assert Lexicon(pa.array([], pa.string())).find(pa.array(["x"])).tolist() == [-1]


def test_select_most_frequent_respects_size_budget(spark):
    counts_df = create_df(spark, zip([100, 9, 8, 3, 2, 1]), "count bigint")
    for budget, expected in [
        (0, []),
        (29, [100]),
        (45, [100, 9, 8]),
        (60, [100, 9, 8, 3, 2, 1]),
    ]:
        assert_same_rows(
            select_most_frequent(counts_df, F.lit(10), budget), zip(expected)
        )


def test_invalid_utf8_is_replaced_before_kernel_runs(spark):
    # The bytes are corrupted on purpose.
    input_df = spark.range(1).select(F.lit(b"a \xff b").cast("string").alias("text"))
    result_df = with_text_columns(
        input_df, lambda texts: [texts, np.array([1])], "seen string, id int", "text"
    )
    assert_same_rows(result_df.select("seen", "id"), [("a � b", 1)])
