"""Tests for tokenization, stop word removal and term counts."""

import sys
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, create_corpus_df, create_df, plan_of
from themeloom.functions.paths import extract_language
from themeloom.operators.stop_lists import StopLists
from themeloom.operators.terms import limit_documents, preprocess, term_counts, tokenize
from themeloom.queries import corpus, weighting
from themeloom.sources.tables import corpus_from_paths, read_table

WHITESPACE = "".join(char for char in map(chr, range(sys.maxunicode)) if char.isspace())
TEXTS = st.none() | st.text(
    WHITESPACE + "abAB.,'İΣσßЖ\u200b\ufeff\u0301\U00010400", max_size=30
)


@settings(max_examples=12, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=20, max_size=40))
def test_term_counts_match_python_reference(spark, stop_lists, texts):
    books = create_corpus_df(
        spark, [(str(n), None, text) for n, text in enumerate(texts)]
    )
    counts = term_counts(preprocess(books, stop_lists))
    bags = [Counter((text or "").lower().split()) for text in texts]
    assert_same_rows(
        counts.drop("lang"),
        [(str(n), *entry) for n, bag in enumerate(bags) for entry in bag.items()],
    )


def test_tokenize_splits_on_every_whitespace_character(spark):
    tokens = (
        tokenize(create_corpus_df(spark, [("a", None, "x".join(WHITESPACE))]))
        .first()
        .tokens
    )
    assert tokens == ["x"] * (len(WHITESPACE) - 1)


def test_only_outer_punctuation_is_stripped(spark):
    long_token = "a" + "-" * 200_000 + "b"
    books = create_corpus_df(
        spark, [("a", None, f"«Don't», — $5 (a-b)... ¿x? {long_token}!")]
    )
    assert tokenize(books, keep_punctuation=False).first().tokens == [
        "don't",
        "$5",
        "a-b",
        "x",
        long_token,
    ]


def test_punctuation_is_stripped_in_a_single_pass(spark):
    texts = [
        None,
        "!" * 200_000,
        "\U00010100a\U00010100b\U00010100 \U00010100 (\U0001d11e)",
        ".x,".join(WHITESPACE),
    ]
    books = create_corpus_df(
        spark, [(str(n), None, text) for n, text in enumerate(texts)]
    ).repartition(2)
    tokenized = tokenize(books, keep_punctuation=False)
    assert "lambdafunction" not in plan_of(tokenized)
    expected = [[], [], ["a\U00010100b", "\U0001d11e"], ["x"] * (len(WHITESPACE) - 1)]
    assert [row.tokens for row in sorted(tokenized.collect())] == expected


def test_extract_language_returns_parent_folder(spark):
    paths = create_df(
        spark,
        [("texts/German/a.txt",), ("Old Norse/a.txt",), ("a.txt",), ("/a.txt",)],
        "path string",
    )
    assert [row[0] for row in paths.select(extract_language("path")).collect()] == [
        "German",
        "Old Norse",
        None,
        "",
    ]


@pytest.mark.parametrize("max_inline_entries", [100, 1], ids=["inlined", "broadcast"])
def test_stop_words_match_on_language_and_exact_token(spark, max_inline_entries):
    entries = [("English", word) for word in ("the", "the", "it's", None)] + [
        ("O'Dd \\", "a\\"),
        (None, "cat"),
    ]
    stop_lists = StopLists(
        create_df(spark, entries, "lang string, word string"), max_inline_entries
    )
    text = "The cat the, it's a\\ cat"
    other_rows = [
        ("b", "english", "the"),
        ("c", None, "the cat"),
        ("d", "O'Dd \\", "a\\ a"),
        ("e", "English", "the"),
    ]
    books = create_corpus_df(spark, [("a", "English", text), *other_rows])
    expected = [
        ("a", ["cat", "the,", "a\\", "cat"]),
        ("b", ["the"]),
        ("c", ["the", "cat"]),
        ("d", ["a"]),
        ("e", []),
    ]
    assert_same_rows(preprocess(books, stop_lists).select("doc_id", "terms"), expected)


@pytest.mark.parametrize(
    ("session", "max_inline_entries"),
    [("spark", 100), ("spark", 1), ("cramped_spark", 1)],
)
def test_rows_with_null_or_duplicate_ids_are_processed_independently(
    request, session, max_inline_entries
):
    spark = request.getfixturevalue(session)
    entries = [
        ("English", "the"),
        ("German", "die"),
        ("Englis", "hx"),
        *(("German", f"w{n}") for n in range(15)),
    ]
    stop_lists = StopLists(
        create_df(spark, entries, "lang string, word string"), max_inline_entries
    )
    books = create_corpus_df(
        spark,
        [
            (None, "English", "the z"),
            ("a", "English", "the die x"),
            ("a", "German", "die w3 y"),
        ],
    )
    expected = [(None, ["z"]), ("a", ["die", "x"]), ("a", ["y"])]
    assert_same_rows(preprocess(books, stop_lists).select("doc_id", "terms"), expected)


def test_large_stop_lists_tokenize_once_without_shuffle(spark, small_dir):
    stop_lists = StopLists(
        read_table(spark, small_dir, "stop_words"), max_inline_entries=1
    )
    plan = plan_of(
        term_counts(
            preprocess(
                corpus_from_paths(read_table(spark, small_dir, "books")), stop_lists
            )
        )
    )
    assert plan.count("lower(") == 1 and "Exchange" not in plan


def test_empty_stop_lists_remove_nothing(spark):
    stop_lists = StopLists(create_df(spark, [], "lang string, word string"))
    assert preprocess(
        create_corpus_df(spark, [("a", "English", "the cat")]), stop_lists
    ).first().terms == ["the", "cat"]


def test_builtin_stop_lists_cover_six_languages_by_name_and_code(spark):
    books = create_corpus_df(
        spark, [(lang, lang, "the die и") for lang in ("English", "de", "Russian")]
    )
    stop_lists = StopLists.builtin(spark)
    expected = [
        ("English", ["die", "и"]),
        ("de", ["the", "и"]),
        ("Russian", ["the", "die", "и"]),
    ]
    assert_same_rows(preprocess(books, stop_lists).select("doc_id", "terms"), expected)
    assert stop_lists.entries.select("lang").distinct().count() == 12


@pytest.mark.parametrize(
    ("n", "expected"), [(2, "Za"), (9, "Zab"), (0, "Zab"), (None, "Zab")]
)
def test_limit_documents_keeps_first_n_by_id(spark, n, expected):
    books = create_corpus_df(spark, [(doc_id, None, None) for doc_id in "bZa"])
    assert_same_rows(
        limit_documents(books, n).select("doc_id"), [(doc_id,) for doc_id in expected]
    )


def test_corpus_subset_pushes_filter_down_to_scan(spark, small_dir):
    assert "LessThanOrEqual(file_path" in plan_of(
        corpus.corpus_subset(spark, small_dir)
    )


def test_term_counts_avoids_shuffle_and_prunes_columns(spark, small_dir, stop_lists):
    books = corpus_from_paths(read_table(spark, small_dir, "books"))
    plan = plan_of(
        term_counts(preprocess(books, stop_lists)).select("doc_id", "term", "tf")
    )
    assert "Exchange" not in plan
    assert "ReadSchema: struct<file_path:string,text:string>" in plan


@pytest.mark.parametrize(
    "query", [corpus.term_occurrences, weighting.document_frequency, weighting.tf_idf]
)
def test_query_tokenizes_once_and_stays_in_the_jvm(spark, small_dir, query):
    plan = plan_of(query(spark, small_dir))
    assert plan.count("lower(") == 1
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop", "SinglePartition")
    )
