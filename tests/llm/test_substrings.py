"""Tests that dedup removes exactly the words in repeated windows and that de Bruijn paths split at branches."""

import random
from unittest.mock import patch

import pytest

from tests.helpers import assert_same_rows, create_df
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, create_docs_df, generate_text
from themeloom.llm import de_bruijn
from themeloom.llm.substrings import remove_repeated_spans


def assert_matches_brute_force(spark, rows, window):
    results = remove_repeated_spans(create_docs_df(spark, rows), window).collect()
    assert_same_rows([row[:2] for row in results], rows)
    word_lists = [brute_force.words_of(row.text) for row in results]
    for row, words, removed_positions in zip(
        results,
        word_lists,
        brute_force.repeated_positions(word_lists, window),
        strict=True,
    ):
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert [i for span in row.removed_spans for i in range(*span)] == sorted(
            removed_positions
        )
        assert brute_force.words_of(row.kept_text) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert removed_positions or row.kept_text == row.text


def test_repeated_passages_and_edge_case_rows_match_brute_force(spark):
    passage = generate_text(80, 100).split()
    texts = [
        f"{generate_text(30, 101)} {' '.join(passage)} {generate_text(30, 102)}",
        "\n\t".join(passage[:35]),
        f"{generate_text(5, 103)} {' '.join(passage[40:74])} unlike",
        f"{' '.join(passage[45:])} {generate_text(50, 104)}",
        " ".join(passage).upper(),
        f"{generate_text(40, 105)} between {generate_text(40, 105)}",
        "ha " * 35,
        "ho " * 36,
    ]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_ROWS, *enumerate(texts, 100)], window=35
    )


@pytest.mark.parametrize("window", [2, 5, 12])
def test_highly_branched_graphs_match_brute_force(spark, window):
    rng = random.Random(window)
    vocabulary = [f"w{n}" for n in range(round(5000 ** (1 / window)))]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(120))) for _ in range(40)]
    assert_matches_brute_force(spark, list(enumerate(texts)), window)


def test_many_near_duplicates_match_brute_force(spark):
    words = generate_text(120, 0).split()
    texts = [
        " ".join([*words[: n % 120], f"edit{n}", *words[n % 120 + 1 :]])
        for n in range(0, 900, 7)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts + [generate_text(40, 1)] * 200)), window=35
    )


def test_preserves_whitespace_between_retained_words(spark):
    deduped_df = remove_repeated_spans(
        create_docs_df(spark, [(1, " a\n\nb x y\tz  c\n"), (2, "d x y z")]), window=3
    )
    assert_same_rows(
        deduped_df.select("doc_id", "kept_text"), [(1, " a\n\nb c\n"), (2, "d ")]
    )


def find_repeated_paths(spark, *texts):
    passages_df = create_df(
        spark,
        [(n, text, 1) for n, text in enumerate(texts)],
        "passage_id long, text string, copies long",
    )
    return de_bruijn.repeated_paths(passages_df, k=3).drop("path")


def test_paths_split_only_at_branches(spark):
    assert_same_rows(
        find_repeated_paths(spark, "p a b c d e f q", "a b c d e f"),
        [(0, 1, 7), (1, 0, 6)],
    )
    branched_df = find_repeated_paths(
        spark, "p a b c d e f q", "a b c d e f", "a b c d x"
    )
    assert_same_rows(
        branched_df, [(0, 1, 5), (0, 3, 7), (1, 0, 4), (1, 2, 6), (2, 0, 4)]
    )


def test_node_hash_collisions_split_paths_without_false_positives(spark):
    original_visits = de_bruijn._visits

    def mock_colliding_visits(*columns):
        ids, positions, nodes, edges = original_visits(*columns)
        return ids, positions, nodes * 0, edges

    with patch.object(de_bruijn, "_visits", mock_colliding_visits):
        assert_same_rows(
            find_repeated_paths(spark, "p a b c d q", "a b c d r s"),
            [(0, 1, 4), (0, 2, 5), (1, 0, 3), (1, 1, 4)],
        )


def test_handles_empty_input_and_rejects_invalid_window(spark):
    assert remove_repeated_spans(create_docs_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 2 words"):
        remove_repeated_spans(create_docs_df(spark, []), window=1)
