"""Tests for the operators that prevent single-task bottlenecks on large or skewed inputs."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, plan_of
from themeloom.models.matrix import DocumentMatrix
from themeloom.operators import coherence
from themeloom.operators.lookup import (
    BROADCAST_BYTES_SETTING,
    select_hot_keys,
    lookup_join,
)
from themeloom.operators.ranking import number_rows, top_k
from themeloom.queries.inputs import InputTables
from themeloom.queries.saved_topics import topic_coherence

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame skewed on a matched, an unmatched and a null join key, plus its lookup table."""
    keys = (
        ["hot"] * 300
        + ["hot and unknown"] * 200
        + [None] * 200
        + [f"rare {n}" for n in range(200)]
    )
    lookup_rows = [
        ("hot", [1.0]),
        ("hot", [2.0, 3.0]),
        *[(f"rare {n}", [float(n)]) for n in range(100, 300)],
    ]
    return create_df(spark, enumerate(keys), "id int, key string"), create_df(
        spark, lookup_rows, "key string, value array<double>"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("budget", [0, 1000, 10_000, 10**6])
def test_lookup_join_matches_regular_join(skewed, settings, how, budget):
    skewed_df, lookup_df = skewed
    with settings({BROADCAST_BYTES_SETTING: budget}):
        assert_same_rows(
            lookup_join(skewed_df, lookup_df, ["key"], how),
            skewed_df.join(lookup_df, "key", how),
        )


def test_lookup_table_is_fully_broadcast_only_within_threshold(skewed, settings):
    assert "SortMergeJoin" not in plan_of(lookup_join(*skewed, ["key"]))
    with settings({BROADCAST_BYTES_SETTING: 1000}):
        assert "SortMergeJoin" in plan_of(lookup_join(*skewed, ["key"]))


def test_small_batch_does_not_shuffle_large_lookup_table(skewed, settings):
    skewed_df, lookup_df = skewed
    with settings({BROADCAST_BYTES_SETTING: 1000}):
        assert "SortMergeJoin" not in plan_of(
            lookup_join(skewed_df.filter("id > 890"), lookup_df, ["key"])
        )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(create_df(spark, [(1,)], "id int"), spark.range(3), ["id"])


@pytest.mark.parametrize("budget", [500, 5_000, 50_000])
def test_hot_keys_fit_budget_and_bound_remaining_skew(spark, budget):
    key_stats = [(key, 10**9 // key, 40 + key % 30) for key in range(1, 3000)]
    hot_keys_df = select_hot_keys(
        create_df(spark, key_stats, "key_hash long, hits long, size long"), budget
    )
    hot_keys = {row.key_hash for row in hot_keys_df.collect()}
    total_hits = sum(hits for _, hits, _ in key_stats)
    assert 0 < sum(size for key, _, size in key_stats if key in hot_keys) <= budget
    assert (
        max(hits for key, hits, _ in key_stats if key not in hot_keys) / total_hits
        < 70 / budget
    )


def test_rows_are_numbered_in_order_across_partitions(spark, settings):
    words = [f"same prefix {n}" for n in range(2000)] + [
        "",
        "Z",
        "я",
        "\uffee",
        "\U0001d11e",
    ]
    random.Random(0).shuffle(words)
    with settings(NO_COALESCING):
        numbered, count = number_rows(
            create_df(spark, zip(words), "word string"), ["word"], "number", start=7
        )
    assert count == len(words)
    assert len(numbered.inputFiles()) > 1
    assert_same_rows(
        numbered.select("number", "word"), enumerate(sorted(words), start=7)
    )


def test_number_rows_handles_empty_input(spark):
    numbered, count = number_rows(
        create_df(spark, [], "word string"), ["word"], "number"
    )
    assert (numbered.collect(), count) == ([], 0)


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = top_k(
        spark.range(1000).withColumn("group", F.col("id") % 2),
        ["group"],
        [F.desc("id")],
        2,
    )
    plan = plan_of(top_df)
    assert "Partial" in plan[plan.index("Exchange") :]
    assert_same_rows(
        top_df.select("group", "rank", "id"),
        [(0, 1, 998), (0, 2, 996), (1, 1, 999), (1, 2, 997)],
    )


def test_coherence_does_not_replicate_corpus_for_duplicate_topics(spark, awkward_dir):
    library = InputTables(spark, awkward_dir)
    duplicated_topics = library.saved_topics.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(40)))
    )
    with (
        patch.object(coherence, "_PAIRS_PER_TASK", 100),
        patch.object(
            DocumentMatrix, "probe", autospec=True, side_effect=DocumentMatrix.probe
        ) as probe_spy,
    ):
        keys = ["copy", "run_id", "topic"]
        scores = coherence.topic_coherence(
            duplicated_topics, library.saved_model.vocabulary, library.book_terms, keys
        )
    assert probe_spy.call_args.args[-1] == 1
    assert_same_rows(
        scores.drop("copy"), topic_coherence(spark, awkward_dir).collect() * 40
    )
