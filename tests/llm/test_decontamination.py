"""Test the containment search against a brute-force comparison of all document-item pairs."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, plan_of
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, create_docs_df, generate_text
from themeloom.llm import decontamination
from themeloom.llm.batches import content_hash
from themeloom.llm.decontamination import (
    ContainmentRule,
    find_contained_items,
    flag_contaminated,
    signature_length,
)
from themeloom.sources.scratch import ScratchTable


def create_items_df(spark, rows):
    return create_df(spark, rows, "item_id bigint, text string").withColumn(
        "words", F.lit("clash")
    )


@pytest.mark.parametrize(
    ("session", "threshold"), [("spark", 0.8), ("spark", 0.5), ("cramped_spark", 0.8)]
)
def test_finds_full_and_partial_matches_across_document_sizes(
    request, session, threshold
):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    items = {n: generate_text(rng.randint(14, 70), n) for n in range(25)}
    texts = {}
    for n in range(100):
        words = items[n % 25].split()
        excerpt = " ".join(words[: len(words) - rng.choice([0, 0, 2, 5, 9, 14])])
        texts[n] = (
            f"{generate_text(rng.choice([0, 9, 200, 5000]), 1000 + n)} {excerpt} {generate_text(rng.randrange(30), 2000 + n)}"
        )
    docs = create_docs_df(spark, texts.items()).select(
        "doc_id", "text", content_hash("text").alias("text_key")
    )
    matches = find_contained_items(
        docs,
        create_items_df(spark, items.items()),
        ContainmentRule(threshold=threshold),
    )
    expected = [
        (*pair, score)
        for pair, score in brute_force.containment_scores(
            texts, items, threshold
        ).items()
    ]
    assert 50 < len(expected) < 100
    assert_same_rows(
        matches.join(docs, "text_key").select("doc_id", "item_id", "containment"),
        expected,
    )


def test_handles_threshold_boundary_ties_and_edge_case_items(spark):
    item = " ".join(f"w{n}" for n in range(14))
    items = [
        (7, item),
        (7, item),
        (None, item),
        (5, item.upper()),
        (8, None),
        (9, "?!"),
        (10, "two words"),
    ]
    rows = [
        (100, f"Quoted: «{item.title().replace(' ', ',\n')}».", True, 3, 5, 1.0),
        (101, item.removesuffix(" w12 w13"), True, 3, 5, 0.8),
        (102, item.removesuffix(" w11 w12 w13"), False, 0, None, 0.0),
        (103, "these two words are not all", False, 0, None, 0.0),
        *(
            (
                (doc_id, text, True, 1, 10, 1.0)
                if doc_id == 5
                else (doc_id, text, False, 0, None, 0.0)
            )
            for doc_id, text in EDGE_CASE_ROWS
        ),
        *[(None, item, True, 3, 5, 1.0)] * 2,
    ]
    flagged = flag_contaminated(
        create_docs_df(spark, [row[:2] for row in rows]), create_items_df(spark, items)
    )
    assert_same_rows(
        flagged.select(
            "doc_id", "text", "contaminated", "n_items", "item_id", "containment"
        ),
        rows,
    )


def test_shared_boilerplate_does_not_generate_candidates(spark):
    boilerplate = generate_text(20, 999)
    items = create_items_df(
        spark, [(n, f"{boilerplate} {generate_text(20, n)}") for n in range(30)]
    )
    docs = create_docs_df(
        spark, [(n, f"{boilerplate} {generate_text(20, n)} end") for n in range(29, 60)]
    )
    with patch.object(
        decontamination, "_verify", side_effect=decontamination._verify
    ) as verify_spy:
        assert_same_rows(
            find_contained_items(docs, items).drop("text_key"), [(29, 1.0)]
        )
    assert verify_spy.call_args.args[0].count() == 1


def test_signature_length_scales_with_partition_size():
    lengths = [signature_length(size, reach=0.3) for size in (8, 1024, 2**20)]
    assert (
        lengths[0] == 8
        and 0.3 * 1024 < lengths[1] < 0.5 * 1024
        and 0.3 < lengths[2] / 2**20 < 0.31
    )


def test_plans_have_no_python_udfs_or_cross_joins(spark):
    docs = create_docs_df(spark, [(1, generate_text(30, 1))])
    items = create_items_df(spark, [(1, generate_text(20, 1))])
    with patch.object(
        ScratchTable, "__init__", autospec=True, side_effect=ScratchTable.__init__
    ) as scratch_spy:
        flagged = flag_contaminated(docs, items)
    plans = "".join(
        map(plan_of, [flagged, *(call.args[1] for call in scratch_spy.call_args_list)])
    )
    assert not any(
        operator in plans
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_handles_empty_tables_and_rejects_invalid_threshold(spark):
    assert (
        flag_contaminated(
            create_docs_df(spark, []), create_items_df(spark, [(1, "a b c d e")])
        ).collect()
        == []
    )
    assert (
        not flag_contaminated(
            create_docs_df(spark, [(1, "a b c d e")]), create_items_df(spark, [])
        )
        .first()
        .contaminated
    )
    with pytest.raises(ValueError, match="threshold"):
        ContainmentRule(threshold=0)
