"""Tests for the topic job with table input."""

import csv

import pytest
from tests.helpers import assert_ranked_topics, create_df
from themeloom.models.lda import Lda
from themeloom.plans.topics import topics_from_table


def test_table_with_custom_columns_produces_one_merged_csv(spark, stop_lists, tmp_path):
    rows = [
        (1, 'cat, "dog" the', "English"),
        (2, "ship sea\\", None),
        (3, None, "German"),
    ]
    table = create_df(spark, rows, "key bigint, body string, language string")
    run = topics_from_table(
        table, stop_lists, str(tmp_path), "key", "body", "language", Lda(2, 2)
    )
    (merged_file,) = tmp_path.glob("combined/**/*.csv")
    assert merged_file.name == "topics.csv" and run.merged_file == f"file:{merged_file}"
    records = list(csv.DictReader(merged_file.read_text().splitlines()))
    topic_terms = assert_ranked_topics(run.top_terms.collect(), n_topics=2, n_terms=4)
    assert [record["termWordsStr"] for record in records] == [
        ",".join(terms) for terms in topic_terms
    ]
    assert (tmp_path / "duration.txt").exists()


@pytest.mark.parametrize(
    ("ids", "text_column", "message"),
    [
        ([1, 2], "body", "lacks the columns"),
        ([1, 1], "text", "must be unique"),
        ([1, None], "text", "not null"),
    ],
)
def test_rejects_invalid_tables(spark, stop_lists, tmp_path, ids, text_column, message):
    table = create_df(
        spark,
        [(doc_id, "cat", "English") for doc_id in ids],
        "doc_id int, text string, lang string",
    )
    with pytest.raises(ValueError, match=message):
        topics_from_table(table, stop_lists, str(tmp_path), text_column=text_column)
