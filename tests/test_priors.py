"""Tests for the LDA job with a learned document-topic prior."""

import csv
from dataclasses import replace

import numpy as np
from tests.helpers import create_documents_df
from themeloom.plans.priors import PRIOR_LEARNING_LDA, topics_with_priors
from themeloom.sources.reports import REPORT_COLUMNS, read_report


def test_rerun_overwrites_only_its_own_output_files(spark, tmp_path):
    documents = create_documents_df(
        spark,
        {"a": ["all", 'say "ho"', "sea"], "b": ["all", "war,"], "weightless": ["all"]},
    )
    (tmp_path / "notes.txt").write_text("kept")
    listings = []
    for n_topics in (5, 2):
        doc_topics = topics_with_priors(
            documents,
            str(tmp_path),
            replace(PRIOR_LEARNING_LDA, n_topics=n_topics, iterations=2),
        )
        assert {row.doc_id for row in doc_topics.collect()} == {"a", "b"}
        header, *records = csv.reader(
            (tmp_path / "topics_combined.csv").read_text().splitlines()
        )
        part_rows = sorted(read_report(spark, f"{tmp_path}/topic_parts").collect())
        assert tuple(header) == REPORT_COLUMNS and [
            row.topic for row in part_rows
        ] == list(range(n_topics))
        assert records == [list(map(str, row)) for row in part_rows]
        listings.append(sorted(tmp_path.rglob("*")))
    assert listings[0] == listings[1] and (tmp_path / "notes.txt").read_text() == "kept"
