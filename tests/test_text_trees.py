"""Tests for jobs that read a directory tree of text files."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.awkward_library import HEADER, RAW_FILES
from tests.helpers import assert_same_rows, plan_of, write_tree
from themeloom.models.lda import Lda
from themeloom.operators.vocabulary import EmptyVocabularyError
from themeloom.plans.audits import audit_text_tree
from themeloom.plans.features import tf_idf_from_files
from themeloom.plans.topics import topics_from_files
from themeloom.queries.corpus import audit_file_tree
from themeloom.queries.inputs import InputTables
from themeloom.sources.reports import read_report
from themeloom.sources.scratch import create_scratch_folder, scratch_scope
from themeloom.sources.text_tree import import_text_tree, read_text_tree

EXPECTED_TEXTS = brute_force.expected_texts(RAW_FILES)


@pytest.fixture
def root(tmp_path):
    return write_tree(tmp_path / "my [old] library 100%", RAW_FILES)


def test_import_reads_full_text_of_matching_files_only(spark, root, tmp_path):
    expected = [
        (path, brute_force.language(path), text)
        for path, text in EXPECTED_TEXTS.items()
    ]
    assert_same_rows(import_text_tree(spark, root, str(tmp_path / "corpus")), expected)


def test_read_text_tree_accepts_uri_root(spark, root):
    assert {
        row.doc_id for row in read_text_tree(spark, f"file://{root}/").collect()
    } == set(EXPECTED_TEXTS)


def test_custom_patterns_empty_file_filter_and_missing_root(spark, root):
    def read_paths(pattern: str, **options) -> set[str]:
        return {
            row.doc_id
            for row in read_text_tree(spark, root, pattern, **options).collect()
        }

    assert read_paths("texts/**/*.txt", include_empty=False) == {
        path for path, text in EXPECTED_TEXTS.items() if text
    }
    assert read_paths("*/English/no?e.txt") == {"notes/English/note.txt"}
    assert read_paths("poems/*/*.txt") == set()
    with pytest.raises(FileNotFoundError):
        read_text_tree(spark, f"{root}/not there")


def test_single_folder_is_read_in_parallel_without_shuffling_text(spark, tmp_path):
    corpus = read_text_tree(
        spark,
        write_tree(tmp_path, [(f"texts/Russian/{n}.txt", b"x") for n in range(400)]),
    )
    row_counts = [
        row["count"] for row in corpus.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        len(row_counts) == spark.sparkContext.defaultParallelism
        and max(row_counts) < 2 * 400 / len(row_counts) + 10
    )
    assert "file_bytes" not in plan_of(corpus).partition("Exchange")[2]


def test_limited_read_opens_only_selected_files(spark, root):
    subset = read_text_tree(spark, root, first=3)
    for path in sorted(EXPECTED_TEXTS)[3:]:
        Path(root, path).unlink()
    assert_same_rows(
        subset.select("doc_id", "text"), sorted(EXPECTED_TEXTS.items())[:3]
    )


def test_file_audit_matches_table_audit(spark, root, awkward_dir):
    audit = audit_text_tree(spark, root, InputTables(spark, awkward_dir).stop_lists)
    assert_same_rows(audit, audit_file_tree(spark, awkward_dir))
    assert {
        row.file_path
        for row in audit.collect()
        if row.status not in ("not_matched", "hidden")
    } == set(EXPECTED_TEXTS)


def test_tf_idf_rerun_overwrites_both_tables(spark, root, awkward_dir, tmp_path):
    stop_lists = InputTables(spark, awkward_dir).stop_lists
    output = str(tmp_path / "weights")
    tf_idf_from_files(spark, root, stop_lists, output, pattern="notes/*/*.txt")
    weights = tf_idf_from_files(spark, root, stop_lists, output)
    expected = brute_force.Corpus.of_texts(EXPECTED_TEXTS, awkward_dir)
    assert_same_rows(weights.drop("lang"), expected.weights())
    assert_same_rows(
        spark.read.parquet(f"{output}/idf").select("term", "idf"), expected.idf.items()
    )


def test_topic_job_overwrites_report_and_writes_duration(
    spark, root, stop_lists, tmp_path
):
    output = write_tree(
        tmp_path / "output",
        [("topics/part-99999-stale.csv", f"{HEADER}\n7,stale,1\n".encode())],
    )
    run = topics_from_files(
        spark, root, stop_lists, output, lda=Lda(n_topics=3, iterations=2), n_terms=4
    )
    assert run.n_docs == len(EXPECTED_TEXTS)
    top_terms = sorted(run.top_terms.collect())
    for topic, words, weights in (
        report := sorted(read_report(spark, run.report_folder).collect())
    ):
        assert words == ",".join(row.term for row in top_terms if row.topic == topic)
        assert list(map(float, weights.split(","))) == [
            row.weight for row in top_terms if row.topic == topic
        ]
    assert [row.topic for row in report] == [0, 1, 2]
    assert all(
        part.read_text().startswith(HEADER + "\n")
        for part in Path(run.report_folder).glob("part-*.csv")
    )
    assert re.fullmatch(
        r"Pipeline duration: \d+\.\d\d seconds\n",
        Path(output, "duration.txt").read_text(),
    )


def test_topic_job_leaves_only_top_terms_in_scratch(spark, root, stop_lists, tmp_path):
    with scratch_scope(spark):
        scratch_dir = Path(
            str(create_scratch_folder(spark, "probe")).removeprefix("file:")
        ).parent
        topics_from_files(
            spark,
            root,
            stop_lists,
            str(tmp_path / "output"),
            lda=Lda(n_topics=2, iterations=1),
        )
        assert sorted(
            folder.name.rpartition("-")[0] for folder in scratch_dir.iterdir()
        ) == ["probe", "top-terms"]


def test_empty_vocabulary_raises_and_writes_no_output(spark, stop_lists, tmp_path):
    root = write_tree(
        tmp_path / "tree",
        [("texts/English/a.txt", b"the and"), ("texts/English/b.txt", b"")],
    )
    with pytest.raises(EmptyVocabularyError):
        topics_from_files(spark, root, stop_lists, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()
