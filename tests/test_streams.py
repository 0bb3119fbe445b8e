"""Tests that streaming jobs keep exactly-once semantics across failures and restarts."""

import os
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import brute_force
from tests.awkward_library import NEW_BOOKS, RAW_FILES, REPORT_FILES
from tests.helpers import (
    Stop,
    assert_same_rows,
    create_df,
    fail_before_commit,
    build_topic_matrix,
    write_result_folders,
    write_tree,
)
from themeloom.operators.keywords import top_keywords
from themeloom.operators.profiles import language_terms
from themeloom.operators.terms import preprocess
from themeloom.operators.topic_usage import assign_topics
from themeloom.operators.weights import score_documents
from themeloom.queries.inputs import InputTables
from themeloom.queries.upkeep import corpus_upsert
from themeloom.queries.weighting import inverse_document_frequency
from themeloom.sources.scratch import materialize
from themeloom.sources.tables import corpus_from_paths
from themeloom.streaming.changes import StreamingDocuments, StreamingIdf
from themeloom.streaming.daily import DailyTerms, TopicTrends
from themeloom.streaming.feeds import read_feed
from themeloom.streaming.intake import FileIngestor, KeywordTagger, ReportCollector
from themeloom.streaming.training import OnlineTopicTrainer


@pytest.fixture
def library(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def run_with_failures(job_factory, write_batch, last_table: str):
    """Run a streaming job over two input batches with injected failures and return the job.

    The second batch fails twice: just before ``last_table`` is committed, and again after all its
    tables are written but before Spark checkpoints the batch. Each start uses a new job instance.
    """
    job_factory().start(write_batch(0)).awaitTermination()
    source = write_batch(1)
    job = job_factory()
    with fail_before_commit(last_table), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        job.start(source).awaitTermination()

    job = job_factory()
    process = job_factory().process

    def process_then_fail(batch_df, batch_id):
        process(batch_df, batch_id)
        raise Stop

    with patch.object(job, "process", process_then_fail), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        job.start(source).awaitTermination()
    job = job_factory()
    job.start(source).awaitTermination()
    return job


def make_interleaved_delivery(library: InputTables, table: str, input_dir: Path):
    """Return a batch writer that splits a table into even and odd rows, separating duplicates and reordering events."""
    rows = pq.read_table(f"{library.data_dir}/{table}.parquet")
    input_dir.mkdir()

    def write_batch(batch_id: int):
        pq.write_table(
            rows.take(list(range(batch_id, len(rows), 2))),
            input_dir / f"{batch_id}.parquet",
        )
        return read_feed(library.spark, str(input_dir), table)

    return write_batch


def new_book_terms_with_dates(library: InputTables):
    dates = {
        (path, written_at.date()) for path, _, written_at, _ in NEW_BOOKS if written_at
    }
    return library.new_book_terms.join(
        create_df(library.spark, dates, "doc_id string, written_on date"), "doc_id"
    )


def test_ingests_all_files_regardless_of_mtime(spark, library, folder, tmp_path):
    def write_batch(batch_id: int) -> str:
        root = write_tree(tmp_path / "tree", RAW_FILES[batch_id::2])
        for path, _ in RAW_FILES[1::2] if batch_id else []:
            os.utime(Path(root, path), (1, 1))
        return root

    job = run_with_failures(
        lambda: FileIngestor(spark, folder, library.stop_lists),
        write_batch,
        "term_counts",
    )
    weights = brute_force.Corpus.of_texts(
        brute_force.expected_texts(RAW_FILES), library.data_dir
    ).weights()
    expected = [
        (path, brute_force.language(path), term, tf) for path, term, tf, *_ in weights
    ]
    assert_same_rows(job.term_counts(), expected)


def test_ingests_files_added_during_downtime_or_while_running(
    spark, library, folder, tmp_path
):
    def write_file(name: str) -> str:
        return write_tree(
            tmp_path / "tree", [(f"texts/English/{name}.txt", name.encode())]
        )

    job = FileIngestor(spark, folder, library.stop_lists)
    with fail_before_commit("term_counts"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        job.start(write_file("first")).awaitTermination()
    job.start(write_file("second")).awaitTermination()
    assert_same_rows(job.term_counts().select("term"), [("first",), ("second",)])

    query = job.start(write_file("second"), interval="1 second")
    try:
        Path(write_file(".third"), "texts/English/.third.txt").rename(
            tmp_path / "tree/texts/English/third.txt"
        )
        assert any(
            query.awaitTermination(1) or job.term_counts().count() == 3
            for _ in range(60)
        )
    finally:
        query.stop()
    assert_same_rows(
        job.term_counts().select("term"), [("first",), ("second",), (".third",)]
    )


def test_report_parts_are_collected_exactly_once(spark, folder, tmp_path):
    def write_batch(batch_id: int) -> str:
        return write_result_folders(tmp_path / "results", REPORT_FILES[batch_id::2])

    assert ReportCollector(spark, folder).records().collect() == []
    job = run_with_failures(
        lambda: ReportCollector(spark, folder), write_batch, "records"
    )
    valid_records, bad_records = brute_force.parse_report_records(REPORT_FILES)
    assert_same_rows(job.records(), valid_records)
    assert_same_rows(
        job.bad_records().select("folder", "file_name", "line"), bad_records
    )


def test_each_book_is_tagged_exactly_once(spark, library, folder, tmp_path):
    idf = materialize(inverse_document_frequency(spark, library.data_dir), "idf")
    write_batch = make_interleaved_delivery(library, "new_books", tmp_path / "inbox")
    job = run_with_failures(
        lambda: KeywordTagger(folder, library.stop_lists, idf, n=2),
        write_batch,
        "keywords",
    )
    expected = top_keywords(score_documents(library.new_book_terms, idf), 2)
    assert_same_rows(job.keywords(), expected.select("doc_id", "rank", "term", "tfidf"))


def test_streaming_documents_match_batch_upsert(spark, library, folder, tmp_path):
    write_batch = make_interleaved_delivery(library, "book_changes", tmp_path / "inbox")
    job = run_with_failures(
        lambda: StreamingDocuments(library.books, folder, library.stop_lists),
        write_batch,
        "manifests",
    )
    expected = preprocess(
        corpus_from_paths(corpus_upsert(spark, library.data_dir)), library.stop_lists
    )
    assert_same_rows(
        job.documents(), expected.select("doc_id", "lang", "terms", "change_id")
    )


def test_streaming_idf_matches_full_recompute(spark, library, folder, tmp_path):
    write_batch = make_interleaved_delivery(library, "book_changes", tmp_path / "inbox")
    job = run_with_failures(
        lambda: StreamingIdf(library.books, folder, library.stop_lists),
        write_batch,
        "manifests",
    )
    texts = dict(
        corpus_upsert(spark, library.data_dir).select("file_path", "text").collect()
    )
    reference = brute_force.Corpus.of_texts(texts, library.data_dir)
    assert_same_rows(
        job.idf(),
        [
            (term, df, len(texts), reference.idf[term])
            for term, df in reference.df.items()
        ],
    )


def test_late_arriving_books_are_counted_by_event_date(
    spark, library, folder, tmp_path
):
    write_batch = make_interleaved_delivery(library, "new_books", tmp_path / "inbox")
    job = run_with_failures(
        lambda: DailyTerms(spark, folder, library.stop_lists), write_batch, "counts"
    )
    assert_same_rows(
        job.counts(), language_terms(new_book_terms_with_dates(library), "written_on")
    )
    assert [row.doc_id for row in job.undated().collect()] == [
        "texts/Russian/undated.txt"
    ]
    first_day = job.most_widespread(1).filter(
        "written_on = DATE '2025-03-01' AND lang = 'English'"
    )
    assert_same_rows(first_day.select("term", "df", "occurrences"), [("cat", 2, 3)])


def test_topic_trends_count_each_dated_book_exactly_once(library, folder, tmp_path):
    write_batch = make_interleaved_delivery(library, "new_books", tmp_path / "inbox")
    job = run_with_failures(
        lambda: TopicTrends(folder, library.stop_lists, library.saved_model),
        write_batch,
        "counts",
    )
    assignments = assign_topics(new_book_terms_with_dates(library), library.saved_model)
    assert_same_rows(job.counts(), assignments.groupBy("written_on", "topic").count())


def test_online_trainer_processes_each_book_exactly_once(
    spark, small_dir, folder, tmp_path
):
    library = InputTables(spark, small_dir)
    write_batch = make_interleaved_delivery(library, "new_books", tmp_path / "inbox")
    vocabulary = library.table("saved_model")
    job = run_with_failures(
        lambda: OnlineTopicTrainer(folder, library.stop_lists, vocabulary),
        write_batch,
        "model",
    )
    terms, _ = brute_force.saved_topics(small_dir)
    counts = brute_force.books(small_dir, "new_books").count_matrix(terms)
    counts = counts[counts.sum(axis=1) > 0]
    assert job.n_docs() == len(counts)
    assert sum(job.model().totals) - len(terms) == pytest.approx(counts.sum(), abs=1)
    topics = build_topic_matrix(job.model().matrix(), terms, min_distance=0.02)
    log_likelihood = (
        counts
        * np.log(brute_force.infer_topic_distributions(counts, topics, 20) @ topics)
    ).sum()
    assert log_likelihood > -counts.sum() * np.log(len(terms))


def test_online_trainer_skips_out_of_vocabulary_batches(library, folder):
    job = OnlineTopicTrainer(folder, library.stop_lists, library.table("saved_model"))
    oov_books = library.new_books.withColumn("text", F.lit("okapi"))
    for batch_id, batch_df in enumerate([oov_books, library.new_books, oov_books]):
        job.process(batch_df, batch_id)
    assert job.n_docs() == 4
    assert sum(job.model().totals) - job.model().n_terms == pytest.approx(11, abs=0.1)
    assert len(list(Path(folder, "model").iterdir())) == 2


def test_single_book_first_batch_does_not_degrade_model_fit(
    spark, medium_dir, tmp_path
):
    library = InputTables(spark, medium_dir)
    terms = brute_force.saved_topics(medium_dir)[0]
    books = brute_force.books(medium_dir, "new_books")
    counts = books.count_matrix(terms)
    is_first = F.col("doc_id") == books.ids[np.flatnonzero(counts.sum(axis=1) > 20)[0]]

    def train_and_score(name: str, *batches) -> float:
        job = OnlineTopicTrainer(
            str(tmp_path / name), library.stop_lists, library.table("saved_model")
        )
        for batch_id, batch_df in enumerate(batches):
            job.process(batch_df, batch_id)
        return brute_force.likelihood_gain(
            counts, build_topic_matrix(job.model().matrix(), terms)
        )

    single_batch_gain = train_and_score("at once", library.new_books)
    two_batch_gain = train_and_score(
        "one first",
        library.new_books.filter(is_first),
        library.new_books.filter(~is_first),
    )
    assert single_batch_gain > 0.8 and two_batch_gain == pytest.approx(
        single_batch_gain, abs=0.05
    )
