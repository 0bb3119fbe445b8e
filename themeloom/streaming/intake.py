"""Streaming ingestion jobs that transform each micro-batch and append the result to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from themeloom.operators.keywords import top_keywords
from themeloom.operators.stop_lists import StopLists
from themeloom.operators.terms import preprocess, term_counts
from themeloom.operators.weights import score_documents
from themeloom.sources.committed import VersionedTable
from themeloom.sources.reports import (
    BAD_RECORD_SCHEMA,
    PART_FILE_GLOB,
    RECORD_SCHEMA,
    bad_records,
    get_valid_records,
    report_lines,
)
from themeloom.sources.scratch import materialize
from themeloom.sources.text_tree import DEFAULT_PATTERN, corpus_from_files
from themeloom.streaming.feeds import deduplicate_feed, start_foreach_batch
from themeloom.streaming.trees import watch_files


class FileIngestor:
    """Watches a directory tree of text files and appends the term counts of every new file."""

    def __init__(self, spark: SparkSession, folder: str, stop_lists: StopLists):
        self._spark = spark
        self._folder = folder
        self._stop_lists = stop_lists
        self._counts = VersionedTable(spark, f"{folder}/term_counts")

    def start(
        self, root: str, pattern: str = DEFAULT_PATTERN, interval: str | None = None
    ) -> StreamingQuery:
        return watch_files(
            self._spark, root, pattern, self._folder, self.process, interval
        )

    def process(self, files: DataFrame, batch_id: int) -> None:
        self._counts.commit_once(
            batch_id,
            term_counts(preprocess(corpus_from_files(files), self._stop_lists)),
        )

    def term_counts(self) -> DataFrame:
        return self._counts.read_all(
            "doc_id string, lang string, term string, tf bigint"
        )


class KeywordTagger:
    """Tags incoming documents with their top ``n`` terms by TF-IDF, using a static ``term, idf`` table."""

    def __init__(self, folder: str, stop_lists: StopLists, idf: DataFrame, n: int = 5):
        self._folder = folder
        self._stop_lists = stop_lists
        self._idf = idf
        self._n = n
        self._keywords = VersionedTable(idf.sparkSession, f"{folder}/keywords")

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(
            deduplicate_feed(feed), self._folder, self.process, interval
        )

    def process(self, corpus: DataFrame, batch_id: int) -> None:
        keywords = top_keywords(
            score_documents(preprocess(corpus, self._stop_lists), self._idf), self._n
        )
        self._keywords.commit_once(
            batch_id, keywords.select("doc_id", "rank", "term", "tfidf")
        )

    def keywords(self) -> DataFrame:
        return self._keywords.read_all(
            "doc_id string, rank int, term string, tfidf double"
        )


class ReportCollector:
    """Watches result directories and appends records from each new part file, without waiting for ``_SUCCESS``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._records = VersionedTable(spark, f"{folder}/records")
        self._bad_records = VersionedTable(spark, f"{folder}/bad_records")

    def start(
        self, root: str, dir_glob: str = "*", interval: str | None = None
    ) -> StreamingQuery:
        return watch_files(
            self._spark,
            root,
            f"{dir_glob}/{PART_FILE_GLOB}",
            self._folder,
            self.process,
            interval,
        )

    def process(self, files: DataFrame, batch_id: int) -> None:
        lines = materialize(report_lines(files), "report-lines")
        self._bad_records.commit_once(batch_id, bad_records(lines))
        self._records.commit_once(batch_id, get_valid_records(lines))

    def records(self) -> DataFrame:
        return self._records.read_all(RECORD_SCHEMA)

    def bad_records(self) -> DataFrame:
        return self._bad_records.read_all(BAD_RECORD_SCHEMA)
