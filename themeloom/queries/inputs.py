"""Load input tables and convert them to the schemas that operators expect."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from themeloom.models.topic_model import TopicModel
from themeloom.operators.stop_lists import StopLists
from themeloom.operators.terms import preprocess
from themeloom.sources.scratch import new_scratch_path
from themeloom.sources.tables import corpus_from_paths, read_table

SAVED_TOPIC_KEYS = ("run_id", "topic")

_BOOK_COLUMN_ALIASES = {
    "doc_id": "file_path",
    "doc_ids": "file_paths",
    "related_id": "related_path",
    "n_docs": "n_books",
    "n_single_doc": "n_single_book",
}

_output_root: ContextVar[str | None] = ContextVar("output_root", default=None)


@contextmanager
def outputs_in(folder: str) -> Iterator[None]:
    """Use the new directory ``folder`` as the output root for one query's models, reports and tables."""
    token = _output_root.set(folder)
    try:
        yield
    finally:
        _output_root.reset(token)


class InputTables:
    """Lazily loaded input tables under ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def table(self, name: str, spread_by: Sequence[str] = ()) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, spread_by)

    def output_folder(self, label: str) -> str:
        """Return a path under the `outputs_in` root, or else a scratch path that lasts until the application ends."""
        root = _output_root.get()
        return f"{root}/{label}" if root else new_scratch_path(self.spark, label)

    @cached_property
    def stop_lists(self) -> StopLists:
        return StopLists(self.table("stop_words"))

    @cached_property
    def books(self) -> DataFrame:
        return corpus_from_paths(self.table("books", spread_by=["file_path"]))

    @cached_property
    def book_terms(self) -> DataFrame:
        return preprocess(self.books.drop("author"), self.stop_lists)

    @cached_property
    def new_books(self) -> DataFrame:
        """The new books, deduplicated by file path because a book may be delivered more than once."""
        raw_books = self.table("new_books", spread_by=["file_path"]).select(
            "file_path", "text"
        )
        return corpus_from_paths(raw_books.dropDuplicates(["file_path"]))

    @cached_property
    def new_book_terms(self) -> DataFrame:
        return preprocess(self.new_books, self.stop_lists)

    @cached_property
    def changes(self) -> DataFrame:
        return corpus_from_paths(self.table("book_changes").drop("received_at"))

    @cached_property
    def saved_model(self) -> TopicModel:
        return TopicModel.of(self.table("saved_model"))

    @cached_property
    def saved_topics(self) -> DataFrame:
        return self.table("saved_topics", spread_by=SAVED_TOPIC_KEYS).dropDuplicates(
            list(SAVED_TOPIC_KEYS)
        )


def select_book_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Apply the book column aliases (e.g. ``doc_id`` to ``file_path``), then select ``columns``."""
    return df.withColumnsRenamed(_BOOK_COLUMN_ALIASES).select(*columns)
