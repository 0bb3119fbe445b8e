"""Queries that incrementally update the corpus and its weights from the change log."""

from pyspark.sql import DataFrame, SparkSession

from themeloom.operators.changes import latest_changes
from themeloom.plans.upkeep import DocumentStore, WeightStore
from themeloom.queries.inputs import InputTables, select_book_columns
from themeloom.queries.sql import CHANGED_BOOKS_CTE, WEIGHTS_CTE, terms_sql


def corpus_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest upsert or delete for each path into the stored corpus and return the result."""
    inputs = InputTables(spark, data_dir)
    store = DocumentStore(spark, inputs.output_folder("corpus")).create(inputs.books)
    store.merge(latest_changes(inputs.changes))
    return select_book_columns(store.read(), "file_path", "text", "author", "change_id")


CORPUS_UPSERT_SQL = f"WITH {CHANGED_BOOKS_CTE} SELECT file_path, text, author, change_id FROM changed_books"


def tf_idf_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored term counts by tokenizing only the changed books, then recompute TF-IDF."""
    inputs = InputTables(spark, data_dir)
    store = WeightStore(
        spark, inputs.output_folder("weights"), inputs.stop_lists
    ).create(inputs.books)
    store.apply(inputs.changes)
    return select_book_columns(store.tf_idf(), "file_path", "term", "tf", "df", "tfidf")


TF_IDF_REFRESH_SQL = f"""WITH {CHANGED_BOOKS_CTE}, {terms_sql("changed_books")}, {WEIGHTS_CTE}
SELECT file_path, term, tf, df, tfidf FROM weights"""
