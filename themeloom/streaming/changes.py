"""Change data capture (CDC) jobs. The stores ignore duplicate and stale changes, so replays are idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from themeloom.operators.changes import latest_changes
from themeloom.operators.stop_lists import StopLists
from themeloom.operators.terms import preprocess
from themeloom.plans.upkeep import DocumentStore, WeightStore
from themeloom.streaming.feeds import start_foreach_batch


class StreamingDocuments:
    """Incrementally updates a preprocessed corpus. ``corpus`` is read only if ``folder`` has no existing store."""

    def __init__(self, corpus: DataFrame, folder: str, stop_lists: StopLists):
        self._folder = folder
        self._stop_lists = stop_lists
        documents = preprocess(corpus.select("doc_id", "lang", "text"), stop_lists)
        self._store = DocumentStore(corpus.sparkSession, f"{folder}/documents").create(
            documents
        )

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(changes, self._folder, self.process, interval)

    def process(self, changes: DataFrame, batch_id: int) -> None:
        self._store.merge(preprocess(latest_changes(changes), self._stop_lists))

    def documents(self) -> DataFrame:
        """Return ``doc_id, lang, terms, change_id`` for documents that have not been deleted."""
        return self._store.read()


class StreamingIdf:
    """Incrementally updates document frequencies. ``corpus`` is read only if ``folder`` has no existing store."""

    def __init__(self, corpus: DataFrame, folder: str, stop_lists: StopLists):
        self._folder = folder
        self._store = WeightStore(
            corpus.sparkSession, f"{folder}/weights", stop_lists
        ).create(corpus)

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(changes, self._folder, self.process, interval)

    def process(self, changes: DataFrame, batch_id: int) -> None:
        self._store.apply(changes)

    def idf(self) -> DataFrame:
        """Return ``term, df, n_docs, idf`` as of the last completed batch."""
        return self._store.idf()
