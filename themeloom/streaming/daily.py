"""Daily aggregates over a stream of ``doc_id, lang, text, written_at``.

Each document is counted on the UTC date of ``written_at``, however late it arrives. A watermark would drop
late data, so counts are stored in a table, where any day can still be updated, rather than in windowed state.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from themeloom.functions.numbers import utc_date
from themeloom.models.topic_model import TopicModel
from themeloom.operators.profiles import language_terms
from themeloom.operators.ranking import top_k
from themeloom.operators.stop_lists import StopLists
from themeloom.operators.terms import preprocess
from themeloom.operators.topic_usage import assign_topics
from themeloom.sources.committed import VersionedTable
from themeloom.sources.tables import CORPUS_SCHEMA, empty_table
from themeloom.streaming.feeds import deduplicate_feed, start_foreach_batch


class DailyCounts:
    """Running totals of ``measures``, grouped by ``written_on`` and the remaining columns of ``schema``.

    Each batch rewrites only the affected days, and its commit marker maps every day to its latest batch.
    Batches referenced by neither of the last two commits are deleted, provided this run wrote them.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, measures: Sequence[str]
    ):
        self._batches = VersionedTable(spark, path)
        self._nothing = empty_table(spark, schema)
        self._measures = measures

    def add(self, counts: DataFrame, days: Sequence[date], batch_id: int) -> None:
        """Add ``counts`` to the totals unless the batch is already committed. All rows must fall on ``days``."""
        batch_by_day = self._homes()
        affected_days = [day.isoformat() for day in days]
        existing = self._read(
            {day: batch_by_day[day] for day in affected_days if day in batch_by_day}
        )
        keys = [name for name in existing.columns if name not in self._measures]
        totals = (
            existing.unionByName(counts)
            .groupBy(*keys)
            .agg(*[F.sum(name).alias(name) for name in self._measures])
        )
        self._batches.commit_once(
            batch_id,
            totals,
            homes=batch_by_day | dict.fromkeys(affected_days, batch_id),
        )
        self._batches.expire(keep={batch_id, *batch_by_day.values()})

    def read(self) -> DataFrame:
        return self._read(self._homes())

    def _homes(self) -> dict[str, int]:
        versions = self._batches.versions()
        return self._batches[versions[-1]].facts()["homes"] if versions else {}

    def _read(self, batch_by_day: dict[str, int]) -> DataFrame:
        days_by_batch = defaultdict(list)
        for day, batch_id in batch_by_day.items():
            days_by_batch[batch_id].append(date.fromisoformat(day))
        batch_dfs = (
            self._batches[batch_id].read().filter(F.col("written_on").isin(days))
            for batch_id, days in days_by_batch.items()
        )
        return reduce(DataFrame.unionByName, batch_dfs, self._nothing)


class DailyJob(ABC):
    """Base job that quarantines undated documents and aggregates the rest into daily totals using `count`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_lists: StopLists,
        schema: str,
        measures: Sequence[str],
    ):
        self._folder = folder
        self._stop_lists = stop_lists
        self._undated = VersionedTable(spark, f"{folder}/undated")
        self._counts = DailyCounts(spark, f"{folder}/counts", schema, measures)

    @abstractmethod
    def count(self, documents: DataFrame) -> DataFrame:
        """Compute the counts for one batch of ``doc_id, lang, written_on, terms``."""

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(
            deduplicate_feed(feed), self._folder, self.process, interval
        )

    def process(self, corpus: DataFrame, batch_id: int) -> None:
        corpus = corpus.select(
            "doc_id", "lang", "text", utc_date("written_at").alias("written_on")
        )
        self._undated.commit_once(
            batch_id, corpus.filter(F.isnull("written_on")).drop("written_on")
        )
        dated_df = corpus.filter(F.isnotnull("written_on"))
        days = [
            row.written_on for row in dated_df.select("written_on").distinct().collect()
        ]
        self._counts.add(
            self.count(preprocess(dated_df, self._stop_lists)), days, batch_id
        )

    def counts(self) -> DataFrame:
        return self._counts.read()

    def undated(self) -> DataFrame:
        """Return the corpus of documents with a null ``written_at``."""
        return self._undated.read_all(CORPUS_SCHEMA)


class DailyTerms(DailyJob):
    """Tracks each term's document frequency and occurrence count per day and language."""

    def __init__(self, spark: SparkSession, folder: str, stop_lists: StopLists):
        schema = (
            "written_on date, lang string, term string, df bigint, occurrences bigint"
        )
        super().__init__(spark, folder, stop_lists, schema, ["df", "occurrences"])

    def count(self, documents: DataFrame) -> DataFrame:
        return language_terms(documents, "written_on")

    def most_widespread(self, n: int = 10) -> DataFrame:
        """Return the top ``n`` terms by document frequency per day and language, with their ``rank``."""
        return top_k(
            self.counts(),
            ["written_on", "lang"],
            [F.desc("df"), F.desc("occurrences"), "term"],
            n,
        )


class TopicTrends(DailyJob):
    """Counts documents per day by their most likely topic under a fixed model."""

    def __init__(self, folder: str, stop_lists: StopLists, model: TopicModel):
        schema = "written_on date, topic int, n_docs bigint"
        super().__init__(
            model.terms.sparkSession, folder, stop_lists, schema, ["n_docs"]
        )
        self._model = model

    def count(self, documents: DataFrame) -> DataFrame:
        return (
            assign_topics(documents, self._model)
            .groupBy("written_on", "topic")
            .agg(F.count("*").alias("n_docs"))
        )
