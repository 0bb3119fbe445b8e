"""Incremental topic model training on a document stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from themeloom.models.lda import Lda, init_topic_weights, update_topic_weights
from themeloom.models.matrix import DocumentMatrix
from themeloom.models.topic_model import TopicModel
from themeloom.operators.stop_lists import StopLists
from themeloom.operators.terms import preprocess
from themeloom.operators.vectors import vectorize
from themeloom.sources.committed import VersionedTable
from themeloom.streaming.feeds import deduplicate_feed, start_foreach_batch

ONLINE_LDA = Lda(n_topics=10, iterations=5, seed=42)


class OnlineTopicTrainer:
    """Update an LDA model with each micro-batch's term counts, using a fixed ``term, term_index`` vocabulary.

    Training runs for ``lda.iterations`` iterations per batch with a fixed document prior. The model is saved after
    every batch, and a restart resumes from the latest version. Each run retains the last two versions it writes.
    """

    def __init__(
        self,
        folder: str,
        stop_lists: StopLists,
        vocabulary: DataFrame,
        lda: Lda = ONLINE_LDA,
    ):
        self._folder = folder
        self._stop_lists = stop_lists
        self._lda = lda
        self._models = VersionedTable(vocabulary.sparkSession, f"{folder}/model")
        self._models.commit_once(
            0,
            init_topic_weights(vocabulary.select("term", "term_index"), lda),
            n_docs=0,
        )

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(
            deduplicate_feed(feed), self._folder, self.process, interval
        )

    def process(self, corpus: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if self._models[version].is_committed():
            return
        model = self.model()
        matrix = DocumentMatrix(
            vectorize(preprocess(corpus, self._stop_lists), model.vocabulary),
            model.n_topics,
        )
        terms = (
            update_topic_weights(model, matrix, self._lda)
            if matrix.n_docs
            else model.terms
        )
        self._models.commit_once(version, terms, n_docs=self.n_docs() + matrix.n_docs)
        self._models.expire(keep={version - 1, version})

    def model(self) -> TopicModel:
        return TopicModel.of(self._models.latest().read())

    def n_docs(self) -> int:
        """Return the number of documents trained on, counting only those with at least one vocabulary term."""
        return self._models.latest().facts()["n_docs"]
