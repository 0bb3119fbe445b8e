"""Jobs that build and persist features for topic model training."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeloom.operators.stop_lists import StopLists
from themeloom.operators.terms import (
    preprocess,
    build_term_bags,
    term_counts,
    explode_bags,
)
from themeloom.operators.vectors import Features, vectorize_training_counts
from themeloom.operators.vocabulary import (
    Vocabulary,
    build_vocabulary,
    index_unseen_terms,
)
from themeloom.operators.weights import document_frequency, with_tf_idf, with_idf
from themeloom.sources.committed import CommittedTable, VersionedTable
from themeloom.sources.scratch import new_scratch_path, scratch_scope
from themeloom.sources.tables import write_table
from themeloom.sources.text_tree import DEFAULT_PATTERN, import_text_tree


def tf_idf_from_files(
    spark: SparkSession,
    root: str,
    stop_lists: StopLists,
    output: str,
    pattern: str = DEFAULT_PATTERN,
) -> DataFrame:
    """Compute and return TF-IDF for a text tree, overwriting the ``idf`` and ``tf_idf`` tables in ``output``."""
    with scratch_scope(spark):
        corpus = import_text_tree(
            spark, root, new_scratch_path(spark, "corpus"), pattern
        )
        documents = preprocess(corpus, stop_lists)
        n_docs = corpus.count()
        idf = write_table(
            with_idf(document_frequency(documents), n_docs),
            f"{output}/idf",
            replace=True,
        )
        weights = with_tf_idf(term_counts(documents), idf, n_docs)
        columns = ["doc_id", "lang", "term", "tf", "df", "tfidf"]
        return write_table(weights.select(columns), f"{output}/tf_idf", replace=True)


class FeatureTables:
    """Term counts, vocabulary and vectors of a corpus, checkpointed per stage so that a long run can resume.

    Each method builds its stage and any missing upstream stages. Committed stages are reused; partially written ones
    are rebuilt. Downstream paths include the build ID of the term counts, so rebuilding the counts invalidates them.
    """

    def __init__(self, corpus: DataFrame, stop_lists: StopLists, path: str):
        self._spark = corpus.sparkSession
        self._corpus = corpus
        self._stop_lists = stop_lists
        self._path, self._counts = path, CommittedTable(
            self._spark, f"{path}/term_counts"
        )

    def term_counts(self) -> DataFrame:
        """Return ``doc_id, term, tf``. This is the only stage that reads the corpus."""
        if not self._counts.is_committed():
            bags = build_term_bags(preprocess(self._corpus, self._stop_lists)).select(
                "doc_id", "bag"
            )
            self._counts.commit(
                bags, n_docs=self._corpus.count(), build=uuid.uuid4().hex
            )
        return explode_bags(self._counts.read())

    def vocabulary(self) -> Vocabulary:
        counts = self.term_counts()
        stage = self._stage("vocabulary")
        if not stage.is_committed():
            with scratch_scope(self._spark):
                frequencies = counts.groupBy("term").agg(F.count("*").alias("df"))
                vocabulary = build_vocabulary(
                    with_idf(frequencies, self._counts.facts()["n_docs"])
                )
                stage.commit(vocabulary.terms, size=vocabulary.size)
        return Vocabulary(stage.read(), stage.facts()["size"])

    def features(self) -> Features:
        vocabulary = self.vocabulary()
        stage = self._stage("vectors")
        if not stage.is_committed():
            stage.commit(vectorize_training_counts(self.term_counts(), vocabulary))
        return Features(stage.read(), vocabulary)

    def _stage(self, name: str) -> CommittedTable:
        return CommittedTable(
            self._spark, f"{self._path}/{name}/{self._counts.facts()['build']}"
        )


class GrowingVocabulary:
    """A persisted, append-only vocabulary. Existing vectors and models stay valid as terms are added."""

    def __init__(self, spark: SparkSession, path: str):
        self._additions = VersionedTable(spark, path)

    def create(self, indexed_terms: DataFrame) -> "GrowingVocabulary":
        """Initialize the vocabulary from a ``term, term_index`` table, unless it already exists."""
        self._additions.commit_once(
            0, indexed_terms.select("term", "term_index", F.lit(False).alias("is_new"))
        )
        return self

    def extend(self, documents: DataFrame) -> int:
        """Append the documents' unseen terms and return the number added."""
        with scratch_scope(self._additions.spark):
            unseen = index_unseen_terms(documents, self.read())
            if unseen.size:
                version = self._additions.latest_version() + 1
                self._additions[version].commit(
                    unseen.terms.withColumn("is_new", F.lit(True))
                )
        return unseen.size

    def read(self) -> DataFrame:
        """Return ``term, term_index, is_new``, where ``is_new`` flags terms added after `create`."""
        return self._additions.read_all(
            "term string, term_index bigint, is_new boolean"
        )
