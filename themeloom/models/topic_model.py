"""A DataFrame-backed topic model, either newly trained or loaded from storage."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themeloom.operators.ranking import top_k
from themeloom.operators.vocabulary import Vocabulary
from themeloom.sources.scratch import materialize


@dataclass(frozen=True)
class TopicModel:
    """A topic model whose ``terms`` table has ``term, term_index, topic_weights``, one positive raw weight per topic.

    A term's probability in a topic is its weight divided by the topic's entry in ``totals``.
    ``doc_priors`` is the document-topic Dirichlet prior used in training, if known.
    """

    terms: DataFrame
    n_terms: int
    totals: tuple[float, ...]
    doc_priors: tuple[float, ...] = ()

    @classmethod
    def of(cls, terms: DataFrame) -> "TopicModel":
        """Build a model from a stored table. Raises ``ValueError`` if it is empty or weight array lengths differ."""
        weights = terms.select(F.posexplode("topic_weights").alias("topic", "weight"))
        topics = (
            weights.groupBy("topic")
            .agg(F.sum("weight").alias("total"), F.count("*").alias("n"))
            .collect()
        )
        if len({topic.n for topic in topics}) != 1:
            raise ValueError(
                "a topic model needs terms, each with one weight for every topic"
            )
        return cls(terms, topics[0].n, tuple(topic.total for topic in sorted(topics)))

    def stored(self) -> "TopicModel":
        """Return a copy with ``terms`` materialized, for callers that read it several times."""
        return replace(self, terms=materialize(self.terms, "model"))

    @property
    def n_topics(self) -> int:
        return len(self.totals)

    @property
    def vocabulary(self) -> Vocabulary:
        """The model's vocabulary, including the training IDF if available."""
        return Vocabulary(self.terms.drop("topic_weights"), self.n_terms)

    def probabilities(self) -> Column:
        """Return an array column with the per-topic probabilities of each row of ``terms``."""
        return F.array(
            *[
                F.col("topic_weights")[topic] / total
                for topic, total in enumerate(self.totals)
            ]
        )

    def matrix(self) -> DataFrame:
        """Return one row per ``topic`` and term, with its ``raw_weight`` and ``probability``."""
        exploded = self.terms.select(
            "*", F.posexplode("topic_weights").alias("topic", "raw_weight")
        )
        total = F.lit(list(self.totals))[F.col("topic")]
        return exploded.drop("topic_weights").withColumn(
            "probability", F.col("raw_weight") / total
        )

    def top_terms(self, n: int = 10) -> DataFrame:
        """Return each topic's ``n`` most probable terms as ``topic, rank, term_index, term, weight``.

        ``weight`` is a probability over the whole vocabulary. Ties are broken by ascending term index.
        """
        ranked = top_k(
            self.matrix(), ["topic"], [F.desc("raw_weight"), "term_index"], n
        )
        return ranked.select(
            "topic", "rank", "term_index", "term", F.col("probability").alias("weight")
        )
