"""Topic assignment and document and term ranking with a trained topic model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themeloom.functions.numbers import (
    LOG_DECIMALS,
    PROBABILITY_DECIMALS,
    array_argmax,
    rounded_sort_key,
    vector_sum,
)
from themeloom.models.topic_model import TopicModel
from themeloom.operators.lookup import lookup_join
from themeloom.operators.ranking import top_k
from themeloom.operators.terms import explode_terms
from themeloom.sources.scratch import ScratchTable

NO_TOPIC = -1


def assign_topics(documents: DataFrame, model: TopicModel) -> DataFrame:
    """Replace ``terms`` with the ``topic`` that maximizes the likelihood of the document's in-vocabulary terms.

    All documents are retained; those with no in-vocabulary terms are assigned `NO_TOPIC`.
    """
    log_probabilities = F.transform(
        model.probabilities(), lambda probability: F.log(probability)
    )
    scored_docs = _sum_over_terms(documents, model, log_probabilities)
    topic = F.coalesce(array_argmax(F.col("sums"), LOG_DECIMALS), F.lit(NO_TOPIC))
    return scored_docs.withColumn("topic", topic).drop("sums", "n_terms")


def topic_shares(assignments: DataFrame, group_col: str = "lang") -> DataFrame:
    """Return ``<group_col>, topic, n_docs, share``: the distribution of each group's documents over topics."""
    counts = assignments.groupBy(group_col, "topic").agg(F.count("*").alias("n_docs"))
    return counts.withColumn(
        "share", F.col("n_docs") / F.sum("n_docs").over(Window.partitionBy(group_col))
    )


def top_documents_per_topic(
    documents: DataFrame, model: TopicModel, n: int = 10
) -> DataFrame:
    """Return ``topic, rank, doc_id, n_terms, score``: each topic's top ``n`` documents by mean term probability.

    Out-of-vocabulary terms count toward the mean with probability zero.
    """
    doc_sums = _sum_over_terms(
        documents.select("doc_id", "terms"), model, model.probabilities()
    )
    scores = doc_sums.select(
        "doc_id", "n_terms", F.posexplode("sums").alias("topic", "sum")
    ).filter("sum > 0")
    scores = scores.withColumn("score", F.col("sum") / F.col("n_terms"))
    top_docs = top_k(
        scores,
        ["topic"],
        [rounded_sort_key(F.col("score"), PROBABILITY_DECIMALS).desc(), "doc_id"],
        n,
    )
    return top_docs.select("topic", "rank", "doc_id", "n_terms", "score")


def distinctive_terms(
    documents: DataFrame, model: TopicModel, n: int = 10, lambda_: float = 0.6
) -> DataFrame:
    """Return ``topic, rank, term, relevance``: each topic's top ``n`` terms by relevance (Sievert and Shirley, 2014).

    Relevance is ``lambda_ * ln(p) + (1 - lambda_) * ln(p / c)``, where ``p`` is the term's probability
    in the topic and ``c`` its relative frequency in the corpus. Terms absent from the corpus are excluded.
    """
    # Out-of-vocabulary terms only affect the total, so group them under null to avoid shuffling the full vocabulary.
    known_terms = model.terms.select("term", F.col("term").alias("known_term"))
    occurrences = lookup_join(
        explode_terms(documents).select("term"), known_terms, ["term"], "left"
    )
    counts = occurrences.groupBy(F.col("known_term").alias("term")).count()
    counts_table = ScratchTable(counts, "term-usage", total=F.sum("count"))

    probability = F.col("probability")
    corpus_share = F.col("count") / (counts_table.metrics["total"] or 1)
    relevance = lambda_ * F.log(probability) + (1 - lambda_) * F.log(
        probability / corpus_share
    )
    topic_terms = (
        model.matrix()
        .join(counts_table.rows, "term")
        .withColumn("relevance", relevance)
    )
    top_terms = top_k(
        topic_terms,
        ["topic"],
        [rounded_sort_key(F.col("relevance"), LOG_DECIMALS).desc(), "term"],
        n,
    )
    return top_terms.select("topic", "rank", "term", "relevance")


def _sum_over_terms(
    documents: DataFrame, model: TopicModel, values: Column
) -> DataFrame:
    """Replace ``terms`` with ``n_terms`` and the per-topic ``sums`` of ``values`` (null if no term is in the model)."""
    group_cols = [name for name in documents.columns if name != "terms"]
    term_values = model.terms.select("term", values.alias("values"))
    occurrences = lookup_join(
        explode_terms(documents, keep_termless=True), term_values, ["term"], "left"
    )
    return occurrences.groupBy(*group_cols).agg(
        F.count("term").alias("n_terms"),
        vector_sum(F.col("values"), model.n_topics).alias("sums"),
    )
