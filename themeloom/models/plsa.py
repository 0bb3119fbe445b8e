"""PLSA expectation maximization (EM) on term counts (Hofmann, 1999), initialized from an existing topic model.

The algorithm is deterministic, so topic indices are preserved and results are exactly reproducible. Every
document starts with a uniform topic distribution, and out-of-vocabulary terms are ignored.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeloom.models.block import Allocation, Block
from themeloom.models.matrix import DocumentMatrix, TermSums
from themeloom.models.topic_model import TopicModel
from themeloom.operators.vectors import vectorize
from themeloom.operators.vocabulary import Vocabulary


def fold_in(documents: DataFrame, model: TopicModel, iterations: int = 20) -> DataFrame:
    """Infer each document's topic distribution with the topics held fixed. Returns ``doc_id, topic, share``."""

    def infer_shares(block: Block, topics: np.ndarray, _) -> dict[str, np.ndarray]:
        allocation = Allocation(block, topics)
        shares = _init_uniform_shares(block, topics)
        for _ in range(iterations):
            shares = _normalize_rows(allocation.per_document(shares))
        return {"shares": shares}

    matrix, topics = _prepare_inputs(documents, model)
    distributions = matrix.document_table(infer_shares, topics, "shares array<double>")
    return distributions.select(
        "doc_id", F.posexplode("shares").alias("topic", "share")
    )


def refine(
    documents: DataFrame,
    model: TopicModel,
    iterations: int = 10,
    smoothing: float = 0.1,
) -> TopicModel:
    """Return the model after ``iterations`` EM updates of both the topics and the document-topic distributions.

    A term's new weight in a topic is its expected count in that topic plus ``smoothing``.
    """
    if iterations < 1:
        raise ValueError(f"refining needs at least one iteration, got {iterations}")
    prior_total = smoothing * model.n_terms

    def run_em_step(
        is_first: bool, block: Block, term_sums: np.ndarray, shares: np.ndarray | None
    ):
        if is_first:
            allocation = Allocation(block, term_sums)
            shares = _init_uniform_shares(block, term_sums)
        else:
            allocation = Allocation(block, term_sums + smoothing)
            shares = shares / (block.totals(term_sums) + prior_total)
        expected_counts = allocation.per_document(shares)
        return allocation.per_term(shares, expected_counts), _normalize_rows(
            expected_counts
        )

    matrix, term_sums = _prepare_inputs(documents, model)
    with matrix:
        steps = [
            partial(run_em_step, iteration == 0) for iteration in range(iterations)
        ]
        term_sums = matrix.iterate(
            steps,
            term_sums,
            summarize=lambda keys, counts: counts[keys < 0].sum(axis=0),
        )
    totals = prior_total + (
        term_sums.summary() if matrix.n_docs else np.zeros(model.n_topics)
    )
    topic_counts = F.coalesce("weights", F.array_repeat(F.lit(0.0), model.n_topics))
    weights = F.transform(topic_counts, lambda count: count + smoothing)
    terms = model.terms.join(matrix.term_table(term_sums), "term_index", "left")
    terms = terms.select("term", "term_index", weights.alias("topic_weights"))
    return TopicModel(terms, model.n_terms, tuple(totals.tolist()))


def _prepare_inputs(
    documents: DataFrame, model: TopicModel
) -> tuple[DocumentMatrix, TermSums]:
    vocabulary = Vocabulary(model.terms.select("term", "term_index"), model.n_terms)
    matrix = DocumentMatrix(vectorize(documents, vocabulary), model.n_topics)
    return matrix, matrix.load(
        model.terms.select("term_index", model.probabilities().alias("weights"))
    )


def _init_uniform_shares(block: Block, topics: np.ndarray) -> np.ndarray:
    return _normalize_rows(np.ones((block.n_docs, topics.shape[1])))


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=1, keepdims=True)
