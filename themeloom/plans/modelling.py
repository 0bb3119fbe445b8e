"""Jobs that save, load, apply and compare topic models."""

from collections.abc import Sequence
from dataclasses import asdict, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from themeloom.functions.numbers import array_argmax, vector_sum
from themeloom.models.lda import Lda, LdaRun, score_vectors
from themeloom.models.matrix import DocumentMatrix
from themeloom.models.topic_model import TopicModel
from themeloom.operators.descriptions import aggregate_descriptions
from themeloom.operators.lookup import lookup_join
from themeloom.operators.ranking import number_rows, top_k
from themeloom.operators.stop_lists import StopLists
from themeloom.operators.terms import preprocess, materialize_bags
from themeloom.operators.vectors import Features, vectorize, vectorize_bags
from themeloom.operators.weights import idf_per_group
from themeloom.sources.committed import CommittedTable
from themeloom.sources.scratch import ScratchTable, materialize, scratch_scope
from themeloom.sources.tables import write_table

_MODEL_TABLE = "topic_model"


def save_model(model: TopicModel, path: str, lda: Lda | None = None) -> None:
    """Save a model as a single table, so that its weights, vocabulary and IDF stay consistent."""
    table = CommittedTable(model.terms.sparkSession, f"{path}/{_MODEL_TABLE}")
    metadata = {
        "n_terms": model.n_terms,
        "totals": model.totals,
        "doc_priors": model.doc_priors,
    }
    table.commit(model.terms, **metadata, settings=lda and asdict(lda))


def load_model(spark: SparkSession, path: str) -> TopicModel:
    """Load a model written by `save_model`. Raises ``FileNotFoundError`` if the write was not committed."""
    table = CommittedTable(spark, f"{path}/{_MODEL_TABLE}")
    metadata = table.facts()
    return TopicModel(
        table.read(),
        metadata["n_terms"],
        tuple(metadata["totals"]),
        tuple(metadata.get("doc_priors", ())),
    )


def apply_saved_model(
    corpus: DataFrame, stop_lists: StopLists, model_path: str, output: str
) -> DataFrame:
    """Score a corpus, write ``doc_id, topic, n_known, share`` to a new table at ``output``, and return it.

    Documents use the same weighting as in training. ``n_known`` is the number of distinct in-vocabulary
    terms in the document. Documents with zero total weight are excluded.
    """
    model = load_model(corpus.sparkSession, model_path)
    with scratch_scope(corpus.sparkSession):
        scores = score_vectors(
            vectorize(preprocess(corpus, stop_lists), model.vocabulary), model
        )
        shares = scores.filter(F.col("weight") > 0).select(
            "*", F.posexplode("shares").alias("topic", "share")
        )
        return write_table(
            shares.select(
                "doc_id", "topic", F.col("n_entries").alias("n_known"), "share"
            ),
            output,
        )


def topics_per_language(
    documents: DataFrame, lda: Lda, n_terms: int = 10, min_docs: int = 10
) -> DataFrame:
    """Train one model per language, each with its own IDF, and return ``lang, topic, rank, term, weight, n_docs``.

    Term indices are disjoint across languages, so all models train in the same passes and a large language
    can span as many tasks as needed. Languages with fewer than ``min_docs`` documents are excluded.
    """
    bags, _ = materialize_bags(documents.select("doc_id", "lang", "terms"))
    idf = idf_per_group(
        bags.select("lang", F.col("bag.term").alias("terms")), "lang", min_docs
    )
    terms, _ = number_rows(idf, ["term", "lang"], "term_index")
    language_stats = terms.groupBy("lang").agg(
        F.min("term_index").alias("corpus"),
        F.count("*").alias("vocabulary_size"),
        F.sum("df").alias("n_entries"),
    )
    languages = ScratchTable(language_stats, "languages", n_entries=F.sum("n_entries"))
    term_lookup = terms.select("lang", "term", "term_index", "df", "idf")
    tf_idf_vectors = vectorize_bags(
        bags, term_lookup, F.col("tf") * F.col("idf"), "lang"
    )
    vectors = lookup_join(tf_idf_vectors, languages.rows, ["lang"])

    run = LdaRun(
        DocumentMatrix(vectors, lda.n_topics, languages.metrics["n_entries"] or 0),
        [lda],
    )
    model = materialize(terms.join(run.term_weights(), "term_index"), "model")
    totals = model.groupBy("lang").agg(
        vector_sum(F.col("topic_weights"), lda.n_topics).alias("totals")
    )
    term_weights = model.select(
        "lang",
        "term",
        "n_docs",
        F.posexplode("topic_weights").alias("topic", "raw_weight"),
    )
    top_terms = lookup_join(
        top_k(term_weights, ["lang", "topic"], [F.desc("raw_weight"), "term"], n_terms),
        totals,
        ["lang"],
    )
    weight = F.col("raw_weight") / F.col("totals")[F.col("topic")]
    return top_terms.select(
        "lang", "topic", "rank", "term", weight.alias("weight"), "n_docs"
    )


def compare_topic_counts(
    features: Features, held_out: DataFrame, topic_counts: Sequence[int], lda: Lda
) -> DataFrame:
    """Train one model per topic count and return ``n_topics, vocabulary_size, test_weight, log_perplexity, is_best``.

    ``log_perplexity`` is the negative weighted mean log-probability of the in-vocabulary terms in ``held_out``,
    under each document's inferred topic mixture. Lower is better; ties go to the model with fewer topics.
    """
    model_sizes = sorted(set(topic_counts))
    run = LdaRun.on(
        features, [replace(lda, n_topics=n_topics) for n_topics in model_sizes]
    )
    models = run.model(features.vocabulary).stored()
    scores = score_vectors(
        vectorize(held_out, features.vocabulary), models, model_sizes
    )
    totals = scores.agg(
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("test_weight"),
        vector_sum(F.col("log_likelihoods"), len(model_sizes)).alias("log_likelihoods"),
    )
    model_scores = totals.select(
        "*", F.posexplode(F.lit(model_sizes)).alias("model", "n_topics")
    )
    return model_scores.select(
        "n_topics",
        F.lit(features.vocabulary.size).cast("bigint").alias("vocabulary_size"),
        "test_weight",
        F.try_divide(-F.col("log_likelihoods")[F.col("model")], "test_weight").alias(
            "log_perplexity"
        ),
        F.col("model")
        .eqNullSafe(array_argmax(F.col("log_likelihoods")))
        .alias("is_best"),
    )


def compare_seeds(
    features: Features,
    seeds: Sequence[int],
    lda: Lda,
    min_similarity: float = 0.6,
    n_terms: int = 10,
) -> DataFrame:
    """Train one model per seed and report which topics are stable across random initializations.

    Returns ``seed, topic, top_terms, corpus_share, similarity, n_recurrences, is_stable``. Each topic is
    matched with the closest topic of every other run by the Bhattacharyya coefficient (0 to 1) of their full,
    unsmoothed term distributions. ``similarity`` is the mean over those runs,
    ``n_recurrences`` counts the runs that reach ``min_similarity``, and a topic is stable if all do.
    A topic that no document uses has zero similarity to every other topic.
    """
    if len(set(seeds)) != len(seeds) or len(seeds) < 2:
        raise ValueError(
            f"comparing runs needs at least two different seeds, got {seeds}"
        )
    runs = LdaRun.on(features, [replace(lda, seed=seed) for seed in seeds])
    overlaps = runs.overlaps()
    topic_totals = np.maximum(overlaps.diagonal(), 1e-300)
    coefficients = overlaps / np.sqrt(topic_totals) / np.sqrt(topic_totals)[:, None]
    max_similarity = coefficients.reshape(
        len(seeds), lda.n_topics, len(seeds), lda.n_topics
    ).max(axis=3)
    cross_run_similarity = np.concatenate(
        [np.delete(scores, run, axis=1) for run, scores in enumerate(max_similarity)]
    )

    def lookup_by_topic(values: np.ndarray) -> Column:
        return F.lit(values.tolist())[F.col("topic")]

    n_recurrences = lookup_by_topic(
        (cross_run_similarity >= min_similarity).sum(axis=1)
    )
    return aggregate_descriptions(runs.top_terms(features.vocabulary, n_terms)).select(
        lookup_by_topic(np.repeat(seeds, lda.n_topics)).alias("seed"),
        (F.col("topic") % lda.n_topics).alias("topic"),
        F.col("term_words").alias("top_terms"),
        lookup_by_topic(topic_totals / topic_totals.sum() * len(seeds)).alias(
            "corpus_share"
        ),
        lookup_by_topic(cross_run_similarity.mean(axis=1).clip(max=1)).alias(
            "similarity"
        ),
        n_recurrences.alias("n_recurrences"),
        (n_recurrences == len(seeds) - 1).alias("is_stable"),
    )
