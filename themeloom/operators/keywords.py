"""Keyword extraction for documents and groups of documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeloom.functions.numbers import WEIGHT_DECIMALS, rounded_sort_key, compute_idf
from themeloom.operators.lookup import lookup_join
from themeloom.operators.profiles import language_terms, with_language_doc_count
from themeloom.operators.ranking import top_k
from themeloom.operators.stop_lists import StopLists
from themeloom.operators.terms import term_counts, tokenize
from themeloom.operators.weights import with_tf_idf
from themeloom.sources.scratch import materialize


def top_keywords(
    weights: DataFrame, n: int = 10, per: str = "doc_id", weight: str = "tfidf"
) -> DataFrame:
    """Return the top ``n`` terms by weight in each ``per`` group, with their ``rank``. Ties are broken by term."""
    return top_k(
        weights,
        [per],
        [rounded_sort_key(F.col(weight), WEIGHT_DECIMALS).desc(), "term"],
        n,
    )


def language_keywords(documents: DataFrame, n: int = 20) -> DataFrame:
    """Return each language's top ``n`` terms by total TF-IDF as ``lang, rank, term, n_docs, total_tfidf``.

    IDF is computed across all languages, so these are the terms that will dominate each language's topics.
    """
    term_stats = materialize(language_terms(documents), "language-terms")
    frequencies = _sum_document_frequencies(term_stats)
    totals = lookup_join(
        term_stats.withColumnRenamed("df", "n_docs"), frequencies, ["term"]
    ).withColumn(
        "total_tfidf",
        F.col("occurrences") * compute_idf(F.col("df"), documents.count()),
    )
    ranked = top_keywords(totals, n, per="lang", weight="total_tfidf")
    return ranked.select("lang", "rank", "term", "n_docs", "total_tfidf")


def keywords_without_stop_lists(
    corpus: DataFrame, n: int = 10, max_df_ratio: float = 0.5
) -> DataFrame:
    """Extract keywords from a corpus without stop lists, inferring stop words from document frequency.

    A token is a stop word in a language if it appears in more than ``max_df_ratio`` of that language's documents.
    Documents without a language keep every token.
    """
    tokenized = tokenize(corpus)
    term_stats = with_language_doc_count(
        language_terms(tokenized.withColumnRenamed("tokens", "terms")), corpus
    )
    is_stop_word = F.coalesce(
        F.col("df") / F.col("n_docs") > max_df_ratio, F.lit(False)
    )
    term_stats = materialize(
        term_stats.select("lang", "term", "df", is_stop_word.alias("stop")),
        "language-terms",
    )

    stop_lists = StopLists(term_stats.filter("stop").withColumnRenamed("term", "word"))
    frequencies = _sum_document_frequencies(term_stats.filter(~F.col("stop")))
    counts = term_counts(stop_lists.remove_from(tokenized))
    return top_keywords(with_tf_idf(counts, frequencies, corpus.count()), n)


def _sum_document_frequencies(term_stats: DataFrame) -> DataFrame:
    return materialize(
        term_stats.groupBy("term").agg(F.sum("df").alias("df")), "frequencies"
    )
