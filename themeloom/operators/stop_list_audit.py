"""Stop list audits against a corpus: removal counts, missed stop words and candidate additions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeloom.functions.text import strip_punctuation
from themeloom.operators.lookup import lookup_join
from themeloom.operators.profiles import language_terms, with_language_doc_count
from themeloom.operators.stop_lists import StopLists
from themeloom.operators.terms import term_counts, tokenize


def stop_word_usage(corpus: DataFrame, stop_lists: StopLists) -> DataFrame:
    """Return ``lang, word, n_removed, n_docs`` for every stop word, with zero counts for those that never match."""
    counts = term_counts(tokenize(corpus).withColumnRenamed("tokens", "terms"))
    removed = lookup_join(
        counts.withColumnRenamed("term", "word"), stop_lists.entries, ["lang", "word"]
    )
    usage = removed.groupBy("lang", "word").agg(
        F.sum("tf").alias("n_removed"), F.count("*").alias("n_docs")
    )
    return stop_lists.entries.join(usage, ["lang", "word"], "left").fillna(0)


def stop_word_leaks(documents: DataFrame, stop_lists: StopLists) -> DataFrame:
    """Return ``lang, term, word, occurrences, df`` for terms that match a stop word once punctuation is stripped."""
    term_stats = language_terms(documents)
    # A filter on the stripped term would be pushed below the aggregation and strip every document's terms
    # instead of each distinct term. Exploding an array of zero or one non-empty words prevents the pushdown.
    stripped = term_stats.withColumn(
        "word", F.explode(F.array_remove(F.array(strip_punctuation("term")), ""))
    )
    leaks = lookup_join(stripped, stop_lists.entries, ["lang", "word"])
    return leaks.select("lang", "term", "word", "occurrences", "df")


def stop_word_candidates(
    documents: DataFrame, min_share: float = 0.5, min_docs: int = 10
) -> DataFrame:
    """Return ``lang, term, df, n_docs, occurrences`` for terms in at least ``min_share`` of a language's documents.

    Languages with fewer than ``min_docs`` documents are excluded because the sample is too small.
    """
    term_stats = with_language_doc_count(language_terms(documents), documents)
    candidates = term_stats.filter(
        (F.col("n_docs") >= min_docs) & (F.col("df") / F.col("n_docs") >= min_share)
    )
    return candidates.select("lang", "term", "df", "n_docs", "occurrences")
