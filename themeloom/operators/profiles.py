"""Per-language statistics of a corpus.

The corpus may be heavily skewed toward one language, so terms are always grouped by language *and* term first.
Only small partial aggregates are shuffled by language alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeloom.operators.lookup import lookup_join
from themeloom.operators.stop_lists import StopLists
from themeloom.operators.terms import explode_distinct_terms, term_counts, tokenize


def language_terms(documents: DataFrame, *keys: str) -> DataFrame:
    """Return ``lang, term, df, occurrences``: each term's document frequency and total count per language.

    ``keys`` are additional grouping columns, such as a date.
    """
    grouped = term_counts(documents).groupBy(*keys, "lang", "term")
    return grouped.agg(F.count("*").alias("df"), F.sum("tf").alias("occurrences"))


def with_language_doc_count(rows: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add ``n_docs``, the number of corpus documents in each row's ``lang``, or null if ``lang`` is null."""
    doc_counts = corpus.groupBy("lang").agg(F.count("*").alias("n_docs"))
    return lookup_join(rows, doc_counts, ["lang"], "left")


def language_profile(corpus: DataFrame, stop_lists: StopLists) -> DataFrame:
    """Return document, token, term and vocabulary counts for each ``lang``, including null.

    ``n_tokens`` is the count before stop word removal and ``n_terms`` the count after. ``n_single_doc`` counts the
    terms that occur in exactly one document of the language, and ``max_terms`` is its longest document's length.
    """
    documents = stop_lists.remove_from(
        tokenize(corpus).withColumn("n_tokens", F.size("tokens"))
    )
    doc_lengths = documents.select(
        "lang", "n_tokens", F.size("terms").cast("bigint").alias("n_terms")
    )
    doc_stats = doc_lengths.groupBy("lang").agg(
        F.count("*").alias("n_docs"),
        F.count_if(F.col("n_terms") == 0).alias("n_termless"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_terms").alias("n_terms"),
        F.max("n_terms").alias("max_terms"),
    )
    frequencies = (
        explode_distinct_terms(documents)
        .groupBy("lang", "term")
        .agg(F.count("*").alias("df"))
    )
    vocabulary_stats = frequencies.groupBy("lang").agg(
        F.count("*").alias("n_distinct"),
        F.count_if(F.col("df") == 1).alias("n_single_doc"),
    )
    return _join_language_counts(doc_stats, vocabulary_stats)


def vocabulary_coverage(documents: DataFrame, known_terms: DataFrame) -> DataFrame:
    """Return out-of-vocabulary statistics for each ``lang``, including null.

    ``known_terms`` must have one row per ``term``. ``unknown_share`` is the fraction of term occurrences that are
    out of vocabulary, or null if the language has no terms.
    """
    known_flags = known_terms.select("term", F.lit(True).alias("known"))
    term_stats = language_terms(documents).join(known_flags, "term", "left")
    oov_counts = term_stats.groupBy("lang").agg(
        F.sum("occurrences").alias("n_terms"),
        F.sum(F.when(F.isnull("known"), F.col("occurrences"))).alias("n_unknown"),
        F.count_if(F.isnull("known")).alias("n_unknown_distinct"),
    )
    doc_counts = documents.groupBy("lang").agg(F.count("*").alias("n_docs"))
    return _join_language_counts(doc_counts, oov_counts).withColumn(
        "unknown_share", F.try_divide("n_unknown", "n_terms")
    )


def _join_language_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two count tables like a null-safe full outer join on ``lang``, filling missing counts with zero."""
    combined = left.unionByName(right, allowMissingColumns=True)
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in combined.columns
        if name != "lang"
    ]
    return combined.groupBy("lang").agg(*sum_exprs)
