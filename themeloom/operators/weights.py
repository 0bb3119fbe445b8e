"""Document frequencies and TF-IDF weights.

The weight is ``tf * ln(N / df)``, without smoothing or length normalization. ``N`` includes empty documents,
and a term that occurs in all documents keeps its rows with weight zero.

A small corpus is scanned twice: once for document frequencies and once for term counts. When the frequencies may be
too large to broadcast, the join reads the counts twice, so `tf_idf` materializes them to tokenize only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeloom.functions.numbers import compute_idf
from themeloom.functions.text import hash_term
from themeloom.operators.lookup import get_broadcast_budget, lookup_join
from themeloom.operators.terms import (
    explode_distinct_terms,
    materialize_bags,
    term_counts,
    explode_bags,
)
from themeloom.operators.vocabulary import encode_terms
from themeloom.sources.scratch import materialize

# Conservative estimate of the bytes each document adds to the document frequency table.
_VOCABULARY_BYTES_PER_DOCUMENT = 2000


def document_frequency(documents: DataFrame) -> DataFrame:
    """Return ``term, df``: the number of documents containing each term."""
    return (
        explode_distinct_terms(documents).groupBy("term").agg(F.count("*").alias("df"))
    )


def document_frequency_from_bags(bags: DataFrame) -> DataFrame:
    """The `document_frequency` of documents whose terms are counted already."""
    return explode_bags(bags).groupBy("term").agg(F.count("*").alias("df"))


def with_idf(frequencies: DataFrame, n_docs: int) -> DataFrame:
    """Add an ``idf`` column computed from ``df`` for a corpus of ``n_docs`` documents."""
    return frequencies.withColumn("idf", compute_idf(F.col("df"), n_docs))


def inverse_document_frequency(documents: DataFrame) -> DataFrame:
    """Return ``term, df, idf`` for every term in the documents."""
    return with_idf(document_frequency(documents), documents.count())


def with_tf_idf(counts: DataFrame, frequencies: DataFrame, n_docs: int) -> DataFrame:
    """Add ``df`` and ``tfidf`` to term counts, using the materialized ``term, df`` table of the same corpus."""
    weights = lookup_join(counts, frequencies.select("term", "df"), ["term"], hits="df")
    return weights.withColumn("tfidf", F.col("tf") * compute_idf(F.col("df"), n_docs))


def tf_idf(documents: DataFrame) -> DataFrame:
    """Explode ``terms`` into one ``term, tf, df, tfidf`` row per document and distinct term."""
    n_docs = documents.count()
    if n_docs * _VOCABULARY_BYTES_PER_DOCUMENT <= get_broadcast_budget(
        documents.sparkSession
    ):
        counts = term_counts(documents)
        frequencies = document_frequency(documents)
    else:
        bags, _ = materialize_bags(documents)
        counts = explode_bags(bags)
        frequencies = document_frequency_from_bags(bags)
    return with_tf_idf(counts, materialize(frequencies, "frequencies"), n_docs)


def encoded_tf_idf(documents: DataFrame, indexed_terms: DataFrame) -> DataFrame:
    """Compute `tf_idf`, replacing each term with its ``term_index`` from ``indexed_terms``.

    Out-of-vocabulary terms do not affect the remaining weights, so they are dropped before any shuffle.
    """
    grouped_by_term = encode_terms(
        explode_distinct_terms(documents), indexed_terms
    ).groupBy("term_index")
    frequencies = indexed_terms.select("term", "term_index").join(
        grouped_by_term.agg(F.count("*").alias("df")), "term_index"
    )
    weights = lookup_join(
        term_counts(documents), materialize(frequencies, "frequencies"), ["term"]
    )
    return weights.withColumn(
        "tfidf", F.col("tf") * compute_idf(F.col("df"), documents.count())
    ).drop("term")


def score_documents(documents: DataFrame, idf: DataFrame) -> DataFrame:
    """Compute TF-IDF using the materialized ``term, idf`` table of another corpus.

    Returns ``term, tf, known, tfidf`` rows. Terms missing from the table have ``known`` false and weight zero.
    """
    scores = lookup_join(
        term_counts(documents), idf.select("term", "idf"), ["term"], "left"
    )
    return scores.withColumns(
        {
            "known": F.col("idf").isNotNull(),
            "tfidf": F.col("tf") * F.coalesce("idf", F.lit(0.0)),
        }
    ).drop("idf")


def idf_per_group(
    documents: DataFrame, group_column: str, min_docs: int = 1
) -> DataFrame:
    """Return ``<group_column>, term, df, n_docs, idf``, treating each non-null group as a separate corpus.

    Groups with fewer than ``min_docs`` documents are excluded.
    """
    group_sizes = (
        documents.groupBy(group_column)
        .agg(F.count("*").alias("n_docs"))
        .filter(F.col("n_docs") >= min_docs)
    )
    frequencies = (
        explode_distinct_terms(documents)
        .groupBy(group_column, "term")
        .agg(F.count("*").alias("df"))
    )
    return lookup_join(frequencies, group_sizes, [group_column]).withColumn(
        "idf", compute_idf(F.col("df"), F.col("n_docs"))
    )


def tf_idf_per_group(documents: DataFrame, group_column: str) -> DataFrame:
    """Compute `tf_idf`, treating each value of ``group_column``, including null, as a separate corpus."""
    # Wrap the join key in a struct to make the join null-safe: structs containing null compare equal.
    documents = documents.withColumn("corpus", F.struct(group_column))
    idf = materialize(idf_per_group(documents, "corpus").drop("n_docs"), "idf")
    weights = lookup_join(term_counts(documents), idf, ["corpus", "term"], hits="df")
    return weights.withColumn("tfidf", F.col("tf") * F.col("idf")).drop("corpus", "idf")


def pooled_tf_idf(documents: DataFrame, group_column: str) -> DataFrame:
    """Return ``<group_column>, term, tf, df, tfidf``, treating each non-null group as a single document.

    Counts are aggregated by group and term, so a large group gets the same parallelism as a whole corpus.
    """
    documents = documents.filter(F.col(group_column).isNotNull()).select(
        group_column, "terms"
    )
    pooled = (
        term_counts(documents)
        .groupBy(group_column, "term")
        .agg(F.sum("tf").alias("tf"))
    )
    counts = materialize(pooled, "pooled-counts")
    frequencies = materialize(
        counts.groupBy("term").agg(F.count("*").alias("df")), "frequencies"
    )
    return with_tf_idf(
        counts, frequencies, documents.select(group_column).distinct().count()
    )


def hashed_tf_idf(documents: DataFrame, n_features: int = 1 << 18) -> DataFrame:
    """Compute `tf_idf`, hashing each term to a ``feature`` index. Counts are summed on hash collisions."""
    features = F.transform("terms", lambda term: hash_term(term, n_features))
    return tf_idf(documents.withColumn("terms", features)).withColumnRenamed(
        "term", "feature"
    )
