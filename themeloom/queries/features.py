"""Vocabulary and document vectorization queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeloom.functions.numbers import array_sum
from themeloom.operators import vectors, weights
from themeloom.operators import vocabulary as vocabularies
from themeloom.plans.features import FeatureTables, GrowingVocabulary
from themeloom.queries.inputs import InputTables, select_book_columns
from themeloom.queries.sql import NEW_BOOKS_CTE, WITH_WEIGHTS


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct term a zero-based index in code point order."""
    frequencies = weights.document_frequency(InputTables(spark, data_dir).book_terms)
    return vocabularies.build_vocabulary(frequencies.select("term")).terms


VOCABULARY_SQL = f"{WITH_WEIGHTS} SELECT term, term_index FROM vocabulary"


def pruned_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep terms that occur in at least two books and at most 10% of all books, and reindex them."""
    documents = InputTables(spark, data_dir).book_terms
    n_books = documents.count()
    retained_terms = vocabularies.prune_terms(
        weights.document_frequency(documents), n_books, min_df=2, max_share=0.1
    )
    indexed_terms = vocabularies.build_vocabulary(retained_terms).terms
    return weights.with_idf(indexed_terms, n_books).select(
        "term", "term_index", "df", "idf"
    )


PRUNED_VOCABULARY_SQL = f"""{WITH_WEIGHTS}
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, df, idf
FROM vocabulary WHERE df >= 2 AND 10 * df <= n_books"""


def extend_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unseen terms from the new books to the saved vocabulary, preserving existing indices."""
    inputs = InputTables(spark, data_dir)
    vocabulary_store = GrowingVocabulary(
        spark, inputs.output_folder("vocabulary")
    ).create(inputs.table("saved_model"))
    vocabulary_store.extend(inputs.new_book_terms)
    return vocabulary_store.read()


EXTEND_VOCABULARY_SQL = f"""WITH {NEW_BOOKS_CTE}
SELECT term, term_index, false AS is_new FROM saved_model
UNION ALL
SELECT term, (SELECT max(term_index) FROM saved_model) + row_number() OVER (ORDER BY term), true
FROM (SELECT term FROM new_counts EXCEPT SELECT term FROM saved_model)"""


def encode_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's TF-IDF weights by saved vocabulary index, dropping out-of-vocabulary terms."""
    inputs = InputTables(spark, data_dir)
    encoded = weights.encoded_tf_idf(inputs.book_terms, inputs.table("saved_model"))
    return select_book_columns(encoded, "file_path", "term_index", "tfidf")


ENCODE_TERMS_SQL = f"""{WITH_WEIGHTS}
SELECT file_path, saved_model.term_index, tfidf FROM weights JOIN saved_model USING (term)"""


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse TF-IDF vectors for topic model training, one per book with at least one term."""
    features = vectors.tf_idf_features(InputTables(spark, data_dir).book_terms)
    return select_book_columns(
        features.vectors, "file_path", "vocabulary_size", "indices", "weights"
    )


DOCUMENT_VECTORS_SQL = f"""{WITH_WEIGHTS}
SELECT file_path, (SELECT count(*) FROM vocabulary) AS vocabulary_size,
    list(term_index ORDER BY term_index) AS indices, list(tfidf ORDER BY term_index) AS weights
FROM weights GROUP BY file_path"""


def vectorize_new_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize the new books using the vocabulary and IDF of the existing corpus."""
    inputs = InputTables(spark, data_dir)
    corpus_vocabulary = vocabularies.build_vocabulary(
        weights.inverse_document_frequency(inputs.book_terms)
    )
    new_vectors = vectors.vectorize(
        inputs.new_book_terms, corpus_vocabulary, keep_empty=True
    )
    return select_book_columns(
        new_vectors, "file_path", "vocabulary_size", "indices", "weights"
    )


VECTORIZE_NEW_BOOKS_SQL = f"""{WITH_WEIGHTS}, {NEW_BOOKS_CTE}
SELECT file_path, (SELECT count(*) FROM vocabulary) AS vocabulary_size,
    coalesce(list(term_index ORDER BY term_index) FILTER (idf IS NOT NULL), []) AS indices,
    coalesce(list(tf * idf ORDER BY term_index) FILTER (idf IS NOT NULL), []) AS weights
FROM new_counts LEFT JOIN vocabulary USING (term) GROUP BY file_path"""


def feature_tables_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a feature build after the term count stage, resume it and return checksums of the stored vectors."""
    inputs = InputTables(spark, data_dir)
    output_dir = inputs.output_folder("features")
    FeatureTables(inputs.books, inputs.stop_lists, output_dir).term_counts()
    stored_vectors = (
        FeatureTables(inputs.books, inputs.stop_lists, output_dir).features().vectors
    )
    return stored_vectors.select(
        F.col("doc_id").alias("file_path"),
        "vocabulary_size",
        F.size("indices").cast("bigint").alias("n_entries"),
        array_sum(F.col("indices"), "bigint").alias("index_sum"),
        array_sum(F.col("weights")).alias("tfidf_sum"),
    )


FEATURE_TABLES_RESUME_SQL = f"""{WITH_WEIGHTS}
SELECT file_path, (SELECT count(*) FROM vocabulary) AS vocabulary_size, count(*) AS n_entries,
    sum(term_index)::BIGINT AS index_sum, sum(tfidf) AS tfidf_sum
FROM weights GROUP BY file_path"""
