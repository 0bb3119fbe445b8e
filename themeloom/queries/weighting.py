"""Term frequency, IDF and TF-IDF queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeloom.operators import terms, weights
from themeloom.operators.stop_lists import StopLists
from themeloom.queries.inputs import InputTables, select_book_columns
from themeloom.queries.sql import (
    NEW_BOOKS_CTE,
    WEIGHTS_CTE,
    WITH_TERMS,
    WITH_WEIGHTS,
    strip_punctuation_sql,
    terms_sql,
)
from themeloom.sources.scratch import materialize


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each book."""
    return select_book_columns(
        terms.term_counts(InputTables(spark, data_dir).book_terms),
        "file_path",
        "term",
        "tf",
    )


TERM_FREQUENCY_SQL = f"{WITH_TERMS} SELECT file_path, term, tf FROM counts"


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the books that contain each term, across all languages."""
    return weights.document_frequency(InputTables(spark, data_dir).book_terms)


DOCUMENT_FREQUENCY_SQL = f"{WITH_WEIGHTS} SELECT term, df FROM frequencies"


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's IDF as ``ln(n_books / df)``, where ``n_books`` includes books with no terms."""
    documents = InputTables(spark, data_dir).book_terms
    n_books = documents.count()
    frequencies = weights.document_frequency(documents).withColumn(
        "n_books", F.lit(n_books).cast("bigint")
    )
    return weights.with_idf(frequencies, n_books)


INVERSE_DOCUMENT_FREQUENCY_SQL = (
    f"{WITH_WEIGHTS} SELECT term, df, n_books, idf FROM vocabulary"
)


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each book."""
    term_weights = weights.tf_idf(InputTables(spark, data_dir).book_terms)
    return select_book_columns(term_weights, "file_path", "term", "tf", "df", "tfidf")


TF_IDF_SQL = f"{WITH_WEIGHTS} SELECT file_path, term, tf, df, tfidf FROM weights"


def tf_idf_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF per language, so common words do not get an inflated IDF in a multilingual corpus."""
    term_weights = weights.tf_idf_per_group(
        InputTables(spark, data_dir).book_terms, "lang"
    )
    return select_book_columns(
        term_weights, "file_path", "lang", "term", "tf", "df", "tfidf"
    )


TF_IDF_PER_LANGUAGE_SQL = f"""{WITH_TERMS}
SELECT file_path, lang, term, tf, count(*) OVER (PARTITION BY lang, term) AS df, tf * ln(n_books / df) AS tfidf
FROM counts JOIN (SELECT file_path, count(*) OVER (PARTITION BY lang) AS n_books FROM corpus) USING (file_path)"""


def tf_idf_without_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF after stripping punctuation around tokens, so ``word`` and ``word,`` are the same term."""
    inputs = InputTables(spark, data_dir)
    documents = terms.preprocess(
        inputs.books, inputs.stop_lists, keep_punctuation=False
    )
    return select_book_columns(
        weights.tf_idf(documents), "file_path", "term", "tf", "df", "tfidf"
    )


TF_IDF_WITHOUT_PUNCTUATION_SQL = f"""WITH {terms_sql(prefix="raw_")},
corpus AS (FROM raw_corpus),
counts AS (
    SELECT file_path, t.term, count(*) AS tf
    FROM (SELECT file_path, lang, {strip_punctuation_sql("term")} AS term FROM raw_tokens) t
    ANTI JOIN stop_words s ON s.lang = t.lang AND s.word = t.term
    WHERE t.term <> '' GROUP BY ALL
), {WEIGHTS_CTE}
SELECT file_path, term, tf, df, tfidf FROM weights"""


def hashed_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF over 262,144 hashed features, without building a vocabulary."""
    feature_weights = weights.hashed_tf_idf(InputTables(spark, data_dir).book_terms)
    return select_book_columns(
        feature_weights, "file_path", "feature", "tf", "df", "tfidf"
    )


def score_new_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for the new books using the existing corpus's IDF. Out-of-vocabulary terms score zero."""
    inputs = InputTables(spark, data_dir)
    idf = materialize(weights.inverse_document_frequency(inputs.book_terms), "idf")
    scores = weights.score_documents(inputs.new_book_terms, idf)
    return select_book_columns(scores, "file_path", "term", "tf", "known", "tfidf")


SCORE_NEW_BOOKS_SQL = f"""{WITH_WEIGHTS}, {NEW_BOOKS_CTE}
SELECT file_path, term, tf, idf IS NOT NULL AS known, tf * coalesce(idf, 0) AS tfidf
FROM new_counts LEFT JOIN vocabulary USING (term)"""


def documents_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for the ``documents`` table using the built-in stop lists, the default when none are given."""
    corpus = InputTables(spark, data_dir).table("documents", spread_by=["doc_id"])
    term_weights = weights.tf_idf(terms.preprocess(corpus, StopLists.builtin(spark)))
    return term_weights.select("doc_id", "term", "tf", "df", "tfidf")
