"""Keyword extraction queries for books, authors, languages and documents."""

from pyspark.sql import DataFrame, SparkSession

from themeloom.operators import keywords, weights
from themeloom.operators.terms import preprocess
from themeloom.queries.inputs import InputTables, select_book_columns
from themeloom.queries.sql import WEIGHTS_CTE, WITH_TERMS, WITH_WEIGHTS, tokens_sql


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms per book by TF-IDF weight."""
    top_terms = keywords.top_keywords(
        weights.tf_idf(InputTables(spark, data_dir).book_terms)
    )
    return select_book_columns(top_terms, "file_path", "rank", "term", "tfidf")


BOOK_KEYWORDS_SQL = f"""{WITH_WEIGHTS}
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY round(tfidf, 6) DESC, term)::INT AS rank,
    term, tfidf
FROM weights QUALIFY rank <= 10"""


def author_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms per author by TF-IDF weight, treating each author's books as one document."""
    inputs = InputTables(spark, data_dir)
    author_weights = weights.pooled_tf_idf(
        preprocess(inputs.books, inputs.stop_lists), "author"
    )
    return keywords.top_keywords(author_weights, per="author").select(
        "author", "rank", "term", "tf", "df", "tfidf"
    )


AUTHOR_KEYWORDS_SQL = f"""{WITH_TERMS},
pooled AS (
    SELECT author, term, sum(tf)::BIGINT AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM counts JOIN books USING (file_path) WHERE author IS NOT NULL GROUP BY author, term
),
weights AS (SELECT *, tf * ln((SELECT count(DISTINCT author) FROM books) / df) AS tfidf FROM pooled)
SELECT author, row_number() OVER (PARTITION BY author ORDER BY round(tfidf, 6) DESC, term)::INT AS rank,
    term, tf, df, tfidf
FROM weights QUALIFY rank <= 10"""


def language_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty terms per language by total TF-IDF weight."""
    top_terms = keywords.language_keywords(InputTables(spark, data_dir).book_terms)
    return select_book_columns(
        top_terms, "lang", "rank", "term", "n_books", "total_tfidf"
    )


LANGUAGE_KEYWORDS_SQL = f"""{WITH_WEIGHTS}
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY round(fsum(tfidf), 6) DESC, term)::INT AS rank,
    term, count(*) AS n_books, fsum(tfidf) AS total_tfidf
FROM weights GROUP BY lang, term QUALIFY rank <= 20"""


def documents_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords per row of ``documents``, using stop lists derived from the table itself."""
    corpus = InputTables(spark, data_dir).table("documents", spread_by=["doc_id"])
    return keywords.keywords_without_stop_lists(corpus).select(
        "doc_id", "rank", "term", "tfidf"
    )


DOCUMENTS_KEYWORDS_SQL = f"""
WITH corpus AS (SELECT *, count(*) OVER (PARTITION BY lang) AS lang_size FROM documents),
token_counts AS (
    SELECT doc_id, lang, lang_size, term, count(*) AS tf
    FROM (SELECT *, unnest({tokens_sql("text")}) AS term FROM corpus) GROUP BY ALL
),
counts AS (FROM token_counts QUALIFY lang IS NULL OR 2 * count(*) OVER (PARTITION BY lang, term) <= lang_size),
{WEIGHTS_CTE}
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(tfidf, 6) DESC, term)::INT AS rank,
    term, tfidf
FROM weights QUALIFY rank <= 10"""
