"""Tokenization, stop word and corpus profiling queries."""

from pyspark.sql import DataFrame, SparkSession

from themeloom.operators import audits, profiles, stop_list_audit, terms
from themeloom.queries.inputs import InputTables, select_book_columns
from themeloom.queries.sql import (
    NEW_BOOKS_CTE,
    TERM_LISTS_CTE,
    WITH_TERMS,
    strip_punctuation_sql,
)
from themeloom.sources.tables import corpus_from_paths


def tokenize_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's language, derived from its parent directory, and its lowercased tokens."""
    return select_book_columns(
        terms.tokenize(InputTables(spark, data_dir).books),
        "file_path",
        "lang",
        "tokens",
    )


TOKENIZE_BOOKS_SQL = (
    f"{WITH_TERMS} SELECT file_path, lang, token_list AS tokens FROM corpus"
)


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove language-specific stop words from each book's tokens, preserving token order."""
    return select_book_columns(
        InputTables(spark, data_dir).book_terms, "file_path", "lang", "terms"
    )


REMOVE_STOPWORDS_SQL = (
    f"{WITH_TERMS}, {TERM_LISTS_CTE} SELECT file_path, lang, terms FROM term_lists"
)


def corpus_subset(spark: SparkSession, data_dir: str, n: int | None = 50) -> DataFrame:
    """Preview the terms of the first ``n`` books by path. Zero or ``None`` selects all books."""
    inputs = InputTables(spark, data_dir)
    subset = terms.limit_documents(corpus_from_paths(inputs.table("books")), n)
    return select_book_columns(
        terms.preprocess(subset, inputs.stop_lists), "file_path", "lang", "terms"
    )


CORPUS_SUBSET_SQL = f"{REMOVE_STOPWORDS_SQL} ORDER BY file_path LIMIT 50"


def term_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each book's terms into one row per occurrence."""
    return select_book_columns(
        terms.explode_terms(InputTables(spark, data_dir).book_terms),
        "file_path",
        "term",
    )


TERM_OCCURRENCES_SQL = f"{WITH_TERMS} SELECT file_path, term FROM terms"


def stopword_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens removed and the books affected by each stop list entry."""
    inputs = InputTables(spark, data_dir)
    usage = stop_list_audit.stop_word_usage(inputs.books, inputs.stop_lists)
    return select_book_columns(usage, "lang", "word", "n_removed", "n_books")


STOPWORD_USAGE_SQL = f"""{WITH_TERMS}
SELECT s.lang, s.word, count(file_path) AS n_removed, count(DISTINCT file_path) AS n_books
FROM (SELECT DISTINCT * FROM stop_words WHERE lang IS NOT NULL AND word IS NOT NULL) s
LEFT JOIN tokens t ON t.lang = s.lang AND t.term = s.word
GROUP BY ALL"""


def stopword_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop words that are not filtered out because of leading or trailing punctuation."""
    inputs = InputTables(spark, data_dir)
    leaks = stop_list_audit.stop_word_leaks(inputs.book_terms, inputs.stop_lists)
    return leaks.withColumnRenamed("df", "n_books")


STOPWORD_LEAKS_SQL = f"""{WITH_TERMS}
SELECT c.lang, term, c.word, sum(tf)::BIGINT AS occurrences, count(*) AS n_books
FROM (SELECT *, {strip_punctuation_sql("term")} AS word FROM counts) c
SEMI JOIN stop_words s ON s.lang = c.lang AND s.word = c.word
WHERE c.word <> ''
GROUP BY ALL"""


def stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest additional stop words: terms that occur in at least half of a language's books."""
    candidates = stop_list_audit.stop_word_candidates(
        InputTables(spark, data_dir).book_terms
    )
    return select_book_columns(
        candidates, "lang", "term", "df", "n_books", "occurrences"
    )


STOPWORD_CANDIDATES_SQL = f"""{WITH_TERMS}
SELECT lang, term, count(*) AS df, n_books, sum(tf)::BIGINT AS occurrences
FROM counts JOIN (SELECT lang, count(*) AS n_books FROM corpus GROUP BY lang) USING (lang)
GROUP BY ALL HAVING n_books >= 10 AND 2 * df >= n_books"""


def language_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books, tokens, terms after stop word removal and distinct terms per language."""
    inputs = InputTables(spark, data_dir)
    profile = profiles.language_profile(inputs.books, inputs.stop_lists)
    count_columns = (
        "n_books",
        "n_termless",
        "n_tokens",
        "n_terms",
        "n_distinct",
        "n_single_book",
        "max_terms",
    )
    return select_book_columns(profile, "lang", *count_columns)


LANGUAGE_PROFILE_SQL = f"""{WITH_TERMS}, {TERM_LISTS_CTE},
volume AS (
    SELECT lang, count(*) AS n_books, count(*) FILTER (len(terms) = 0) AS n_termless,
        sum(len(token_list))::BIGINT AS n_tokens, sum(len(terms))::BIGINT AS n_terms, max(len(terms)) AS max_terms
    FROM term_lists GROUP BY lang
),
variety AS (
    SELECT lang, count(*) AS n_distinct, count(*) FILTER (df = 1) AS n_single
    FROM (SELECT lang, term, count(*) AS df FROM counts GROUP BY ALL) GROUP BY lang
)
SELECT volume.lang, n_books, n_termless, n_tokens, n_terms, coalesce(n_distinct, 0) AS n_distinct,
    coalesce(n_single, 0) AS n_single_book, max_terms
FROM volume LEFT JOIN variety ON volume.lang IS NOT DISTINCT FROM variety.lang"""


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the new books' out-of-vocabulary rate per language. A high rate suggests retraining."""
    inputs = InputTables(spark, data_dir)
    known_terms = (
        terms.explode_distinct_terms(inputs.book_terms).select("term").distinct()
    )
    coverage = profiles.vocabulary_coverage(inputs.new_book_terms, known_terms)
    return select_book_columns(
        coverage,
        "lang",
        "n_books",
        "n_terms",
        "n_unknown",
        "n_unknown_distinct",
        "unknown_share",
    )


VOCABULARY_COVERAGE_SQL = f"""{WITH_TERMS}, {NEW_BOOKS_CTE},
marked AS (SELECT file_path, term, if(term IN (SELECT term FROM counts), NULL, term) AS missed FROM new_terms)
SELECT lang, count(DISTINCT file_path) AS n_books, count(term) AS n_terms, count(missed) AS n_unknown,
    count(DISTINCT missed) AS n_unknown_distinct, count(missed) / nullif(count(term), 0) AS unknown_share
FROM new_corpus LEFT JOIN marked USING (file_path)
GROUP BY lang"""


def audit_file_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw file would be skipped during ingestion or has a data quality issue."""
    inputs = InputTables(spark, data_dir)
    return audits.audit_files(
        audits.inspect_files(inputs.table("raw_files")), inputs.stop_lists
    )


AUDIT_FILE_TREE_SQL = r"""
SELECT file_path, lang, octet_length(file_bytes) AS n_bytes,
    CASE WHEN NOT regexp_full_match(file_path, 'texts/[^/]*/[^/]*\.txt') THEN 'not_matched'
         WHEN regexp_matches(file_path, '/[_.][^/]*$') THEN 'hidden'
         WHEN octet_length(file_bytes) = 0 THEN 'empty'
         WHEN try(decode(file_bytes)) IS NULL THEN 'bad_encoding'
         WHEN NOT EXISTS (FROM stop_words s WHERE s.lang = f.lang AND word IS NOT NULL) THEN 'no_stop_list'
         ELSE 'ok' END AS status
FROM (SELECT *, string_split(file_path, '/')[-2] AS lang FROM raw_files) f"""
