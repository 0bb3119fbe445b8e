"""Phrase detection and proper name extraction queries, based on word order and capitalization."""

from pyspark.sql import DataFrame, SparkSession

from themeloom.operators.names import extract_proper_names
from themeloom.plans.phrases import write_phrase_tables
from themeloom.queries.inputs import InputTables, select_book_columns
from themeloom.queries.sql import (
    WITH_TERMS,
    lowercase_sql,
    split_whitespace_sql,
    strip_punctuation_sql,
)


def join_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corpus's bigram phrases into single terms in each book, and write the phrase and book tables."""
    inputs = InputTables(spark, data_dir)
    phrase_tables = write_phrase_tables(
        inputs.book_terms, inputs.output_folder("phrases")
    )
    return select_book_columns(
        phrase_tables.documents, "file_path", "lang", "terms", "n_joined"
    )


JOIN_PHRASES_SQL = f"""{WITH_TERMS},
pairs AS (
    SELECT file_path, row_number() OVER book AS n, term, lead(term) OVER book AS next_term
    FROM terms WINDOW book AS (PARTITION BY file_path ORDER BY place)
),
totals AS (SELECT term, count(*)::DOUBLE AS c, (SELECT count(*) FROM terms) AS total FROM terms GROUP BY term),
phrases AS (
    SELECT p.term, p.next_term
    FROM (SELECT term, next_term, count(*)::DOUBLE AS c FROM pairs WHERE term <> next_term GROUP BY ALL) p
    JOIN totals a ON a.term = p.term JOIN totals b ON b.term = p.next_term
    WHERE p.c >= 5 AND round(ln(p.c * a.total / (a.c * b.c)) / ln(a.total / p.c), 9) >= 0.5
),
matches AS (
    SELECT file_path, n, n - row_number() OVER (PARTITION BY file_path ORDER BY n) AS chain
    FROM pairs SEMI JOIN phrases USING (term, next_term)
),
joins AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY file_path, chain ORDER BY n) % 2 = 1),
rewritten AS (
    SELECT file_path, list(if(chain IS NULL, term, term || ' ' || next_term) ORDER BY n) AS entries,
        count(chain) AS n_joins
    FROM pairs LEFT JOIN joins USING (file_path, n)
    ANTI JOIN (SELECT file_path, n + 1 AS n FROM joins) USING (file_path, n)
    GROUP BY file_path
)
SELECT file_path, lang, coalesce(entries, []) AS terms, coalesce(n_joins, 0) AS n_joined
FROM corpus LEFT JOIN rewritten USING (file_path)"""


def character_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each book's proper names: words capitalized mid-sentence that occur in few books of its language."""
    names = extract_proper_names(InputTables(spark, data_dir).books)
    return select_book_columns(
        names,
        "file_path",
        "lang",
        "word",
        "occurrences",
        "n_mid",
        "n_capitalized",
        "df",
    )


CHARACTER_NAMES_SQL = rf"""WITH
corpus AS (SELECT file_path, string_split(file_path, '/')[-2] AS lang, {split_whitespace_sql("text")} AS piece_list FROM books),
pieces AS (SELECT file_path, lang, unnest(piece_list) AS piece, generate_subscripts(piece_list, 1) AS n FROM corpus),
uses AS (
    SELECT file_path, lang, {lowercase_sql(strip_punctuation_sql("piece"))} AS word,
        regexp_matches({strip_punctuation_sql("piece")}, '^\p{{Lu}}.*\p{{Ll}}') AS is_capitalized,
        regexp_matches(lag(piece, 1, '') OVER (PARTITION BY file_path ORDER BY n), '[\p{{L}},]$') AS is_mid
    FROM pieces
),
words AS (
    SELECT file_path, lang, word, count(*) AS occurrences, count(*) FILTER (is_mid) AS n_mid,
        count(*) FILTER (is_mid AND is_capitalized) AS n_capitalized, count(*) OVER (PARTITION BY lang, word) AS df
    FROM uses GROUP BY file_path, lang, word
)
SELECT w.*
FROM words w JOIN (SELECT lang, count(*) AS n_books FROM corpus GROUP BY lang) l ON l.lang IS NOT DISTINCT FROM w.lang
WHERE n_capitalized >= 3 AND 10 * n_capitalized >= 9 * n_mid AND (df = 1 OR 10 * df <= n_books)"""
