"""Shared SQL fragments for the DuckDB reference queries."""


def tokens_sql(text_expr: str) -> str:
    """Return a SQL expression that splits ``text_expr`` into lowercase tokens."""
    return split_whitespace_sql(lowercase_sql(text_expr))


def lowercase_sql(text_expr: str) -> str:
    """Return a SQL expression that lowercases ``text_expr``.

    DuckDB lowercases each character independently, so dotted I and final sigma are replaced first.
    """
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    ignorable = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·‘’"
    final_sigma = (
        f"([{cased}][{ignorable}]*)Σ([{ignorable}]*(?:[^{cased}{ignorable}]|$))"
    )
    dotted_i_replaced = f"replace(coalesce({text_expr}, ''), 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_replaced}, '{final_sigma}', '\1ς\2', 'g'))"


def split_whitespace_sql(text_expr: str) -> str:
    return rf"regexp_extract_all({text_expr}, '[^\t-\r\x1c-\x20\x{{85}}\p{{Z}}]+')"


def strip_punctuation_sql(token_expr: str) -> str:
    return rf"regexp_replace({token_expr}, '^\p{{P}}+|\p{{P}}+$', '', 'g')"


def terms_sql(books: str = "books", prefix: str = "") -> str:
    """Build the ``corpus``, ``tokens``, ``terms`` and ``counts`` CTEs from a ``file_path, text`` relation."""
    return f"""
{prefix}corpus AS (
    SELECT *, string_split(file_path, '/')[-2] AS lang, {tokens_sql("text")} AS token_list FROM {books}
),
{prefix}tokens AS (
    SELECT file_path, lang, unnest(token_list) AS term, generate_subscripts(token_list, 1) AS place
    FROM {prefix}corpus
),
{prefix}terms AS (
    SELECT t.* FROM {prefix}tokens t ANTI JOIN stop_words s ON s.lang = t.lang AND s.word = t.term
),
{prefix}counts AS (SELECT file_path, lang, term, count(*) AS tf FROM {prefix}terms GROUP BY ALL)"""


# These CTEs depend on those from terms_sql() and must come after them in a query.
TERM_LISTS_CTE = """
term_lists AS (
    SELECT c.*, coalesce(t.terms, []) AS terms
    FROM corpus c
    LEFT JOIN (SELECT file_path, list(term ORDER BY place) AS terms FROM terms GROUP BY ALL) t USING (file_path)
)"""

WEIGHTS_CTE = """
frequencies AS (
    SELECT term, count(*) AS df, (SELECT count(*) FROM corpus) AS n_books FROM counts GROUP BY term
),
vocabulary AS (
    SELECT *, ln(n_books / df) AS idf, row_number() OVER (ORDER BY term) - 1 AS term_index FROM frequencies
),
weights AS (SELECT *, tf * idf AS tfidf FROM counts JOIN vocabulary USING (term))"""

NEW_BOOKS_CTE = terms_sql("(SELECT DISTINCT * FROM new_books)", "new_")

PROBABILITIES_CTE = """
raw_weights AS (
    SELECT term, term_index, unnest(topic_weights) AS raw, (generate_subscripts(topic_weights, 1) - 1)::INT AS topic
    FROM saved_model
),
probabilities AS (SELECT *, raw / sum(raw) OVER (PARTITION BY topic) AS p FROM raw_weights)"""


def assignments_sql(prefix: str = "") -> str:
    """Build the ``assignments`` CTE, which adds each book's most likely saved topic to the corpus."""
    return f"""
likeliest AS (
    SELECT file_path, topic FROM {prefix}counts JOIN probabilities USING (term) GROUP BY file_path, topic
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY round(sum(tf * ln(p)), 6) DESC, topic) = 1
),
assignments AS (
    SELECT c.*, coalesce(topic, -1) AS topic FROM {prefix}corpus c LEFT JOIN likeliest USING (file_path)
)"""


CHANGED_BOOKS_CTE = """
winners AS (
    SELECT * FROM book_changes WHERE change_kind IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY changed_at DESC, change_id DESC) = 1
),
changed_books AS (
    SELECT file_path, if(change_id IS NULL, b.text, w.text) AS text, author, change_id
    FROM books b FULL JOIN winners w USING (file_path)
    WHERE change_kind IS DISTINCT FROM 'delete'
)"""

WITH_TERMS = f"WITH {terms_sql()}"
WITH_WEIGHTS = f"{WITH_TERMS}, {WEIGHTS_CTE}"
