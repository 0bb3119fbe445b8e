"""Capitalization-based proper name detection. Character names have high TF-IDF and displace thematic topic terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themeloom.functions.text import split_on_whitespace, strip_punctuation
from themeloom.operators.lookup import lookup_join
from themeloom.operators.terms import run_edges
from themeloom.sources.scratch import materialize

# Optional punctuation, an uppercase letter and a later lowercase one. Excludes all-caps headings and emphasis.
_CAPITALIZED_PATTERN = r"\A\p{P}*+\p{Lu}\P{Ll}*+\p{Ll}"
_MID_SENTENCE_PATTERN = r"[\p{L},]"


def extract_proper_names(
    corpus: DataFrame,
    min_capitalized: int = 3,
    min_percent: int = 90,
    max_df_percent: int = 10,
) -> DataFrame:
    """Extract proper names from ``text`` as ``doc_id, lang, word, occurrences, n_mid, n_capitalized, df``.

    Words are whitespace-delimited tokens, lowercased and stripped of surrounding punctuation. Capitalization only
    counts mid-sentence, after a letter or a comma. A name must be capitalized at least ``min_capitalized`` times and
    in at least ``min_percent`` percent of its ``n_mid`` mid-sentence occurrences. Some languages capitalize every
    noun, so a name must also appear in only one document of its ``lang``, or in at most ``max_df_percent`` percent
    of them. A null ``lang`` is treated as its own language.

    Words are counted within each document's row. Only words that are a candidate in some document are shuffled.
    """
    if min_capitalized < 1:
        raise ValueError(
            f"a name must be capitalized at least once, not {min_capitalized} times"
        )
    # Wrap the join key in a struct to make the joins null-safe.
    language = F.struct("lang").alias("language")
    summaries = materialize(
        _summarize_documents(corpus, min_capitalized, min_percent), "word-summaries"
    )
    candidates = summaries.select("doc_id", "lang", language, F.inline("candidates"))

    keys = ["language", "word"]
    candidate_keys = materialize(candidates.select(keys).distinct(), "name-candidates")
    words = summaries.select(language, F.explode("distinct_words").alias("word"))
    matched_words = lookup_join(words, candidate_keys, keys, "left_semi")
    doc_counts = summaries.groupBy(language).agg(F.count("*").alias("n_docs"))
    frequencies = lookup_join(
        matched_words.groupBy(keys).agg(F.count("*").alias("df")),
        doc_counts,
        ["language"],
    )
    is_rare = (F.col("df") == 1) | (
        F.col("df") * 100 <= F.col("n_docs") * max_df_percent
    )
    names = lookup_join(
        candidates,
        materialize(frequencies.filter(is_rare).drop("n_docs"), "rare-words"),
        keys,
    )
    return names.select(
        "doc_id", "lang", "word", "occurrences", "n_mid", "n_capitalized", "df"
    )


def _summarize_documents(
    corpus: DataFrame, min_capitalized: int, min_percent: int
) -> DataFrame:
    """Return each document's ``distinct_words`` and its proper name ``candidates`` with their counts."""
    tokens, occurrences, words, boundaries = map(
        F.col, ("pieces", "uses", "words", "edges")
    )

    def annotate_token(token: Column, position: Column) -> Column:
        is_mid = (position > 0) & F.right(F.get(tokens, position - 1), F.lit(1)).rlike(
            _MID_SENTENCE_PATTERN
        )
        word = F.lower(strip_punctuation(token))
        return F.struct(
            word.alias("word"),
            is_mid.alias("is_mid"),
            token.rlike(_CAPITALIZED_PATTERN).alias("is_capitalized"),
        )

    def count_occurrences(end: Column, run_index: Column) -> Column:
        run_length = end - boundaries[run_index]
        run = F.slice(occurrences, boundaries[run_index] + 1, run_length)
        counts = {
            "occurrences": run_length,
            "n_mid": F.size(F.filter(run, lambda x: x["is_mid"])),
            "n_capitalized": F.size(
                F.filter(run, lambda x: x["is_mid"] & x["is_capitalized"])
            ),
        }
        fields = [count.cast("bigint").alias(name) for name, count in counts.items()]
        return F.when(
            run_length >= min_capitalized,
            F.struct(words[end - 1].alias("word"), *fields),
        )

    def is_candidate(word: Column) -> Column:
        return (word["n_capitalized"] >= min_capitalized) & (
            word["n_capitalized"] * 100 >= word["n_mid"] * min_percent
        )

    candidates = F.filter(
        F.transform(F.slice(boundaries, 2, F.size(boundaries)), count_occurrences),
        is_candidate,
    )
    return (
        corpus.select("doc_id", "lang", split_on_whitespace("text").alias("pieces"))
        .withColumn("uses", F.sort_array(F.transform(tokens, annotate_token)))
        # Avoid ``uses.word``: Catalyst treats it as cheap and would rebuild the array for every word in a document.
        .withColumn("words", F.transform(occurrences, lambda x: x["word"]))
        .withColumn("edges", run_edges(words))
        .withColumn("candidates", candidates)
        .select(
            "doc_id",
            "lang",
            F.array_distinct(words).alias("distinct_words"),
            "candidates",
        )
    )
