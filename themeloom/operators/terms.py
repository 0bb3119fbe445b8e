"""Tokenization and term counting. Each document is a single row, so none of these steps requires a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themeloom.functions.text import tokenize_and_strip_punctuation, tokens_of
from themeloom.operators.stop_lists import StopLists
from themeloom.sources.scratch import ScratchTable


def limit_documents(corpus: DataFrame, n: int | None) -> DataFrame:
    """Return the ``n`` documents with the smallest ids, for trial runs. Zero or ``None`` means no limit.

    Only the ids are ranked. The limit is applied as a filter, so predicate pushdown can skip most of the text.
    """
    if n is not None and n < 0:
        raise ValueError(f"the number of documents cannot be negative, got {n}")
    if not n:
        return corpus
    max_doc_id = (
        corpus.select("doc_id")
        .orderBy("doc_id")
        .limit(n)
        .agg(F.max("doc_id"))
        .first()[0]
    )
    return corpus.filter(F.col("doc_id") <= max_doc_id)


def tokenize(corpus: DataFrame, keep_punctuation: bool = True) -> DataFrame:
    """Replace the ``text`` column with its lowercased ``tokens``."""
    tokens = (
        tokens_of("text")
        if keep_punctuation
        else tokenize_and_strip_punctuation("text")
    )
    return corpus.withColumn("tokens", tokens).drop("text")


def preprocess(
    corpus: DataFrame, stop_lists: StopLists, keep_punctuation: bool = True
) -> DataFrame:
    """Replace ``text`` with ``terms`` by tokenizing it and removing the stop words for the row's ``lang``."""
    return stop_lists.remove_from(tokenize(corpus, keep_punctuation))


def explode_terms(documents: DataFrame, keep_termless: bool = False) -> DataFrame:
    """Explode ``terms`` into one ``term`` row per occurrence.

    A document with no terms is dropped, or kept with a null ``term`` if ``keep_termless`` is set.
    """
    # For a plain explode Catalyst infers a size filter, which would tokenize every text again.
    occurrences = documents.withColumn("term", F.explode_outer("terms")).drop("terms")
    return (
        occurrences if keep_termless else occurrences.filter(F.col("term").isNotNull())
    )


def explode_distinct_terms(documents: DataFrame) -> DataFrame:
    """Explode ``terms`` into one ``term`` row per distinct term in each document."""
    return documents.withColumn("term", F.explode(F.array_distinct("terms"))).drop(
        "terms"
    )


def build_term_bags(documents: DataFrame) -> DataFrame:
    """Replace ``terms`` with ``bag``, a bag-of-words array with one ``(term, tf)`` struct per distinct term.

    Counts are computed by sorting each document's terms and run-length encoding them.
    """
    terms = F.col("terms")
    offsets = F.col("run_edges")
    bag = F.transform(
        F.slice(offsets, 2, F.size(offsets)),
        lambda end, i: F.struct(
            terms[end - 1].alias("term"), (end - offsets[i]).cast("bigint").alias("tf")
        ),
    )
    return (
        documents.withColumn("terms", F.sort_array(terms))
        .withColumn("run_edges", run_edges(terms))
        .withColumn("bag", bag)
        .drop("terms", "run_edges")
    )


def materialize_bags(documents: DataFrame) -> tuple[DataFrame, int]:
    """Write the output of `build_term_bags` to shared scratch storage and return it with the document count.

    Use this in jobs that would otherwise tokenize the text repeatedly.
    """
    table = ScratchTable(
        build_term_bags(documents), "bags", wordy=True, n_docs=F.count("*")
    )
    return table.rows, table.metrics["n_docs"]


def run_edges(values: Column) -> Column:
    """Return the start offset of each run of equal values, then the array's size. An empty array has no offsets."""
    positions = F.sequence(F.lit(0), F.size(values))
    return F.filter(
        positions, lambda i: ~F.get(values, i - 1).eqNullSafe(F.get(values, i))
    )


def explode_bags(bags: DataFrame) -> DataFrame:
    """Explode ``bag`` into ``term, tf`` rows."""
    return (
        bags.select("*", F.inline_outer("bag"))
        .drop("bag")
        .filter(F.col("term").isNotNull())
    )


def term_counts(documents: DataFrame) -> DataFrame:
    """Explode ``terms`` into one ``term, tf`` row per distinct term in each document, where ``tf`` is the raw count."""
    return explode_bags(build_term_bags(documents))
