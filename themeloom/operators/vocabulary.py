"""Vocabularies that map terms to consecutive indices in code point order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeloom.operators.lookup import lookup_join
from themeloom.operators.ranking import number_rows
from themeloom.operators.terms import explode_distinct_terms


class EmptyVocabularyError(ValueError):
    """Raised when no terms remain to build a model from."""


@dataclass(frozen=True)
class Vocabulary:
    """A materialized table of ``term, term_index``, optionally with ``df`` and ``idf``, and its row count."""

    terms: DataFrame
    size: int

    def require_terms(self) -> None:
        if self.size == 0:
            raise EmptyVocabularyError(
                "the vocabulary is empty: no document has a term left after filtering, so there are no topics"
            )


def build_vocabulary(terms: DataFrame) -> Vocabulary:
    """Build a vocabulary by adding a 0-based ``term_index`` to a table with one row per ``term``."""
    return Vocabulary(*number_rows(terms, ["term"], "term_index"))


def prune_terms(
    frequencies: DataFrame, n_docs: int, min_df: int = 1, max_share: float = 1.0
) -> DataFrame:
    """Keep terms whose document frequency is at least ``min_df`` and at most ``max_share`` of all documents."""
    return frequencies.filter(
        (F.col("df") >= min_df) & (F.col("df") / n_docs <= max_share)
    )


def encode_terms(rows: DataFrame, indexed_terms: DataFrame) -> DataFrame:
    """Replace ``term`` with its ``term_index`` from ``indexed_terms``, dropping rows with out-of-vocabulary terms."""
    return lookup_join(rows, indexed_terms.select("term", "term_index"), ["term"]).drop(
        "term"
    )


def index_unseen_terms(documents: DataFrame, indexed_terms: DataFrame) -> Vocabulary:
    """Index the documents' terms that are missing from ``indexed_terms``, starting after its maximum index."""
    max_index = indexed_terms.agg(F.max("term_index")).first()[0]
    unseen = (
        explode_distinct_terms(documents)
        .select("term")
        .distinct()
        .join(indexed_terms, "term", "left_anti")
    )
    return Vocabulary(
        *number_rows(
            unseen, ["term"], "term_index", 0 if max_index is None else max_index + 1
        )
    )
