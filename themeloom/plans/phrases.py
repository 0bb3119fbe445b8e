"""Merge bigram phrases in a corpus into single terms, as a preprocessing step for weighting or training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from themeloom.operators.phrases import apply_phrases, learn_phrases
from themeloom.sources.scratch import ScratchTable, scratch_scope
from themeloom.sources.tables import write_table


@dataclass(frozen=True)
class PhraseTables:
    """The outputs of `write_phrase_tables`, read back from storage."""

    phrases: DataFrame
    documents: DataFrame


def write_phrase_tables(
    documents: DataFrame, output: str, min_count: int = 5, min_score: float = 0.5
) -> PhraseTables:
    """Write new ``phrases`` and ``documents`` tables to ``output``. The input is computed only once."""
    with scratch_scope(documents.sparkSession):
        documents = ScratchTable(documents, "terms", wordy=True).rows
        phrases = write_table(
            learn_phrases(documents, min_count, min_score), f"{output}/phrases"
        )
        return PhraseTables(
            phrases,
            write_table(apply_phrases(documents, phrases), f"{output}/documents"),
        )
