"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

SYLLABLES = {
    "en": "th er an ing ed wh ou st ly".split(),
    "de": "sch ung ei ch keit ü ß tz en".split(),
    "fr": "eau oi é ç aux ment è que le".split(),
    "ru": "ов ски ть ё на про ж ый ло".split(),
}

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "n_words score kept count key token text_key spans kept_text n_removed fingerprint component_id least words "
    "item_id contaminated containment token_ids decoded_text rank log_weight lang_pred input0 original value"
).split()


def generate_text(n_words: int, seed: int, lang: str = "en") -> str:
    """Generate text in a synthetic language. Texts with different seeds share no long word sequences."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "Two WORDS"),
    (6, "12 345 -- !! #*$%&|<>"),
    (
        7,
        "ÉCOLE İstanbul ΟΔΟΣ é \U0001d11e 漢字 no\xa0break next\x85line file\x1csep nul\0byte",
    ),
    (8, "same line\r\nsame line\nsame line\n\n \nsame line"),
    (9, "la " * 120),
    (10, "x" * 70_000),
    (11, generate_text(40_000, 11)),
    (12, generate_text(50, 12)),
    (12, generate_text(50, 12)),
    (13, generate_text(45, 13)),
    (13, generate_text(45, 14)),
    (None, generate_text(60, 15)),
    (None, None),
    (-5, "  it's <|endoftext|> THEY'RE\n\n\nend  "),
]


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with an extra column for each name in `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string").repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))
