"""Sparse document vectors, as ascending 64-bit ``indices`` and the ``weights`` that go with them."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from themeloom.functions.numbers import euclidean_norm
from themeloom.operators.bundles import Bundles
from themeloom.operators.lookup import lookup_join
from themeloom.operators.terms import term_counts, explode_bags
from themeloom.operators.vocabulary import Vocabulary, build_vocabulary
from themeloom.operators.weights import with_idf

_MAX_ML_VECTOR_SIZE = 2**31 - 1


@dataclass(frozen=True)
class Features:
    """A corpus ready for training: its vectors and the vocabulary, with ``df``, that was built from it.

    ``rows`` are the vectors next to their ``lang``, if that is known.
    """

    rows: DataFrame
    vocabulary: Vocabulary

    @property
    def vectors(self) -> DataFrame:
        """``doc_id, vocabulary_size, indices, weights``."""
        return self.rows.drop("lang")

    def count_entries(self) -> int:
        """The number of entries in all vectors, read off the vocabulary without building them."""
        return self.vocabulary.terms.agg(F.sum("df")).first()[0] or 0


def assemble_vectors(entries: DataFrame, weight: Column, *keys: str) -> DataFrame:
    """Gather ``doc_id, term_index`` rows into ``indices, weights``, keeping the per-document ``keys``.

    Zero weights stay. Rows with a null index add no entry, but their document gets a vector.
    """
    entry = F.when(
        F.col("term_index").isNotNull(), F.struct("term_index", weight.alias("weight"))
    )
    grouped = entries.groupBy("doc_id", *keys).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return grouped.select(
        "doc_id",
        *keys,
        F.col("entries.term_index").alias("indices"),
        F.col("entries.weight").alias("weights"),
    )


def vectorize_bags(
    bags: DataFrame, dictionary: DataFrame, weight: Column, *keys: str
) -> DataFrame:
    """``doc_id, <keys>, indices, weights`` for stored bags, and their ``lang`` if they have one.

    Entries travel under a number for their document, because an id such as a path is several times their size.

    :param dictionary: ``<keys>, term, term_index, df`` of these bags, and whatever ``weight`` needs besides ``tf``.
    """
    numbered = bags.withColumn("number", _collision_free_hash(bags, ["doc_id", *keys]))
    entries = lookup_join(
        explode_bags(numbered.select("number", *keys, "bag")),
        dictionary,
        [*keys, "term"],
        hits="df",
    )
    runs = entries.select(
        "number", "term_index", weight.cast("double").alias("weight")
    ).mapInArrow(
        _group_consecutive_entries,
        "number bigint, indices array<bigint>, weights array<double>",
    )
    labels = [
        name
        for name in dict.fromkeys(["doc_id", *keys, "lang"])
        if name in bags.columns
    ]
    parts = runs.select(
        "number", F.struct("indices", "weights").alias("run")
    ).unionByName(
        numbered.select("number", F.struct(*labels).alias("label")),
        allowMissingColumns=True,
    )
    # The runs are gathered already, so aggregating before the shuffle would only sort and spill them.
    groups = parts.repartition("number").groupBy("number")
    gathered = groups.agg(
        F.min("label").alias("label"), F.collect_list("run").alias("runs")
    ).filter(F.size("runs") > 0)
    joined = gathered.select(
        "label.*",
        *(F.flatten(f"runs.{name}").alias(name) for name in ("indices", "weights")),
    )
    ordered = joined.select(
        *labels, F.sort_array(F.arrays_zip("indices", "weights")).alias("entries")
    )
    return ordered.select(*labels, "entries.indices", "entries.weights")


def _collision_free_hash(rows: DataFrame, columns: Sequence[str]) -> Column:
    """A 64-bit hash of the columns under which no two different values of them in ``rows`` collide."""
    value = F.struct(*columns)
    for salt in count():
        number = F.xxhash64(
            F.lit(salt), *columns, *(F.isnull(name) for name in columns)
        )
        if (
            rows.groupBy(number)
            .agg((F.min(value) != F.max(value)).alias("collides"))
            .filter("collides")
            .isEmpty()
        ):
            return number


def _group_consecutive_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """One row for each run of consecutive entries of the same document."""
    for batch in filter(len, batches):
        numbers = batch["number"].to_numpy()
        edges = np.flatnonzero(
            np.concatenate([[True], numbers[1:] != numbers[:-1], [True]])
        ).astype(np.int32)
        indices, weights = (
            pa.ListArray.from_arrays(edges, batch[name])
            for name in ("term_index", "weight")
        )
        yield pa.record_batch(
            {"number": numbers[edges[:-1]], "indices": indices, "weights": weights}
        )


def vectorize(
    documents: DataFrame, vocabulary: Vocabulary, keep_empty: bool = False
) -> DataFrame:
    """Vectors of any documents in a given vocabulary: ``tf * idf`` if it has an ``idf``, else ``tf``.

    Unknown terms are dropped. With ``keep_empty``, a document that has only such terms gets an empty
    vector; a termless one never gets a row.
    """
    return _vectorize_counts(
        term_counts(documents), vocabulary, "left" if keep_empty else "inner", hits=None
    )


def vectorize_training_counts(counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like `vectorize` for the term counts that the vocabulary was built from, whose ``df`` it has."""
    return _vectorize_counts(counts, vocabulary, "inner", hits="df")


def vectorize_training_bags(bags: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like `vectorize_own_counts` for stored bags. Their ``lang``, if they have one, stays."""
    vectors = vectorize_bags(bags, vocabulary.terms, _term_weight_column(vocabulary))
    return _with_vocabulary_size(
        vectors, vocabulary, *{"lang"}.intersection(bags.columns)
    )


def _vectorize_counts(
    counts: DataFrame, vocabulary: Vocabulary, how: str, hits: str | None
) -> DataFrame:
    entries = lookup_join(
        counts.select("doc_id", "term", "tf"), vocabulary.terms, ["term"], how, hits
    )
    return _with_vocabulary_size(
        assemble_vectors(entries, _term_weight_column(vocabulary)), vocabulary
    )


def _term_weight_column(vocabulary: Vocabulary) -> Column:
    return F.col("tf") * (
        F.col("idf") if "idf" in vocabulary.terms.columns else F.lit(1.0)
    )


def _with_vocabulary_size(
    vectors: DataFrame, vocabulary: Vocabulary, *others: str
) -> DataFrame:
    size = F.lit(vocabulary.size).cast("bigint").alias("vocabulary_size")
    return vectors.select("doc_id", size, "indices", "weights", *others)


def tf_idf_features(documents: DataFrame) -> Features:
    """TF-IDF vectors over all terms of the documents."""
    bundles = Bundles(documents)
    return _build_features(
        bundles, with_idf(bundles.frequencies(), bundles.n_docs), F.col("idf")
    )


def count_features(documents: DataFrame, min_df: int = 1) -> Features:
    """Raw count vectors over the terms held by at least ``min_df`` documents."""
    bundles = Bundles(documents)
    return _build_features(
        bundles, bundles.frequencies().filter(F.col("df") >= min_df), F.lit(1.0)
    )


def _build_features(bundles: Bundles, terms: DataFrame, factor: Column) -> Features:
    vocabulary = build_vocabulary(terms)
    vectors = bundles.vectors(vocabulary, factor)
    return Features(
        _with_vocabulary_size(
            vectors, vocabulary, *{"lang"}.intersection(vectors.columns)
        ),
        vocabulary,
    )


def has_weight() -> Column:
    """Whether a vector has a positive entry."""
    return F.array_max("weights") > 0


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Scale vectors to length 1. Zero vectors have no direction and are left out."""
    norms = F.array_repeat(euclidean_norm(F.col("weights")), F.size("weights"))
    scaled = F.zip_with("weights", norms, lambda weight, norm: weight / norm)
    return vectors.filter(has_weight()).withColumn("weights", scaled)


def to_ml_vectors(vectors: DataFrame) -> DataFrame:
    """``doc_id, features`` with MLlib sparse vectors, for estimators outside this library.

    SQL has no constructor for them, so their storage form is spelled as JSON and parsed in the JVM.
    """
    size = F.when(
        F.col("vocabulary_size") <= _MAX_ML_VECTOR_SIZE, F.col("vocabulary_size")
    ).otherwise(
        F.raise_error(
            "MLlib vectors have 32-bit indices; prune or hash the vocabulary first"
        )
    )
    sparse = F.struct(
        F.lit(0).alias("type"),
        size.alias("size"),
        "indices",
        F.col("weights").alias("values"),
    )
    schema = StructType().add("features", VectorUDT())
    parsed = F.from_json(F.to_json(F.struct(sparse.alias("features"))), schema)
    return vectors.select("doc_id", parsed["features"].alias("features"))
