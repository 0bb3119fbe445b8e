"""UMass topic coherence (Mimno et al., 2011), based on the document co-occurrence of a topic's top terms."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themeloom.models.block import Block
from themeloom.models.matrix import DocumentMatrix
from themeloom.operators.lookup import lookup_join
from themeloom.operators.terms import explode_distinct_terms
from themeloom.operators.vectors import assemble_vectors
from themeloom.operators.vocabulary import Vocabulary, encode_terms
from themeloom.sources.scratch import ScratchTable, materialize

_PAIRS_PER_TASK = 2_000_000
_WORD_BITS = 64


def topic_coherence(
    descriptions: DataFrame,
    vocabulary: Vocabulary,
    documents: DataFrame,
    keys: Sequence[str],
    n: int = 10,
) -> DataFrame:
    """Return ``<keys>, n_terms, coherence`` for the first ``n`` term indices of each description.

    Duplicates, unknown indices and terms in no document are dropped; ``n_terms`` counts the rest. Coherence is the
    mean of ``ln((D(a, b) + 1) / D(a))`` over pairs where ``a`` precedes ``b``, or null if there are no pairs.
    """
    binary_vectors = assemble_vectors(
        encode_terms(explode_distinct_terms(documents), vocabulary.terms),
        weight=F.lit(1.0),
    )
    binary_vectors = binary_vectors.withColumn(
        "vocabulary_size", F.lit(vocabulary.size)
    )
    vectors = ScratchTable(
        binary_vectors, "vectors", n_entries=F.sum(F.size("indices"))
    )
    postings = vectors.rows.select(F.explode("indices").alias("term_index"))
    frequencies = materialize(
        postings.groupBy("term_index").agg(F.count("*").alias("df")), "frequencies"
    )

    top_indices = F.slice("term_indices", 1, n).cast("array<bigint>")
    top_terms = descriptions.select(
        *keys,
        F.posexplode_outer(F.array_distinct(top_indices)).alias("place", "term_index"),
    )
    observed_term = F.when(F.isnotnull("df"), F.struct("place", "df", "term_index"))
    topics = (
        lookup_join(top_terms, frequencies, ["term_index"], "left")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(observed_term)).alias("terms"))
    )
    pairs = materialize(_build_term_pairs(topics, keys, n), "term-pairs")

    matrix = DocumentMatrix(
        vectors.rows, width=1, n_entries=vectors.metrics["n_entries"] or 0
    )
    distinct_pairs = ScratchTable(
        pairs.select("term_index", "partner").dropna().distinct(),
        "wanted-pairs",
        n=F.count("*"),
    )
    n_chunks = max(1, math.ceil(distinct_pairs.metrics["n"] / _PAIRS_PER_TASK))
    block_counts = matrix.probe(
        distinct_pairs.rows,
        _count_cooccurrences,
        "term_index bigint, partner bigint, n bigint",
        n_chunks,
    )
    pair_counts = materialize(
        block_counts.groupBy("term_index", "partner").agg(F.sum("n").alias("n")),
        "pair-counts",
    )

    counted_pairs = lookup_join(pairs, pair_counts, ["term_index", "partner"], "left")
    score = F.log((F.coalesce("n", F.lit(0)) + 1) / F.col("first_df"))
    return counted_pairs.groupBy(*keys, "n_terms").agg(F.avg(score).alias("coherence"))


def _build_term_pairs(topics: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return up to ``n * (n - 1) / 2`` term pairs per topic, or a single null pair if the topic has none.

    The rarer term is used as the pair's ``term_index``, so that the pair is sent to as few blocks as possible.
    """

    def build_pair(first: Column, second: Column) -> Column:
        sort_keys = [
            F.struct(term["df"].alias("df"), term["term_index"].alias("index"))
            for term in (first, second)
        ]
        return F.struct(
            F.least(*sort_keys)["index"].alias("term_index"),
            F.greatest(*sort_keys)["index"].alias("partner"),
            first["df"].alias("first_df"),
        )

    def pair_with_later_terms(first: Column, position: Column) -> Column:
        return F.transform(
            F.slice("terms", position + 2, n), lambda second: build_pair(first, second)
        )

    pairs = F.flatten(F.transform("terms", pair_with_later_terms))
    return topics.select(*keys, F.size("terms").alias("n_terms"), F.inline_outer(pairs))


def _count_cooccurrences(block: Block, pairs: pa.Table) -> pa.Table:
    """Count the block's documents that contain both terms of each pair, using bitmasks of 64 documents at a time."""
    pairs = pairs.filter(np.isin(pairs["partner"].to_numpy(), block.keys)).select(
        ["term_index", "partner"]
    )
    first_rows, second_rows = (
        block.rows_of(terms.to_numpy()) for terms in pairs.columns
    )
    bits = np.uint64(1) << (block.owners % _WORD_BITS).astype(np.uint64)[:, None]
    split_points = block.first_strips[_WORD_BITS::_WORD_BITS]
    counts = np.zeros(len(pairs), np.int64)
    for term_rows, doc_bits in zip(
        np.split(block.term_rows, split_points),
        np.split(bits, split_points),
        strict=True,
    ):
        doc_masks = np.zeros(len(block.keys), np.uint64)
        np.bitwise_or.at(doc_masks, term_rows, doc_bits)
        counts += np.bitwise_count(doc_masks[first_rows] & doc_masks[second_rows])
    return pairs.append_column("n", pa.array(counts)).filter(counts > 0)
