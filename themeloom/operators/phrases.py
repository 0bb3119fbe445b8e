"""Learn bigram phrases from a corpus and merge each occurrence into a single term."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themeloom.operators.lookup import lookup_join
from themeloom.sources.scratch import materialize

_SCORE_DECIMALS = 9

# Bigrams are salted by their second term, so that those with a frequent first term are spread across tasks.
_N_SALT_BUCKETS = 8
_BIGRAM_COUNTS_SCHEMA = "first string, lot int, second string, n bigint"


def learn_phrases(
    documents: DataFrame, min_count: int = 5, min_score: float = 0.5
) -> DataFrame:
    """Find collocations of two distinct terms. Returns ``first, second, n_pair, n_first, n_second, score``.

    A bigram must occur at least ``min_count`` times. Its ``score`` is the normalized pointwise mutual
    information (Bouma, 2009): 0 for independent terms and 1 for terms that always occur together.
    """
    # Unigrams are counted as bigrams with a null second term, so one pre-aggregated shuffle produces both counts.
    is_unigram = F.col("second").isNull()
    partial_counts = (
        documents.select("terms")
        .mapInArrow(count_followers, _BIGRAM_COUNTS_SCHEMA)
        .repartition("first", "lot")
    )
    counts = (
        partial_counts.groupBy("first", "lot", "second")
        .agg(F.sum("n").alias("count"))
        .drop("lot")
    )
    frequent = materialize(counts.filter(F.col("count") >= min_count), "phrase-counts")
    n_tokens = documents.agg(F.sum(F.array_size("terms"))).first()[0] or 0

    bigrams = frequent.filter(~is_unigram).withColumnRenamed("count", "n_pair")
    for column in ("first", "second"):
        unigrams = frequent.filter(is_unigram).select(
            F.col("first").alias(column), F.col("count").alias(f"n_{column}")
        )
        bigrams = lookup_join(bigrams, unigrams, [column])
    n_pair, n_first, n_second = (
        F.col(name).cast("double") for name in ("n_pair", "n_first", "n_second")
    )
    score = F.round(
        F.log(n_pair * n_tokens / (n_first * n_second)) / F.log(n_tokens / n_pair),
        _SCORE_DECIMALS,
    )
    scored = bigrams.select(
        "first", "second", "n_pair", "n_first", "n_second", score.alias("score")
    )
    return scored.filter(F.col("score") >= min_score)


def apply_phrases(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """Merge each phrase occurrence into one space-separated entry of ``terms``, and count the merges in ``n_joined``.

    Merging is greedy from left to right and uses each term at most once. ``doc_id`` must be unique and non-null.
    Both inputs are read more than once, so they should be materialized. The phrases may come from another corpus.
    """
    matches = lookup_join(
        _extract_bigrams(documents),
        phrases.select("first", "second"),
        ["first", "second"],
        "left_semi",
    )
    position = F.col("place")
    window = Window.partitionBy("doc_id").orderBy("place")
    is_chain_start = ~F.lag(position).over(window).eqNullSafe(position - 1)
    chained = matches.select(
        "doc_id",
        position,
        F.max(F.when(is_chain_start, position)).over(window).alias("chain_start"),
    )
    # Keep every other match in an overlapping chain, because each merge consumes the first term of the next match.
    non_overlapping = chained.filter((position - F.col("chain_start")) % 2 == 0)
    starts = non_overlapping.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(position)).alias("phrase_starts")
    )

    docs_with_starts = documents.join(
        materialize(starts, "phrase-starts"), "doc_id", "left"
    )
    positions = F.coalesce("phrase_starts", F.array())
    new_columns = {
        "terms": _merge_bigrams(F.col("terms"), positions),
        "n_joined": F.array_size(positions).cast("bigint"),
    }
    return docs_with_starts.withColumns(new_columns).drop("phrase_starts")


def count_followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count bigrams of distinct terms in each batch, yielding ``first, lot, second, n``.

    ``lot`` is the salt bucket, and a null ``second`` marks a unigram count. Most bigrams are rare, so aggregating
    all of a task's bigrams would spill. Each output batch is ordered, so it compresses well.
    """
    for batch in batches:
        encoded = batch["terms"].flatten().dictionary_encode()
        terms, codes = encoded.dictionary, encoded.indices.fill_null(
            -1
        ).to_numpy().astype(np.int64)
        if not len(terms):
            continue
        doc_indices = pc.list_parent_indices(batch["terms"]).to_numpy()
        first_codes = codes[:-1]
        second_codes = codes[1:]
        is_bigram = (
            (doc_indices[:-1] == doc_indices[1:])
            & (first_codes != second_codes)
            & (first_codes >= 0)
            & (second_codes >= 0)
        )
        unigram_codes = codes[codes >= 0]
        first_codes = np.concatenate([first_codes[is_bigram], unigram_codes])
        second_codes = np.concatenate(
            [second_codes[is_bigram], np.full(len(unigram_codes), len(terms))]
        )

        salts = np.array(
            [
                zlib.crc32(term) % _N_SALT_BUCKETS
                for term in terms.cast(pa.binary()).to_numpy(False)
            ]
            + [0]
        )
        packed_keys, counts = np.unique(
            (first_codes * _N_SALT_BUCKETS + salts[second_codes]) * len(salts)
            + second_codes,
            return_counts=True,
        )
        salted_keys, second_codes = np.divmod(packed_keys, len(salts))
        yield pa.record_batch(
            {
                "first": terms.take(salted_keys // _N_SALT_BUCKETS),
                "lot": (salted_keys % _N_SALT_BUCKETS).astype(np.int32),
                "second": terms.take(
                    pa.array(second_codes, mask=second_codes == len(terms))
                ),
                "n": counts,
            }
        )


def _extract_bigrams(documents: DataFrame) -> DataFrame:
    """Return ``doc_id, place, first, second`` per term occurrence. ``second`` is null for a document's last term."""
    terms = F.col("terms")
    bigrams = F.transform(
        terms,
        lambda term, i: F.struct(
            term.alias("first"), F.get(terms, i + 1).alias("second")
        ),
    )
    return documents.select(
        "doc_id", F.posexplode(bigrams).alias("place", "pair")
    ).select("doc_id", "place", "pair.*")


def _merge_bigrams(terms: Column, starts: Column) -> Column:
    """Merge the bigram at each position in ``starts`` into one term. Bigrams must be in order and must not overlap."""

    def slice_gap(phrase_index: Column, end: Column) -> Column:
        """Return the terms from the end of phrase ``phrase_index - 1`` up to, but not including, ``end``."""
        gap_start = F.coalesce(F.get(starts, phrase_index - 1) + 2, F.lit(0))
        return F.slice(terms, gap_start + 1, end - gap_start)

    def build_segment(start: Column, phrase_index: Column) -> Column:
        return F.concat(
            slice_gap(phrase_index, start),
            F.array(F.concat_ws(" ", terms[start], terms[start + 1])),
        )

    return F.concat(
        F.flatten(F.transform(starts, build_segment)),
        slice_gap(F.array_size(starts), F.array_size(terms)),
    )
