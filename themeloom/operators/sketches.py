"""Fixed-size sketches of a corpus, for sizing a job without shuffling the full vocabulary."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from themeloom.operators.lookup import lookup_join
from themeloom.operators.terms import explode_distinct_terms, explode_terms
from themeloom.sources.committed import CommittedTable

# Per-partition sketches are first merged into this many buckets, so no single task merges all of them.
_N_MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % _N_MERGE_BUCKETS).alias("lane")


def estimate_vocabulary_size(
    documents: DataFrame, precision_bits: int = 15
) -> DataFrame:
    """Return ``scope, lang, n_terms, n_distinct`` per language (scope ``lang``) and overall (scope ``all``).

    ``n_terms`` is exact. ``n_distinct`` comes from HyperLogLog sketches, with a standard error of about
    ``1.04 / sqrt(2 ** precision_bits)``: 0.6% by default.
    """
    occurrences = explode_terms(documents, keep_termless=True)
    buckets = occurrences.groupBy("lang", _merge_bucket()).agg(
        F.count("term").alias("n_terms"),
        F.hll_sketch_agg("term", precision_bits).alias("sketch"),
    )
    merge_aggs = [
        F.sum("n_terms").alias("n_terms"),
        F.hll_union_agg("sketch").alias("sketch"),
    ]
    per_language = buckets.groupBy("lang").agg(*merge_aggs)
    overall = per_language.agg(*merge_aggs).withColumn("scope", F.lit("all"))
    combined = per_language.withColumn("scope", F.lit("lang")).unionByName(
        overall, allowMissingColumns=True
    )
    estimate = F.hll_sketch_estimate("sketch").alias("n_distinct")
    return combined.select("scope", "lang", "n_terms", estimate).fillna(0)


def frequent_terms(documents: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return ``term, occurrences, n_terms`` for terms with roughly ``min_share`` or more of all ``n_terms`` occurrences.

    A single pass builds a frequent-items sketch whose frequency error is less than a quarter of ``min_share``.
    Every term at or above the threshold is therefore reported, and none below half of it.
    """
    n_reported = math.ceil(2 / min_share)
    n_tracked = math.ceil(16 / min_share)
    occurrences = explode_terms(documents)
    aggs = [
        F.count("*").alias("n_terms"),
        F.expr(f"approx_top_k_accumulate(term, {n_tracked}) AS sketch"),
    ]
    # Spark cannot combine zero sketches, so always include an empty one.
    buckets = (
        occurrences.groupBy(_merge_bucket())
        .agg(*aggs)
        .drop("lane")
        .union(occurrences.limit(0).agg(*aggs))
    )
    merged = buckets.agg(
        F.sum("n_terms").alias("n_terms"),
        F.expr(f"approx_top_k_combine(sketch, {n_tracked})").alias("sketch"),
    )
    counts = merged.select(
        "n_terms", F.inline(F.expr(f"approx_top_k_estimate(sketch, {n_reported})"))
    )
    frequent = counts.filter(F.col("count") >= 0.75 * min_share * F.col("n_terms"))
    return frequent.select(
        F.col("item").alias("term"), F.col("count").alias("occurrences"), "n_terms"
    )


def weight_quantiles(
    weights: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return ``lang, pct, n_values, tfidf``: approximate TF-IDF percentiles per language, within ``rank_error``."""
    quantiles = F.percentile_approx(
        "tfidf", [pct / 100 for pct in percentiles], math.ceil(1 / rank_error)
    )
    summary = weights.groupBy("lang").agg(
        F.count("*").alias("n_values"), quantiles.alias("tfidf")
    )
    pairs = F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "tfidf"))
    return summary.select("lang", "n_values", pairs).select(
        "lang", "pct", "n_values", "tfidf"
    )


class FrequencySketch:
    """A persisted count-min sketch of document frequencies (Cormode and Muthukrishnan, 2005).

    The table has at most ``depth * width`` rows of ``cell, n``, regardless of vocabulary size.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = CommittedTable(spark, f"{path}/counters")

    def build(
        self, documents: DataFrame, width: int = 1 << 19, depth: int = 3
    ) -> "FrequencySketch":
        """Build the sketch from the documents and commit it.

        An estimate exceeds the true frequency by ``error`` times the number of document-term pairs with a
        probability of at most ``(error * width) ** -depth``: by default, by 0.001% for 0.7% of the terms.
        """
        cells = explode_distinct_terms(documents).select(self._cells(width, depth))
        counters = cells.groupBy("cell").agg(F.count("*").alias("n"))
        self._table.commit(counters, width=width, depth=depth, n_docs=documents.count())
        return self

    def estimate(self, terms: DataFrame) -> DataFrame:
        """Return ``term, df, n_pairs`` for each ``term``. ``df`` is never underestimated; ``n_pairs`` is exact."""
        metadata = self._table.facts()
        counters = self._table.read()
        n_pairs = (counters.agg(F.sum("n")).first()[0] or 0) // metadata["depth"]
        cells = terms.select("term", self._cells(metadata["width"], metadata["depth"]))
        min_count = F.min(F.coalesce("n", F.lit(0)))
        return (
            lookup_join(cells, counters, ["cell"], "left")
            .groupBy("term")
            .agg(F.least(min_count, F.lit(metadata["n_docs"])).alias("df"))
            .withColumn("n_pairs", F.lit(n_pairs).cast("bigint"))
        )

    @staticmethod
    def _cells(width: int, depth: int) -> Column:
        cells = [
            row * width + F.pmod(F.xxhash64(F.lit(row), "term"), width)
            for row in range(depth)
        ]
        return F.explode(F.array(*cells)).alias("cell")
