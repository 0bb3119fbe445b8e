"""Finding short benchmark items inside long documents, with DataFrame functions only.

A document contains an item if it has at least a given share of the item's distinct word shingles. Their Jaccard
similarity then still falls with the document's size, so no one length of MinHash signature suits all documents.
As in LSH Ensemble (Zhu et al., 2016), sets are partitioned by size and each partition is tuned to its upper
bound. Signatures are bottom-k: the k least values of one hash function over a set's shingles.

- An item's signature is longer than the number of shingles that a document may lack of the largest item in its
  partition. A document that contains the item must therefore have a known number of the signature's values.
- A document's signature is long enough, for the largest document in its partition, to reach past the signatures
  of all items that could fit in there. It falls short with a probability below `MISS_PROBABILITY`.

Pairs whose signatures share enough values are verified on the shingles themselves.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themeloom.llm.batches import content_hash, temp_column_name, sanitize_utf8
from themeloom.operators.lookup import lookup_join
from themeloom.sources.scratch import materialize, materialize_steps

MISS_PROBABILITY = 1e-9

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_EXTRA_MATCHES = 2
_COMMON_SHINGLE_THRESHOLD = 8
_PARTITIONS_PER_DOUBLING = 2
_UPPER_BOUNDS = [
    math.ceil(2 ** (step / _PARTITIONS_PER_DOUBLING))
    for step in range(31 * _PARTITIONS_PER_DOUBLING + 1)
]


@dataclass(frozen=True)
class ContainmentRule:
    """A document contains an item if it has at least a ``threshold`` fraction of the item's shingles.

    A shingle is ``shingle_words`` consecutive words, and words are lowercased runs of letters and digits. A shorter
    text forms a single shingle, so such an item only matches a document with exactly those words. Null texts and
    texts with no words never match.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"{self} needs at least one word and a threshold above 0 and up to 1"
            )

    def may_lack(self, n_shingles: Column) -> Column:
        return F.floor(n_shingles * (1 - self.threshold) + 1e-9)


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule | None = None
) -> DataFrame:
    """Flag documents whose full ``text`` contains any of the ``items``, given as ``item_id, text`` rows.

    Adds ``contaminated``, the match count ``n_items``, and the best match's ``item_id`` and ``containment``
    (null and 0 for a clean document). Ties go to the smallest id. Use `find_contained_items` to get all pairs.

    Document ids are unused, so they may be null or duplicated. Duplicate items count once, and items with a null
    id are included. All input rows are returned. Existing columns with the same names are overwritten.
    """
    key_col = temp_column_name()
    summary_col = temp_column_name()
    summary = F.struct(
        F.count("*").alias("n_items"),
        F.min_by(
            "item_id", F.struct(-F.col("containment"), F.isnull("item_id"), "item_id")
        ).alias("item_id"),
        F.max("containment").alias("containment"),
    )

    def summarize_matches() -> DataFrame:
        return (
            find_contained_items(docs, items, rule)
            .groupBy("text_key")
            .agg(summary)
            .toDF(key_col, summary_col)
        )

    summaries = materialize_steps(docs.sparkSession, summarize_matches, "leaks")
    joined = lookup_join(
        docs.withColumn(key_col, content_hash("text")), summaries, [key_col], "left"
    )
    output_columns = {
        "contaminated": F.col(summary_col).isNotNull(),
        "n_items": F.coalesce(F.col(summary_col)["n_items"], F.lit(0)),
        "item_id": F.col(summary_col)["item_id"],
        "containment": F.coalesce(F.col(summary_col)["containment"], F.lit(0.0)),
    }
    return joined.withColumns(output_columns).drop(key_col, summary_col)


def find_contained_items(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule | None = None
) -> DataFrame:
    """Return a ``text_key, item_id, containment`` row for each distinct text and each item it contains."""
    rule = rule or ContainmentRule()
    texts = docs.select(content_hash("text").alias("text_key"), "text")
    items = items.select(content_hash("text").alias("item_key"), "item_id", "text")
    item_texts = _with_words(items.drop("item_id").distinct())
    item_sets = materialize(
        item_texts.select("item_key", _shingles(rule).alias("shingles"), _hashes(rule)),
        "items",
    )

    index = _item_signatures(item_sets, rule)
    matches = lookup_join(
        _document_signatures(texts, index, rule), index.drop("fewest_shared"), ["value"]
    )
    match_counts = matches.groupBy("text_key", "item_key", "min_matches").count()
    candidates = match_counts.filter(F.col("count") >= F.col("min_matches")).select(
        "text_key", "item_key"
    )
    verified = _verify(materialize(candidates, "candidates"), texts, item_sets, rule)
    return verified.join(items.drop("text").distinct(), "item_key").select(
        "text_key", "item_id", "containment"
    )


def _item_signatures(item_sets: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return one row per hash ``value`` in each item's signature.

    Any of an item's hashes would be valid. Those shared by many items, such as boilerplate phrases, are selected
    last, because each would pair all of those items with every document that contains the phrase.
    """
    hashes = item_sets.select(
        "item_key",
        F.array_size("hashes").alias("size"),
        F.explode("hashes").alias("value"),
    )
    common_hashes = (
        hashes.groupBy("value")
        .count()
        .filter(F.col("count") > _COMMON_SHINGLE_THRESHOLD)
    )
    window = Window.partitionBy("item_key").orderBy(F.asc_nulls_first("count"), "value")
    ranked = lookup_join(hashes, common_hashes, ["value"], "left").withColumn(
        "rank", F.row_number().over(window)
    )

    size = F.col("size")
    length = F.least(
        rule.may_lack(F.lit(_UPPER_BOUNDS)[_size_partition(size)]) + _EXTRA_MATCHES,
        size,
    )
    return ranked.filter(F.col("rank") <= length).select(
        "item_key",
        (size - rule.may_lack(size)).alias("fewest_shared"),
        (length - rule.may_lack(size)).alias("min_matches"),
        "value",
    )


def _document_signatures(
    texts: DataFrame, index: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return one row per hash ``value`` in each document's signature."""
    max_hashes = dict(
        index.groupBy(_size_partition(F.col("fewest_shared")))
        .agg(F.max("value"))
        .collect()
    )
    lengths, hash_fraction = [], 0.0
    for partition, upper_bound in enumerate(_UPPER_BOUNDS):
        if partition in max_hashes:
            hash_fraction = max(
                hash_fraction, (max_hashes[partition] + 2**63 + 1) / 2**64
            )
        lengths.append(signature_length(upper_bound, hash_fraction))
    signature = F.slice(
        "hashes", 1, F.lit(lengths)[_size_partition(F.array_size("hashes"))]
    )
    return (
        _with_words(texts)
        .select("text_key", _hashes(rule))
        .select("text_key", F.explode(signature).alias("value"))
    )


def signature_length(n_shingles: int, reach: float) -> int:
    """Return a Bernstein bound on how many shingles hash into the lowest ``reach`` fraction of the hash range."""
    if not reach:
        return 0
    neg_log_prob = -math.log(MISS_PROBABILITY)
    margin = (
        math.sqrt(2 * neg_log_prob * n_shingles * reach * (1 - reach))
        + 2 * neg_log_prob / 3
    )
    return min(n_shingles, math.ceil(n_shingles * reach + margin), 2**30)


def _verify(
    candidates: DataFrame, texts: DataFrame, item_sets: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return the candidates that meet the threshold. Only their texts are reprocessed, after deduplication."""
    candidate_texts = lookup_join(
        texts, candidates.select("text_key"), ["text_key"], "left_semi"
    ).distinct()
    items_with_size = item_sets.withColumn("size", F.array_size("shingles"))
    item_shingles = items_with_size.select(
        "item_key", "size", F.explode("shingles").alias("shingle")
    )
    doc_shingles = _with_words(candidate_texts).select(
        "text_key", F.explode(_shingles(rule)).alias("shingle")
    )
    shared_shingles = lookup_join(
        doc_shingles, item_shingles.select("shingle"), ["shingle"], "left_semi"
    )
    matches = candidates.join(item_shingles, "item_key").join(
        shared_shingles, ["text_key", "shingle"], "left_semi"
    )

    size, n_shared = F.col("size"), F.col("count")
    contained = (
        matches.groupBy("text_key", "item_key", "size")
        .count()
        .filter(size - n_shared <= rule.may_lack(size))
    )
    return contained.select(
        "text_key", "item_key", (n_shared / size).alias("containment")
    )


def _size_partition(size: Column) -> Column:
    return F.ceil(F.log2(F.greatest(size, F.lit(1))) * _PARTITIONS_PER_DOUBLING).cast(
        "int"
    )


def _with_words(texts: DataFrame) -> DataFrame:
    text = F.lower(F.coalesce(sanitize_utf8("text"), F.lit("")))
    return texts.withColumn(
        "words", F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    ).drop("text")


def _map_shingles(rule: ContainmentRule, func) -> Column:
    """Apply ``func`` to each shingle of the ``words`` column and return the distinct results."""
    n_words = F.array_size("words")
    starts = F.sequence(
        F.lit(1), F.greatest(n_words - rule.shingle_words + 1, F.lit(1))
    )
    results = F.transform(
        starts, lambda start: func(F.slice("words", start, rule.shingle_words))
    )
    return F.array_distinct(F.when(n_words > 0, results).otherwise(F.array()))


def _shingles(rule: ContainmentRule) -> Column:
    return _map_shingles(rule, lambda words: F.concat_ws(" ", words))


def _hashes(rule: ContainmentRule) -> Column:
    return F.sort_array(_map_shingles(rule, F.xxhash64)).alias("hashes")
