"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar 2002; Manku, Jain and Das Sarma 2007).

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` byte positions. An inverted index on
positional bytes generates candidate pairs. Candidates with enough matching bytes are then verified by their
exact Hamming distance.

A posting list for a single positional byte would hold 1/256 of the corpus, so the index stores intersections of
four lists. They are chosen so that every pair with enough matches shares at least one, giving no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themeloom.llm.batches import content_hash, temp_column_name, with_text_columns
from themeloom.llm.components import connected_components
from themeloom.llm.words import Words, list_lengths, positions_in_group
from themeloom.operators.lookup import lookup_join
from themeloom.sources.scratch import ScratchTable, materialize, materialize_steps
from themeloom.sources.tables import repartition_by_keys

SEED = 42

_N_BYTES = 8
_KEY_BYTES = 4
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a ``fingerprint`` column with the SimHash of each full ``text`` as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64 hash of more than
    half the shingles, counting duplicates. A text with fewer than ``shingle_words`` words is a single shingle, and
    null or blank texts have fingerprint 0.
    """
    return with_text_columns(
        docs,
        partial(_compute_fingerprints, shingle_words),
        "fingerprint bigint",
        "text",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id, fingerprint, component_id`` for each ``doc_id, text`` row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and ``component_id``
    is the minimum id in the connected component. Sharing an id does not connect rows. Rows with null ids are grouped
    normally, and a group with only null ids has a null ``component_id``. Duplicate rows are preserved, and other
    columns are ignored.
    """
    simhash_df = materialize(
        with_fingerprints(docs, shingle_words).select("doc_id", "fingerprint"),
        "fingerprints",
    )
    group_min_df = _min_per_group(simhash_df, F.col("doc_id"), max_distance)
    return simhash_df.join(group_min_df, "fingerprint").select(
        "doc_id", "fingerprint", F.col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to exactly one row per `near_duplicate_groups` group, preserving all columns.

    The row with the minimum ``doc_id`` is kept, with nulls last and ties broken by content hash. Among rows with
    the same id and text, an arbitrary one is kept. Null and blank texts form a single group.
    """
    key_col = temp_column_name()
    row_key = content_hash(
        F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text")
    )
    keyed_df = docs.withColumn(key_col, row_key)
    simhash_df = materialize(
        with_fingerprints(keyed_df, shingle_words).select(
            "doc_id", key_col, "fingerprint"
        ),
        "fingerprints",
    )
    group_min_df = _min_per_group(
        simhash_df,
        F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", key_col),
        max_distance,
    )

    counts_df = (
        simhash_df.groupBy("fingerprint", key_col)
        .count()
        .join(group_min_df, "fingerprint")
    )
    is_first = F.col("least")[key_col] == F.col(key_col)
    duplicates = counts_df.filter(~is_first | (F.col("count") > 1)).select(
        key_col, is_first.alias("is_first")
    )
    duplicates = ScratchTable(duplicates, "surplus-rows", n_tied=F.count_if("is_first"))
    deduped_df = lookup_join(
        keyed_df, duplicates.rows.select(key_col), [key_col], "left_anti"
    )
    if duplicates.metrics["n_tied"]:
        tied_df = lookup_join(
            keyed_df,
            duplicates.rows.filter("is_first").select(key_col),
            [key_col],
            "left_semi",
        )
        deduped_df = deduped_df.unionByName(tied_df.dropDuplicates([key_col]))
    return deduped_df.drop(key_col)


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3, max_list_size: int = 1024
) -> DataFrame:
    """Build ``node, neighbour`` edges between distinct ``fingerprint`` values within ``max_distance`` bits.

    Posting lists longer than ``max_list_size`` are split repeatedly on additional bits. The unmasked bits are
    partitioned into ``max_distance + 1`` blocks, and a near-duplicate pair must match in at least one. This bounds
    the comparisons per fingerprint regardless of skew. Tasks emit only a spanning forest, which has the same
    connected components as the full set of near-duplicate pairs.
    """
    if not 0 <= max_distance < _N_BYTES or max_list_size < 2**max_distance:
        raise ValueError(
            f"max_distance must be from 0 to {_N_BYTES - 1}, and max_list at least 2 to that power"
        )
    postings_df = _split_posting_lists(
        fingerprints.withColumn("key", F.lit(0)),
        F.lit(index_masks(_N_BYTES - max_distance)),
    )
    is_oversized = F.col("count") > max_list_size
    short_list_dfs = []
    while True:
        sizes_df = postings_df.groupBy("key", "mask").count().filter(F.col("count") > 1)
        refined_masks = F.when(
            is_oversized, _refine_mask(F.col("mask"), max_distance + 1)
        ).alias("finer")
        list_stats = ScratchTable(
            sizes_df.select("key", "count", refined_masks),
            "posting-lists",
            n_long=F.count_if(is_oversized),
        )
        members_df = postings_df.join(list_stats.rows, "key")
        if not list_stats.metrics["n_long"]:
            break
        members_df = materialize(members_df, "postings")
        short_list_dfs.append(members_df.filter(~is_oversized))
        postings_df = _split_posting_lists(
            members_df.filter(is_oversized), F.col("finer")
        )

    grouped_postings = repartition_by_keys(
        reduce(DataFrame.union, short_list_dfs, members_df), "key"
    ).groupBy("key")
    posting_lists_df = grouped_postings.agg(
        F.collect_list("fingerprint").alias("members")
    ).drop("key")
    return posting_lists_df.mapInArrow(
        partial(_link_posting_lists, max_distance), "node bigint, neighbour bigint"
    )


def _split_posting_lists(members_df: DataFrame, masks: Column) -> DataFrame:
    """Assign each posting list member to one sublist per mask, keyed by its masked fingerprint bits."""
    exploded_df = members_df.select(
        "key", "fingerprint", F.explode(masks.cast("array<bigint>")).alias("mask")
    )
    return exploded_df.withColumn(
        "key", F.xxhash64("key", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )


def _refine_mask(mask: Column, n_blocks: int) -> Column:
    bits = F.expr("transform(sequence(0, 63), n -> shiftleft(1L, n))")
    unset_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)

    def extend_mask(block: int) -> Column:
        return F.aggregate(
            F.filter(unset_bits, lambda _, i: i % n_blocks == block),
            mask,
            lambda acc, x: acc.bitwiseOR(x),
        )

    return F.array(*map(extend_mask, range(n_blocks)))


def index_masks(min_matches: int) -> list[int]:
    """Choose byte masks by greedy set cover, so that any ``min_matches`` byte positions fully contain some mask."""
    candidates = [
        set(positions)
        for positions in combinations(range(_N_BYTES), min(_KEY_BYTES, min_matches))
    ]
    uncovered, masks = [
        set(matches) for matches in combinations(range(_N_BYTES), min_matches)
    ], []
    while uncovered:
        best = max(
            candidates,
            key=lambda candidate: sum(candidate <= matches for matches in uncovered),
        )
        uncovered = [matches for matches in uncovered if not best <= matches]
        masks.append(
            int.from_bytes(
                bytes(0xFF * (byte_index in best) for byte_index in range(_N_BYTES)),
                signed=True,
            )
        )
    return masks


def _min_per_group(df: DataFrame, value: Column, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with the minimum ``value`` in its near-duplicate group, as ``least``."""

    def compute_group_min() -> DataFrame:
        distinct_df = materialize(
            df.groupBy("fingerprint").agg(F.min(value).alias("least")),
            "distinct-prints",
        )
        roots_df = connected_components(
            build_fingerprint_edges(distinct_df, max_distance)
        ).toDF("fingerprint", "root")
        members_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        groups_df = materialize(
            members_df.groupBy("root").agg(F.min("least").alias("least")), "groups"
        )
        return (
            members_df.drop("least")
            .join(groups_df, "root")
            .select("fingerprint", "least")
        )

    return materialize_steps(df.sparkSession, compute_group_min, "least-of-group")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    starts = np.flatnonzero((words.remaining >= shingle_words) | (words.positions == 0))
    shingles = words.joined(
        starts, starts + np.minimum(words.remaining[starts], shingle_words)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(starts)
    )

    text_indices = words.owners[starts]
    majority_threshold = np.bincount(text_indices, minlength=len(texts))[:, None] / 2
    fingerprints = np.empty((len(texts), _N_BYTES), np.uint8)
    for byte_index, byte_values in enumerate(
        hashes.view(np.uint8).reshape(-1, _N_BYTES).T
    ):
        histograms = np.bincount(
            text_indices * 256 + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        fingerprints[:, byte_index] = np.packbits(
            histograms @ _BITS_OF_BYTE > majority_threshold, bitorder="little"
        )
    return [fingerprints.view("<i8").ravel()]


def _link_posting_lists(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        nodes, node_indices = np.unique(members, return_inverse=True)
        parents = np.arange(len(nodes))
        for left, right in _find_close_pairs(
            members.view(np.uint64), list_lengths(batch["members"]), max_distance
        ):
            _union_components(parents, node_indices[left], node_indices[right])
        non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
        yield pa.record_batch(
            {
                "node": nodes[non_roots],
                "neighbour": nodes[_find_roots(parents, non_roots)],
            }
        )


def _find_close_pairs(
    members: np.ndarray, list_sizes: np.ndarray, max_distance: int
) -> Iterator[tuple]:
    """Yield index pairs of near-duplicates in each posting list, comparing one lag at a time to keep memory linear."""
    positions = positions_in_group(list_sizes)
    right_indices = np.arange(len(members))
    for lag in range(1, list_sizes.max(initial=0)):
        right_indices = right_indices[positions[right_indices] >= lag]
        diff_bits = members[right_indices] ^ members[right_indices - lag]
        n_matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(n_matching_bytes >= _N_BYTES - max_distance)
        verified = right_indices[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        yield verified - lag, verified


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = (
            np.minimum(left, right)[left != right],
            np.maximum(left, right)[left != right],
        )
        np.minimum.at(parents, right, left)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[nodes] = roots = ancestors
    return roots
