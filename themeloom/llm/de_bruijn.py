"""Repeated path detection in a compacted word-level de Bruijn graph.

Every sequence of ``k`` words is an edge from its ``k - 1``-word prefix node to its suffix node, so a passage is
a walk through the graph. A node is a junction if walks enter or leave it by different edges, where starting or
ending at the node counts as an edge. The graph does not branch between junctions: a walk that traverses one edge
of such a path traverses all of them. Joining the junctions to the walks therefore compacts every path in one
step, regardless of its length (Minkin, Pham and Medvedev, "TwoPaCo", 2017).

Nodes and edges are 64-bit hashes, so collisions are expected in a large corpus. They only add junctions, because
a path counts as repeated only after its words are read from the source text and found at least twice.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeloom.llm.batches import map_texts
from themeloom.llm.words import Words, list_lengths, mix
from themeloom.sources.scratch import materialize


def repeated_paths(passages: DataFrame, k: int) -> DataFrame:
    """Return every occurrence of each non-branching path that appears at least twice.

    ``passages`` is a materialized table with a unique ``passage_id``, a ``text`` of at least ``k`` words, and the
    number of ``copies`` the row represents. The result has ``passage_id``, the word offsets ``start`` and ``end``,
    and ``path``, a digest of the words in that span. The spans cover exactly the repeated ``k``-word windows.
    """
    passage_id = F.col("passage_id")
    schema = "passage_id bigint, position int, node bigint, edges bigint"
    visits = map_texts(passages, partial(_visits, k), schema, "text", passage_id)
    nodes = visits.groupBy("node").agg(
        (F.min("edges") != F.max("edges")).alias("branches")
    )
    junctions = materialize(nodes.filter("branches").select("node"), "junctions")

    junction_visits = visits.join(junctions, "node", "left_semi")
    cuts = junction_visits.groupBy("passage_id").agg(
        F.collect_list("position").alias("cuts")
    )
    walks = passages.join(cuts, "passage_id", "left")
    schema = "passage_id bigint, copies bigint, start int, end int, path binary"
    compacted = map_texts(
        walks,
        partial(_extract_paths, k),
        schema,
        "text",
        passage_id,
        F.col("copies"),
        F.col("cuts"),
    )
    paths = materialize(compacted, "paths")

    occurrences = paths.groupBy("path").agg(F.sum("copies").alias("occurrences"))
    repeated = materialize(
        occurrences.filter(F.col("occurrences") > 1).select("path"), "repeated-paths"
    )
    return paths.join(repeated, "path", "left_semi").select(
        "passage_id", "start", "end", "path"
    )


def _visits(k: int, texts: pa.Array, ids: pa.Array) -> tuple:
    """Return each node visited by each walk, with a combined hash of its incoming and outgoing edges."""
    words = Words(texts)
    nodes = words.windows(k - 1)
    edges = words.windows(k)
    incoming_hashes = np.zeros(len(words) + 1, np.uint64)
    incoming_hashes[edges + 1] = words.window_hashes(edges, k)
    edge_hashes = mix(incoming_hashes[nodes]) + incoming_hashes[nodes + 1]
    node_hashes = words.window_hashes(nodes, k - 1)
    return (
        ids.take(words.owners[nodes]),
        words.positions[nodes],
        node_hashes.view(np.int64),
        edge_hashes.view(np.int64),
    )


def _extract_paths(
    k: int, texts: pa.Array, ids: pa.Array, copies: pa.Array, cuts: pa.Array
) -> tuple:
    """Split the walks at their junctions and hash the words of each resulting path."""
    words = Words(texts)
    is_boundary = (words.positions == 0) | (words.remaining == k - 1)
    is_boundary[
        np.repeat(words.bounds[:-1], list_lengths(cuts)) + cuts.flatten().to_numpy()
    ] = True
    nodes = np.flatnonzero(is_boundary)
    path_indices = np.flatnonzero(words.remaining[nodes] >= k)
    starts = nodes[path_indices]
    ends = nodes[path_indices + 1] + k - 1

    digests = [
        hashlib.blake2b(path, digest_size=16).digest()
        for path in words.joined(starts, ends)
    ]
    text_indices = words.owners[starts]
    start_positions = words.positions[starts]
    return (
        ids.take(text_indices),
        copies.take(text_indices),
        start_positions,
        start_positions + ends - starts,
        digests,
    )
