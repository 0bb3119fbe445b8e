"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeloom.sources.scratch import ScratchTable


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return a ``node, root`` row for each non-root node in a graph of ``node, neighbour`` edges.

    The root is the smallest node in its component. Adjacency lists are never collected: each node's minimum
    neighbour is aggregated, materialized and joined back, so high-degree nodes are spread across tasks.
    The number of iterations grows with the logarithm of the component size.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    edges = ScratchTable(_orient_edges(edges_df).distinct(), "edges")
    while True:
        by_node = edges.rows.union(edges.rows.select(neighbour, node)).groupBy(node)
        stats_df = by_node.agg(
            F.least(F.min(neighbour), node).alias("least"), F.count("*").alias("degree")
        )
        stats = ScratchTable(
            stats_df,
            "hubs",
            unsettled=F.count_if((F.col("least") < node) & (F.col("degree") > 1)),
        )
        if not stats.metrics["unsettled"]:
            stats.discard()
            return edges.rows.toDF("node", "root")

        joined = edges.rows.join(
            stats.rows.select(node.alias("neighbour"), "least"), "neighbour"
        )
        large_star = ScratchTable(
            joined.select(node, F.col("least").alias("neighbour")), "edges"
        )
        minima = ScratchTable(
            large_star.rows.groupBy(node).agg(F.min(neighbour).alias("least")), "hubs"
        )
        relinked = large_star.rows.join(minima.rows, "node").select(neighbour, "least")
        small_star = ScratchTable(
            _orient_edges(
                relinked.union(minima.rows).toDF("node", "neighbour")
            ).distinct(),
            "edges",
        )
        for table in (edges, stats, large_star, minima):
            table.discard()
        edges = small_star


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "neighbour").alias("node"), F.least(
        "node", "neighbour"
    ).alias("neighbour")
    return edges_df.filter(F.col("node") != F.col("neighbour")).select(*endpoints)
