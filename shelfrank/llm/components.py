"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, least

from shelfrank.operators.relational import skew_safe_join
from shelfrank.operators.tiles import count_chunks
from shelfrank.session import materialize, materialize_and_measure

_EDGES_PER_TASK = 500_000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, root) for every node in a two-column edge list, where ``root`` is the smallest reachable node.

    Self-loops are ignored. The number of iterations is logarithmic in component size, even for a path graph. Each step
    is a per-node minimum and a skew-safe join, so no single task collects all edges of a high-degree node.
    """
    endpoints = edge_list.toDF("one", "other").filter("one <> other")
    edges = endpoints.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    ).distinct()
    edges, edge_stats = materialize_and_measure(edges, n_links=count("*"))
    # No step increases the edge count, so derive the partition count from it rather than from the source corpus.
    n_partitions = count_chunks(edge_stats.n_links, _EDGES_PER_TASK)
    edges = edges.coalesce(n_partitions)
    while True:
        neighbors = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbor)"
        )
        root = least(F.min("neighbor"), "node")
        nodes = (
            neighbors.groupBy("node")
            .agg(root.alias("root"), count("*").alias("degree"))
            .coalesce(n_partitions)
        )
        nodes, node_stats = materialize_and_measure(
            nodes, n_unsettled=count_if(expr("root < node AND degree > 1"))
        )
        if not node_stats.n_unsettled:
            return nodes.select("node", "root")

        # Large-star: connect each node's larger neighbors to the minimum of the node and its neighbors.
        large_star = skew_safe_join(
            edges, nodes.selectExpr("node AS low", "root"), "low"
        ).selectExpr("high", "root AS low")
        # Small-star: connect each node and its smaller neighbors to the minimum among them.
        with_roots = skew_safe_join(
            large_star,
            large_star.groupBy("high").agg(F.min("low").alias("root")),
            "high",
        )
        small_star = with_roots.selectExpr(
            "if(low = root, high, low) AS high", "root AS low"
        )
        edges = materialize(small_star.distinct().coalesce(n_partitions))
