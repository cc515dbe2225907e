"""Approximate k-nearest-neighbor graph, refined iteratively with joins (NN-descent; Dong et al., 2011).

A neighbor's neighbor is likely a neighbor. Each iteration runs a local join that compares a hub's forward and reverse
neighbors pairwise, and every vector keeps its best candidates so far. An iteration costs the number of vectors times
the squared graph degree (``width``). Exact neighbors of a small audit sample decide when to stop or raise the degree.

Shuffle volume scales with the number of hub members rather than pairs, so a large graph is first refined in large hubs:
each vector is assigned to the hubs of its nearest sampled pivots. This needs neither clustering nor a higher degree.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from shelfrank.functions.hashing import hash_bucket, seeded_hash
from shelfrank.kernels.local_join import join_tile
from shelfrank.kernels.measures import MEASURES, dense_scorer
from shelfrank.operators.asks import Approximation, TopKRequests
from shelfrank.operators.ordering import top_k
from shelfrank.operators.ranking import ranking_order
from shelfrank.operators.relational import skew_safe_join, union_tables
from shelfrank.operators.tile_search import TileSearch
from shelfrank.operators.tiles import apply_per_tile, count_chunks, type_of
from shelfrank.session import TaskSizes, materialize, materialize_and_measure

_NEIGHBOR_LIST_KEYS = ["measure", "query_id"]

# The degree grows by half when an iteration updates less than this fraction of edges and misses the target recall.
_CONVERGENCE_THRESHOLD = 0.1

# Fall back to exact search if the graph would need a higher degree than this.
_MAX_GRAPH_DEGREE = 512

# Pivot hub size as a multiple of sqrt(number of vectors), which balances comparison cost against shuffle cost.
_HUB_SIZE_PER_ROOT = 8

# Pivots per vector in the first iteration, when no neighbor list has a score threshold to prune candidates yet.
_INITIAL_PIVOTS = 2

_log = logging.getLogger(__name__)


def _random_hubs(
    nodes: TopKRequests, measures: Sequence[str], width: int, seed: int
) -> DataFrame:
    """Assign each vector to two random hubs of about ``width`` members to seed the graph and connect its components."""
    n_hubs = max(nodes.n_queries // width, 1)
    hubs = (
        xxhash64(
            lit(salt),
            pmod(seeded_hash(seed, f"hubs {width} {salt}", "query_id"), n_hubs),
        )
        for salt in (1, 2)
    )
    members = nodes.rows.select(
        explode(array(*hubs)).alias("hub"), col("query_id").alias("member")
    )
    return members.withColumns(
        {"measure": explode(lit(list(measures))), "fresh": lit(True)}
    )


def _find_exact_neighbors(
    asks: TopKRequests, targets: TopKRequests, measures: Sequence[str]
) -> DataFrame:
    scorers = {name: partial(dense_scorer, MEASURES[name]) for name in measures}
    vectors = targets.rows.selectExpr("query_id AS target_id", "vector")
    return TileSearch(asks, vectors, targets.n_queries, scorers).exact().drop("k")


def _pivot_hubs(
    nodes: TopKRequests, measures: Sequence[str], n_pivots: int, seed: int
) -> DataFrame:
    """Sample new pivots and assign each vector to the hubs of its ``n_pivots`` nearest, salting oversized hubs."""
    hub_size = min(
        _HUB_SIZE_PER_ROOT * math.isqrt(nodes.n_queries),
        TaskSizes.of(nodes.rows.sparkSession).tile_queries,
    )
    pivots = nodes.audit_sample(
        Approximation(1.0, seed, count_chunks(nodes.n_queries * n_pivots, hub_size))
    )
    requests = replace(
        nodes, rows=nodes.rows.withColumn("k", lit(n_pivots)), longest=n_pivots
    )
    hub = xxhash64("measure", "target_id").alias("hub")
    members = materialize(
        _find_exact_neighbors(requests, pivots, measures).select(
            "measure", hub, col("query_id").alias("member")
        )
    )
    salt_counts = members.groupBy("hub").agg(
        ceil(F.count("*") / (2 * hub_size)).alias("n_pieces")
    )
    salted_hub = xxhash64("hub", hash_bucket(col("n_pieces"), "hub", "member")).alias(
        "hub"
    )
    return skew_safe_join(members, salt_counts, "hub").select(
        "measure", salted_hub, "member", lit(True).alias("fresh")
    )


def _estimate_remaining_pivots(
    n_pivots_used: int, recall: float, target_recall: float
) -> float:
    """Estimate how many more pivots a vector needs, assuming each finds a constant fraction of missing neighbors."""
    if recall <= 0 or target_recall >= 1:
        return math.inf
    return n_pivots_used * (math.log1p(-target_recall) / math.log1p(-recall) - 1)


def _neighborhoods(
    graph: DataFrame, width: int, seed: int, iteration: int
) -> DataFrame:
    """Build a hub per vector from its neighbors and up to ``width`` reverse neighbors, resampled every iteration."""
    forward = graph.selectExpr(
        "measure", "xxhash64(query_id) AS hub", "target_id AS member", "fresh"
    )
    reverse = graph.selectExpr(
        "measure", "xxhash64(target_id) AS hub", "query_id AS member", "fresh"
    )
    sampled_reverse = top_k(
        reverse,
        ["measure", "hub"],
        [seeded_hash(seed, f"round {iteration}", "hub", "member"), "member"],
        width,
    )
    return forward.union(sampled_reverse.drop("rank"))


def _refined(
    graph: DataFrame,
    members: DataFrame,
    nodes: TopKRequests,
    n_members: int,
    width: int,
) -> DataFrame:
    """Refine the graph with a local join per hub (about ``n_members`` members in total), marking new edges ``fresh``."""
    spark = graph.sparkSession
    id_type = type_of(nodes.rows, "query_id")
    # In the worst case, every hub member in a tile is a distinct vector.
    n_tiles = count_chunks(n_members, TaskSizes.of(spark).tile_targets)
    n_tiles = min(max(n_tiles, spark.sparkContext.defaultParallelism), nodes.n_queries)
    members = members.withColumn("tile", hash_bucket(n_tiles, "hub"))
    tile_nodes = members.selectExpr("tile", "member AS query_id").distinct()
    candidates = apply_per_tile(
        partial(join_tile, width),
        f"measure string, query_id {id_type}, target_id {id_type}, score double",
        n_tiles,
        members=members,
        vectors=tile_nodes.join(nodes.rows.select("query_id", "vector"), "query_id"),
        bars=tile_nodes.join(
            graph.filter(col("rank") == width).select(*_NEIGHBOR_LIST_KEYS, "score"),
            "query_id",
        ),
    )
    edges = (
        union_tables([graph, candidates])
        .repartition(*_NEIGHBOR_LIST_KEYS)
        .groupBy(*_NEIGHBOR_LIST_KEYS, "target_id")
    )
    merged = edges.agg(
        F.max("score").alias("score"), (F.count("rank") == 0).alias("fresh")
    )
    return top_k(merged, _NEIGHBOR_LIST_KEYS, ranking_order("target_id"), width)


def nn_descent(
    vectors: DataFrame, measures: Sequence[str], k: int, approximation: Approximation
) -> DataFrame:
    """Find ``k`` approximate nearest neighbors for each distinct (query_id, vector), including the vector itself.

    Returns (measure, query_id, target_id, score). Scores are exact, neighbor lists are full, and the audit sample
    reaches at least the target recall under every measure.
    """
    nodes = TopKRequests.of(vectors.withColumn("k", lit(k)))
    audit_sample = nodes.audit_sample(approximation)
    n_neighbors = min(k, nodes.n_queries)
    ground_truth = _find_exact_neighbors(audit_sample, nodes, measures)
    n_audit_edges = n_neighbors * audit_sample.n_queries
    thresholds = materialize(
        ground_truth.filter(col("rank") == n_neighbors).select(
            *_NEIGHBOR_LIST_KEYS, col("score").alias("bar")
        )
    )
    graph = ground_truth.limit(0).withColumn("fresh", lit(True))
    pending_measures, finished_graphs, width, reseed = (
        list(measures) if n_neighbors else [],
        [graph],
        2 * k + 4,
        True,
    )
    n_pivots_used = 0
    n_pivots = _INITIAL_PIVOTS * (
        nodes.n_queries > TaskSizes.of(vectors.sparkSession).tile_queries
    )
    for iteration in count(1):
        if not pending_measures or width > _MAX_GRAPH_DEGREE:
            break
        if n_pivots:
            members = _pivot_hubs(
                nodes, pending_measures, n_pivots, approximation.seed + iteration
            )
            n_hubs = n_pivots
            degree = k
        else:
            members = _neighborhoods(graph, width, approximation.seed, iteration)
            n_hubs = 2 * width
            degree = width
            if reseed:
                fresh_members = members.withColumn("fresh", lit(True))
                members = fresh_members.unionByName(
                    _random_hubs(nodes, pending_measures, width, approximation.seed)
                )
        n_members = n_hubs * len(pending_measures) * nodes.n_queries
        refined = _refined(graph, members, nodes, n_members, degree).join(
            broadcast(thresholds), _NEIGHBOR_LIST_KEYS, "left"
        )
        hit_counts = {
            name: expr(f"count_if(measure = '{name}' AND rank <= {k} AND score >= bar)")
            for name in measures
        }
        graph, stats = materialize_and_measure(
            refined, renewed=avg(col("fresh").cast("int")), **hit_counts
        )
        _log.info(
            "Round %d in %d hubs each at width %d: %s", iteration, n_hubs, degree, stats
        )
        pending_measures = [
            name
            for name in pending_measures
            if stats[name] < approximation.recall * n_audit_edges
        ]
        finished_graphs.append(
            graph.filter(~col("measure").isin(pending_measures) & (col("rank") <= k))
        )
        graph = graph.filter(col("measure").isin(pending_measures))
        if not n_pivots:
            reseed = stats.renewed < _CONVERGENCE_THRESHOLD
            width += width // 2 * reseed
        elif pending_measures:
            # Switch to neighborhood hubs once pivots would need more members than two neighborhood iterations.
            n_pivots_used += n_pivots
            remaining_pivots = _estimate_remaining_pivots(
                n_pivots_used,
                min(stats[name] for name in pending_measures) / n_audit_edges,
                approximation.recall,
            )
            n_pivots = (
                min(math.ceil(remaining_pivots) + 1, 2 * n_pivots_used)
                if n_pivots_used + remaining_pivots <= 4 * width
                else 0
            )

    neighbors = union_tables(finished_graphs)
    complete = (
        neighbors.groupBy("query_id")
        .count()
        .filter(col("count") == n_neighbors * len(measures))
    )
    incomplete = TopKRequests.of(nodes.rows.join(complete, "query_id", "left_anti"))
    if incomplete.n_queries:
        neighbors = union_tables(
            [
                skew_safe_join(neighbors, incomplete.rows, "query_id", "left_anti"),
                _find_exact_neighbors(incomplete, nodes, measures),
            ]
        )
    return neighbors.select(*_NEIGHBOR_LIST_KEYS, "target_id", "score")
