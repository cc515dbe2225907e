"""Similarity joins over product attributes and dense vectors, supporting five metrics."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    forall,
    lit,
    posexplode,
    rint,
    size,
    when,
)

from shelfrank.functions.hashing import DEFAULT_SEED, digest, uniform
from shelfrank.functions.numeric import finite_or_null, is_finite
from shelfrank.kernels.attributes import sparse_scorer
from shelfrank.kernels.measures import MEASURES, dense_scorer
from shelfrank.operators.asks import Approximation, TopKRequests
from shelfrank.operators.catalog import ATTRIBUTE_METRICS, Catalog
from shelfrank.operators.features import NUMERIC_FEATURES
from shelfrank.operators.neighbor_graph import nn_descent
from shelfrank.operators.ordering import top_k
from shelfrank.operators.posting_scores import DotProductSearch
from shelfrank.operators.relational import skew_safe_join, union_tables
from shelfrank.operators.tile_search import TileSearch, cell_size_for
from shelfrank.operators.vector_cells import GEOMETRIES
from shelfrank.session import (
    TaskSizes,
    materialize,
    materialize_and_measure,
    run_concurrently,
)

METRICS = tuple(MEASURES)

# Pruning is evaluated on a sample of about this many vectors before a cell index is built for a larger table.
_TRIAL_VECTORS = 20_000

# The index is not worth building if queries would still probe more than this fraction of its cells.
_MAX_PROBE_FRACTION = 0.5


def validate_metrics(
    metrics: str | Sequence[str], supported: Sequence[str] = METRICS
) -> list[str]:
    """Return the metric names as a list, raising ValueError if it is empty or contains an unsupported name."""
    names = [metrics] if isinstance(metrics, str) else list(metrics)
    if not names or not set(names) <= set(supported):
        raise ValueError(f"Unknown metric in {names}; choose from {list(supported)}.")
    return names


def _search_deduplicated(
    rows: DataFrame,
    targets: DataFrame | None,
    id_column: str,
    content: Column,
    k: int,
    search: Callable[[TopKRequests, DataFrame, int], DataFrame],
) -> DataFrame:
    """Search once per distinct ``content``. Only the ``k`` lowest ids per value can rank, so only they are candidates.

    ``search`` receives the requests, candidates and candidate count. If ``targets`` is None, this is a self-join.
    """

    def limit_duplicates(df: DataFrame, n: int) -> DataFrame:
        return top_k(
            df.withColumn("query_id", digest(content)), ["query_id"], [id_column], n
        )

    is_first = col("rank") == 1
    candidates, counts = materialize_and_measure(
        limit_duplicates(rows if targets is None else targets, k),
        n_rows=count("*"),
        n_distinct=count_if(is_first),
    )
    if targets is None:
        requests = TopKRequests(
            candidates.filter(is_first).withColumn("k", lit(k)), counts.n_distinct, k
        )
    else:
        requests = TopKRequests.of(limit_duplicates(rows, 1).withColumn("k", lit(k)))
    matches = search(requests, candidates, counts.n_rows)
    return skew_safe_join(
        rows.select(id_column, digest(content).alias("query_id")), matches, "query_id"
    ).drop("query_id")


def similar_products(
    products: DataFrame, metric: str = "cosine", k: int = 10
) -> DataFrame:
    """Return each product's top ``k`` neighbours as (product_id, rank, other_id, score). Jaccard adds ``n_shared``."""
    validate_metrics(metric, ATTRIBUTE_METRICS)
    vectors = Catalog.of(products).vectors

    def search(
        asks: TopKRequests, candidates: DataFrame, n_candidates: int
    ) -> DataFrame:
        queries = asks.rows.select(
            "query_id", "k", "features", "length", size("features").alias("size")
        )
        return (
            Catalog(candidates, n_candidates)
            .search(replace(asks, rows=queries), metric)
            .exact()
        )

    # Duplicates share one result list. Fetch k + 1 matches so that each can drop its self-match.
    content = col("features.feature" if metric == "jaccard" else "features")
    matches = _search_deduplicated(vectors, None, "product_id", content, k + 1, search)
    non_self_matches = matches.filter(
        col("product_id") != col("target_id")
    ).withColumnRenamed("rank", "place")
    top_matches = top_k(
        non_self_matches, ["product_id"], ["place"], k
    ).withColumnRenamed("target_id", "other_id")
    if metric != "jaccard":
        return top_matches.select("product_id", "rank", "other_id", "score")
    feature_counts = vectors.select("product_id", size("features").alias("ours"))
    with_counts = skew_safe_join(
        top_matches.join(feature_counts, "product_id"),
        feature_counts.toDF("other_id", "theirs"),
        "other_id",
    )
    # Recover the intersection size by solving score = n_shared / (ours + theirs - n_shared).
    n_shared = rint(
        col("score") * (col("ours") + col("theirs")) / (1 + col("score"))
    ).cast("int")
    return with_counts.select(
        "product_id", "rank", "other_id", n_shared.alias("n_shared"), "score"
    )


def valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Return the (vec_id, embedding) rows whose embedding has exactly ``dimensions`` values, all finite."""
    is_valid = (size("embedding") == dimensions) & forall("embedding", is_finite)
    return vectors.filter(is_valid).select(
        "vec_id", col("embedding").cast("array<double>")
    )


def _find_unprunable_metrics(search: TileSearch) -> list[str]:
    """Return the metrics for which a cell index would prune too little, based on exact results for sampled queries.

    Cells built from a sample have tighter bounds than those of the full table, so the estimate favours indexing.
    """
    spark = search.targets.sparkSession
    scorers = {m: scorer for m, scorer in search.scorers.items() if m in GEOMETRIES}
    if not scorers or search.n_targets <= _TRIAL_VECTORS:
        return []
    trial = replace(
        search, asks=search.asks.audit_sample(Approximation(1.0)), scorers=scorers
    )
    ground_truth = materialize(trial.exact())
    sample_fraction = _TRIAL_VECTORS / search.n_targets
    sampled_targets = materialize(
        search.targets.filter(
            uniform(DEFAULT_SEED, "trial", "target_id") < sample_fraction
        )
    )
    cell_size = math.ceil(
        sample_fraction * cell_size_for(search.n_targets, TaskSizes.of(spark))
    )

    def estimate_probe_fraction(metric: str) -> float:
        return trial.share_in_doubt(
            GEOMETRIES[metric].cells(sampled_targets, cell_size),
            ground_truth.filter(col("measure") == metric),
        )

    probe_fractions = run_concurrently(
        spark, {metric: partial(estimate_probe_fraction, metric) for metric in scorers}
    )
    return [
        metric for metric in scorers if probe_fractions[metric] > _MAX_PROBE_FRACTION
    ]


def _indexed_search(search: TileSearch, metric: str, dimensions: int) -> DataFrame:
    """Return the exact top-k for one metric using a cell index or, for Hamming, a join on (position, value)."""
    if metric in GEOMETRIES:
        metric_search = replace(
            search,
            scorers={metric: search.scorers[metric]},
            index=GEOMETRIES[metric].cells,
        )
        return metric_search.exact_by_index()

    def to_postings(rows: DataFrame, id_column: str, weight: float) -> DataFrame:
        # Adding 0.0 normalizes -0.0 to 0.0, so both produce the same join key.
        join_key = concat_ws(" ", "position", col("value") + 0.0).alias("key")
        exploded = rows.select(
            id_column, posexplode("vector").alias("position", "value")
        )
        return exploded.select(id_column, join_key, lit(weight).alias("weight"))

    matches = DotProductSearch(
        asks=replace(search.asks, rows=search.asks.rows.drop("vector")),
        queries=to_postings(search.asks.rows, "query_id", 1 / dimensions),
        postings=to_postings(search.targets, "target_id", 1.0),
        fillers=search.targets.select("target_id"),
    ).exact()
    return matches.withColumn("measure", lit(metric))


def similarity_join(
    vectors: DataFrame,
    other_vectors: DataFrame | None = None,
    metrics: str | Sequence[str] = METRICS,
    k: int = 10,
    dimensions: int = 64,
) -> DataFrame:
    """Return each vector's top ``k`` in ``other_vectors`` per metric, as (metric, vec_id, rank, other_id, score).

    If ``other_vectors`` is None, this is a self-join and a vector can match itself.
    Large joins are indexed per metric. Results stay exact, and the more the vectors cluster, the more pairs are pruned.
    Metrics under which the vectors do not cluster skip the index and share one copy of the vectors per tile.
    """
    scorers = {
        name: partial(dense_scorer, MEASURES[name])
        for name in validate_metrics(metrics)
    }

    def search(
        asks: TopKRequests, candidates: DataFrame, n_candidates: int
    ) -> DataFrame:
        queries = asks.rows.selectExpr("query_id", "k", "embedding AS vector")
        targets = candidates.selectExpr("vec_id AS target_id", "embedding AS vector")
        all_pairs = TileSearch(
            replace(asks, rows=queries), targets, n_candidates, scorers
        )
        if (
            asks.n_queries * n_candidates * len(scorers)
            <= TaskSizes.of(targets.sparkSession).unpruned_pairs
        ):
            return all_pairs.exact()
        brute_force_scorers = {
            metric: scorers[metric] for metric in _find_unprunable_metrics(all_pairs)
        }
        searches = {
            m: partial(_indexed_search, all_pairs, m, dimensions)
            for m in scorers
            if m not in brute_force_scorers
        }
        if brute_force_scorers:
            searches["plain"] = replace(all_pairs, scorers=brute_force_scorers).exact
        return union_tables(run_concurrently(targets.sparkSession, searches).values())

    other_vectors = (
        None if other_vectors is None else valid_vectors(other_vectors, dimensions)
    )
    matches = _search_deduplicated(
        valid_vectors(vectors, dimensions),
        other_vectors,
        "vec_id",
        col("embedding"),
        k,
        search,
    )
    return matches.selectExpr(
        "measure AS metric", "vec_id", "rank", "target_id AS other_id", "score"
    )


def approx_similarity_join(
    vectors: DataFrame,
    metrics: str | Sequence[str] = METRICS,
    k: int = 10,
    dimensions: int = 64,
    approximation: Approximation = Approximation(0.95),
) -> DataFrame:
    """Approximate a ``similarity_join`` self-join using a k-NN graph, with exact scores and full-length result lists.

    Duplicate vectors share one graph node. Hamming similarity says nothing about a neighbour's neighbours,
    so that metric uses the exact join on (position, value), which only generates pairs with a matching position.
    """
    names = list(dict.fromkeys(validate_metrics(metrics)))

    def search(
        asks: TopKRequests, candidates: DataFrame, n_candidates: int
    ) -> DataFrame:
        def search_by_graph(measures: list[str]) -> DataFrame:
            nodes = asks.rows.selectExpr("vec_id AS query_id", "embedding AS vector")
            edges = nn_descent(nodes, measures, k, approximation).toDF(
                "measure", "vec_id", "near_id", "score"
            )
            representatives = asks.rows.selectExpr("query_id", "vec_id AS near_id")
            node_members = (
                candidates.selectExpr("query_id", "vec_id AS target_id")
                .join(representatives, "query_id")
                .drop("query_id")
            )
            query_edges = edges.join(
                asks.rows.select("vec_id", "query_id", "k"), "vec_id"
            )
            return asks.best_of(
                skew_safe_join(query_edges, node_members, "near_id").drop(
                    "vec_id", "near_id"
                ),
                "measure",
            )

        def search_by_position(measure: str) -> DataFrame:
            queries = replace(
                asks, rows=asks.rows.selectExpr("query_id", "k", "embedding AS vector")
            )
            targets = candidates.selectExpr(
                "vec_id AS target_id", "embedding AS vector"
            )
            return _indexed_search(
                TileSearch(queries, targets, n_candidates, {}), measure, dimensions
            )

        jobs = {
            name: partial(search_by_position, name)
            for name in names
            if name not in GEOMETRIES
        }
        if graph_metrics := [name for name in names if name in GEOMETRIES]:
            jobs["graph"] = partial(search_by_graph, graph_metrics)
        return union_tables(run_concurrently(vectors.sparkSession, jobs).values())

    matches = _search_deduplicated(
        valid_vectors(vectors, dimensions), None, "vec_id", col("embedding"), k, search
    )
    return matches.selectExpr(
        "measure AS metric", "vec_id", "rank", "target_id AS other_id", "score"
    )


def _search_by_all_metrics(
    asks: TopKRequests, candidates: Catalog, whole: Catalog
) -> TileSearch:
    """Build a search over ``candidates`` for all five metrics, in the feature space of the full catalog ``whole``."""
    feature_names = whole.vectors.select(explode("features.feature").alias("feature"))
    n_features = feature_names.filter(
        ~col("feature").isin(*NUMERIC_FEATURES)
    ).distinct().count() + len(NUMERIC_FEATURES)
    return TileSearch(
        replace(asks, rows=asks.rows.select("query_id", "k", "features")),
        candidates.vectors.select(col("product_id").alias("target_id"), "features"),
        candidates.n_products,
        {
            name: partial(sparse_scorer, measure, n_features)
            for name, measure in MEASURES.items()
        },
    )


def category_anchors(products: DataFrame) -> DataFrame:
    """Return the most popular product in each category."""
    order = [finite_or_null("popularity").desc(), "product_id"]
    return top_k(
        products.filter(col("category").isNotNull()), ["category"], order, 1
    ).drop("rank")


def similar_items(products: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` products closest to each category's anchor under each metric, excluding the anchor itself."""
    catalog = Catalog.of(products)
    anchors = TopKRequests.of(
        category_anchors(catalog.vectors).withColumns(
            {"query_id": col("product_id"), "k": lit(k)}
        )
    )
    self_pairs = anchors.rows.selectExpr("query_id", "query_id AS target_id")
    matches = replace(
        _search_by_all_metrics(anchors, catalog, catalog), hidden=self_pairs
    ).exact()
    return (
        matches.join(anchors.rows.select("query_id", "category"), "query_id")
        .withColumnsRenamed(
            {"measure": "metric", "query_id": "anchor_id", "target_id": "product_id"}
        )
        .join(products.select("product_id", "product_name"), "product_id")
        .select(
            "category",
            "metric",
            "rank",
            "anchor_id",
            "product_id",
            "product_name",
            "score",
        )
    )


def similarity_grid(products: DataFrame, sample: DataFrame) -> DataFrame:
    """Score every ordered pair in a small (draw_no, id) product sample, with one column per metric."""
    catalog = Catalog.of(products)
    sampled = catalog.vectors.join(
        sample.withColumnRenamed("id", "product_id"), "product_id"
    )
    sample_vectors, (n_sampled,) = materialize_and_measure(sampled, n_drawn=count("*"))
    requests = TopKRequests(
        sample_vectors.withColumns(
            {"query_id": col("product_id"), "k": lit(n_sampled)}
        ),
        n_sampled,
        n_sampled,
    )
    matches = _search_by_all_metrics(
        requests, Catalog(sample_vectors, n_sampled), catalog
    ).exact()
    score_columns = (
        F.max(when(col("measure") == name, col("score"))).alias(name)
        for name in METRICS
    )
    draw_numbers = sample_vectors.select("product_id", "draw_no")
    return (
        matches.groupBy(
            col("query_id").alias("left_id"), col("target_id").alias("right_id")
        )
        .agg(*score_columns)
        .join(draw_numbers.toDF("left_id", "left_no"), "left_id")
        .join(draw_numbers.toDF("right_id", "right_no"), "right_id")
        .select("left_no", "right_no", "left_id", "right_id", *METRICS)
    )
