"""Compare pruned and approximate searches with brute-force results."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelfrank import ItemCF, read_table, similarity_join
from shelfrank.kernels import codes
from shelfrank.kernels.measures import (
    MEASURES,
    dense_points,
    dense_scorer,
    dot_product,
    pair_dots,
)
from shelfrank.operators import clustering, code_index, neighbor_graph
from shelfrank.operators.asks import Approximation, TopKRequests
from shelfrank.operators.posting_scores import DotProductSearch, WeightedMeanSearch
from shelfrank.operators.relational import small_table
from shelfrank.operators.similarity import approx_similarity_join, valid_vectors
from shelfrank.operators.tile_search import TileSearch
from shelfrank.plans import recommenders
from shelfrank.plans.recommenders_sql import CONTENT_RECOMMEND, content_scores
from tests.support import (
    assert_approximate_top_k,
    assert_same_rows,
    get_top_k_unseen,
    load_dense_ratings,
    record_cell_visits,
    run_sql,
    settings,
)


def _make_skewed_matrix(rng, n_rows: int, values) -> np.ndarray:
    """Build a matrix with a few hot keys (one present in every row), one dense row and many tied weights."""
    density = np.concatenate([[1.0, 0.8, 0.5], np.full(57, 0.04)])
    nonzero_mask = rng.random((n_rows, len(density))) < density
    nonzero_mask[3] = True
    return nonzero_mask * rng.choice(values, nonzero_mask.shape)


def _make_entries_df(spark, matrix: np.ndarray, id_col: str):
    rows = [
        (int(row), int(key), float(matrix[row, key]))
        for row, key in zip(*np.nonzero(matrix))
    ]
    return small_table(spark, rows, f"{id_col} bigint, key bigint, weight double")


@pytest.mark.parametrize("fill", [False, True])
@pytest.mark.parametrize("search", [DotProductSearch, WeightedMeanSearch])
def test_posting_searches_are_exact_under_skew_and_ties(
    spark, tiny_tasks, search, fill
):
    rng = np.random.default_rng(int(fill))
    values = (
        [-1.0, -0.5, 0.25, 0.5, 1.0] if search is DotProductSearch else [0.5, 1.0, 2.0]
    )
    queries = _make_skewed_matrix(rng, 80, values)
    targets = _make_skewed_matrix(rng, 90, values)
    queries[::4, :3] = 0
    excluded = rng.random((80, 90)) < rng.choice([0.0, 0.05, 0.4], (80, 1))
    scores = queries @ targets.T
    if search is WeightedMeanSearch:
        scores /= np.maximum((queries != 0) @ targets.T, 1e-9)
    actual = search(
        asks=TopKRequests.of(spark.range(80).selectExpr("id AS query_id", "4 AS k")),
        queries=_make_entries_df(spark, queries, "query_id"),
        postings=_make_entries_df(spark, targets, "target_id"),
        hidden=_make_entries_df(spark, excluded, "query_id").selectExpr(
            "query_id", "key AS target_id"
        ),
        fillers=spark.range(90).toDF("target_id") if fill else None,
    ).exact()
    ineligible = excluded if fill else excluded | ~((queries != 0) @ (targets != 0).T)
    expected = get_top_k_unseen(range(80), range(90), scores, ineligible, 4)
    assert_same_rows(actual.select("query_id", "rank", "target_id", "score"), expected)


def test_hot_key_with_tied_weights_needs_no_second_pass(spark, tiny_tasks, monkeypatch):
    monkeypatch.setattr(
        DotProductSearch, "only", lambda *_: pytest.fail("searched the complete lists")
    )
    entries = spark.range(250).selectExpr(
        "id", "0 AS key", "IF(id % 2 = 0, 0.5D, -0.5D) AS weight"
    )
    actual = DotProductSearch(
        asks=TopKRequests.of(entries.selectExpr("id AS query_id", "2 AS k")),
        queries=entries.withColumnRenamed("id", "query_id"),
        postings=entries.withColumnRenamed("id", "target_id"),
    ).exact()
    expected = [
        (query, rank, query % 2 + 2 * (rank - 1))
        for query in range(250)
        for rank in (1, 2)
    ]
    assert_same_rows(actual.select("query_id", "rank", "target_id"), expected)


def test_unresolved_queries_scan_longer_prefixes_but_never_a_full_hot_posting_list(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    n_targets = 2_000
    tile_entries = 400
    queries = rng.uniform(0.5, 1, (12, 2))
    targets = rng.random((n_targets, 2))
    queries[:6, 1] = 0
    passes = []
    original_by_tiles = DotProductSearch._by_tiles

    def spy_by_tiles(search):
        passes.append(
            (search.asks.n_queries, search._load.longest_list, search._grid().n_stripes)
        )
        return original_by_tiles(search)

    monkeypatch.setattr(DotProductSearch, "_by_tiles", spy_by_tiles)
    limits = {
        "hot_key": 40,
        "head": 20,
        "unpruned_steps": 200,
        "tile_entries": tile_entries,
    }
    with settings(
        spark, {f"spark.shelfrank.{name}": limit for name, limit in limits.items()}
    ):
        requests = TopKRequests.of(
            spark.range(12).selectExpr("id AS query_id", "4 AS k")
        )
        actual = DotProductSearch(
            requests,
            _make_entries_df(spark, queries, "query_id"),
            _make_entries_df(spark, targets, "target_id"),
        )
        actual = actual.exact().select("query_id", "rank", "target_id", "score")
    scores = queries @ targets.T
    assert_same_rows(
        actual,
        get_top_k_unseen(range(12), range(n_targets), scores, np.zeros_like(scores), 4),
    )
    assert passes == [(12, 20, 1), (6, 160, 7)]


def test_item_cf_ignores_self_similarity_when_including_seen_products(
    spark, odd_dir, tiny_tasks
):
    users, products, matrix = load_dense_ratings(odd_dir)
    normalized = matrix / np.linalg.norm(matrix, axis=0)
    similarity = normalized.T @ normalized * (1 - np.eye(len(products)))
    scores = matrix @ similarity / np.maximum((matrix > 0) @ similarity, 1e-12)
    model = ItemCF.fit(read_table(spark, odd_dir, "interactions"))
    recommendations = model.recommend(model.known_users, exclude_seen=False).drop(
        "personalized"
    )
    assert_same_rows(
        recommendations,
        get_top_k_unseen(users, products, scores, np.zeros_like(matrix)),
    )


@pytest.mark.parametrize("folder", ["shop_dir", "odd_dir"])
def test_approx_content_recommend_is_complete_with_exact_scores_and_high_recall(
    spark, request, scalable_plans, folder
):
    data_dir = request.getfixturevalue(folder)
    actual = recommenders.approx_content_recommend(spark, data_dir).collect()
    _, exact = run_sql(data_dir, CONTENT_RECOMMEND)
    true_scores = {
        (user, product): score
        for user, product, score, _ in run_sql(data_dir, content_scores("shoppers"))[1]
    }
    assert len(actual) == len(exact)
    assert_approximate_top_k(
        [row[:4] for row in actual if row[4]],
        [row[:4] for row in exact if row[4]],
        true_scores,
        0.93,
    )
    assert_same_rows(
        [row for row in actual if not row[4]], [row for row in exact if not row[4]]
    )


def test_indexed_similarity_join_is_exact_and_prunes_most_pairs_of_clustered_vectors(
    spark, monkeypatch
):
    rng, n = np.random.default_rng(0), 1_200
    vectors = rng.normal(size=(30, 64))[np.arange(n) % 30] + rng.normal(0, 0.1, (n, 64))
    df = small_table(
        spark,
        enumerate(vectors.round(2).tolist()),
        "vec_id bigint, embedding array<double>",
    )
    expected = similarity_join(df, k=3).collect()
    cell_visits = record_cell_visits(monkeypatch)
    with settings(
        spark,
        {"spark.shelfrank.unpruned_pairs": 1_000, "spark.shelfrank.tile_targets": 40},
    ):
        assert_same_rows(similarity_join(df, k=3), expected)
    assert 0 < sum(pairs.count() for pairs in cell_visits) / (4 * n * n) < 0.15


def test_approx_content_recommend_falls_back_to_exact_search_for_wide_profiles(
    spark, odd_dir
):
    with settings(spark, {"spark.shelfrank.long_row": 12}):
        actual = recommenders.approx_content_recommend(spark, odd_dir, recall=1.0).drop(
            "product_id"
        )
    assert_same_rows(
        actual, [(*row[:2], *row[3:]) for row in run_sql(odd_dir, CONTENT_RECOMMEND)[1]]
    )


def test_multilevel_clustering_groups_points_by_distance(
    spark, monkeypatch, scalable_plans
):
    monkeypatch.setattr(clustering, "_CLUSTERS_PER_LEVEL", 4)
    monkeypatch.setattr(clustering, "CENTER_SAMPLE", 120)
    labels = np.arange(800) % 16
    noise = np.random.default_rng(0).random((800, 8))
    points = np.hstack([50 * np.eye(4)[labels // 4], 5 * np.eye(4)[labels % 4]]) + noise
    df = small_table(
        spark, enumerate(points.tolist()), "target_id bigint, vector array<double>"
    )
    clusters = (
        clustering.with_clusters(df, 800, 50, dense_points)
        .selectExpr("cluster", "target_id % 16")
        .collect()
    )
    assert len(clusters) == 800 and len(set(clusters)) == len(dict(clusters)) == 16


def test_index_with_many_groups_and_stripes_probes_few_cells_and_returns_full_top_k(
    spark, monkeypatch, scalable_plans
):
    for module in (codes, code_index):
        monkeypatch.setattr(module, "GROUP_SIZE", 200)
        monkeypatch.setattr(module, "CELL_SIZE", 16)
    rng = np.random.default_rng(0)
    schema_suffix = "bigint, vector array<double>"
    query_vectors = rng.normal(size=(300, 6))
    target_vectors = rng.normal(size=(4_000, 6))
    seen = (
        rng.random((300, 4_000)) < np.where(np.arange(300) < 2, 0.998, 0.002)[:, None]
    )
    queries = small_table(
        spark, enumerate(query_vectors.tolist()), f"query_id {schema_suffix}"
    ).selectExpr("*", "10 AS k")
    targets = small_table(
        spark, enumerate(target_vectors.tolist()), f"target_id {schema_suffix}"
    )
    excluded = _make_entries_df(spark, seen, "query_id").selectExpr(
        "query_id", "key AS target_id"
    )
    search = TileSearch(
        TopKRequests.of(queries),
        targets,
        4_000,
        {"dot": partial(dense_scorer, dot_product)},
        hidden=excluded,
    )
    index = code_index.CodeIndex(
        code_index.CodeIndex.encode(targets, 4_000, dense_points),
        dense_points,
        pair_dots,
    )
    depths = []
    original_lists = code_index.CodeIndex._lists
    monkeypatch.setattr(
        code_index.CodeIndex,
        "_lists",
        lambda *args: depths.append(args[-1]) or original_lists(*args),
    )
    with settings(spark, {"spark.shelfrank.tile_targets": 250}):
        actual = (
            index.search(search, Approximation(0.95))
            .select("query_id", "rank", "target_id", "score")
            .collect()
        )
    scores = query_vectors @ target_vectors.T
    exact = get_top_k_unseen(range(300), range(4_000), scores, seen)
    assert len(actual) == len(exact) and depths[-1][0] * 16 < 0.1 * 2_000
    assert_approximate_top_k(actual, exact, np.where(seen, np.nan, scores), 0.93)


def assert_approximates_exact_join(actual, df, metrics, k: int = 10):
    ids, vectors = zip(*sorted(valid_vectors(df, 64).collect()))
    assert len(actual) == len(metrics) * len(ids) * min(k, len(ids))
    for metric in metrics:
        scores = MEASURES[metric](np.array(vectors), 0)(np.array(vectors))
        positions = {id: index for index, id in enumerate(ids)}
        neighbors = [
            (positions[row.vec_id], row.rank, positions[row.other_id], row.score)
            for row in actual
            if row.metric == metric
        ]
        top_scores = np.sort(scores)[:, : -k - 1 : -1]
        assert_approximate_top_k(
            neighbors,
            [
                (index, rank, 0, score)
                for (index, rank), score in np.ndenumerate(top_scores)
            ],
            scores,
            0.92,
        )


def test_neighbor_graph_is_independent_of_row_order_and_compares_few_pairs(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    n = 6_000
    pair_counts = []
    original_refined = neighbor_graph._refined
    vectors = rng.normal(size=(n, 4)) @ rng.normal(size=(4, 64))
    df = small_table(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<double>"
    )
    actual = approx_similarity_join(df, "euclidean", k=3).collect()
    assert_approximates_exact_join(actual, df, ["euclidean"], k=3)

    def spy_refined(graph, members, *sizes):
        pairs_per_hub = members.groupBy("hub").agg(
            expr("count(*) * count_if(fresh) AS n_pairs")
        )
        pair_counts.append(pairs_per_hub.agg(F.sum("n_pairs")).first()[0])
        return original_refined(graph, members, *sizes)

    monkeypatch.setattr(neighbor_graph, "_refined", spy_refined)
    repartitioned_result = approx_similarity_join(
        df.repartition(5, "embedding"), "euclidean", k=3
    )
    assert sorted(repartitioned_result.collect()) == sorted(actual)
    assert sum(pair_counts) < 0.3 * n * n
