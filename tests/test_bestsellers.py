"""Test searches that prune or sample bestseller (hot key) posting lists against brute-force results."""

import numpy as np
import pytest

from shelfrank import ItemCF, Ratings
from shelfrank.operators import neighbors
from shelfrank.operators.asks import Approximation, TopKRequests
from shelfrank.operators.posting_blocks import TailBlocks
from shelfrank.operators.posting_scores import WeightedMeanSearch
from shelfrank.operators.relational import small_table
from tests.support import (
    assert_approximate_top_k,
    assert_same_rows,
    get_top_k_unseen,
    collect_sorted_rows,
    settings,
)

HOT_KEY_CONFIG = {
    "spark.shelfrank.hot_key": 64,
    "spark.shelfrank.head": 24,
    "spark.shelfrank.unpruned_steps": 200,
}


def entries(
    spark, matrix: np.ndarray, id_col: str, key_col: str = "key", value: str = "weight"
):
    rows = [
        (int(row_id), int(key), float(matrix[row_id, key]))
        for row_id, key in zip(*np.nonzero(matrix))
    ]
    return small_table(
        spark, rows, f"{id_col} bigint, {key_col} bigint, {value} double"
    )


def make_ratings(spark, matrix: np.ndarray) -> Ratings:
    return Ratings.of(entries(spark, matrix, "user_id", "product_id", "rating"))


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def test_block_is_pruned_only_if_no_target_can_enter_top_k(spark, scalable_plans):
    rng = np.random.default_rng(0)
    targets = rng.choice([0, 0.5, 1, 2, 7], (2_000, 3)) * rng.uniform(
        0.1, 1, (2_000, 1)
    )
    queries = rng.choice([0, 3, 4.5, 5], (40, 3))
    scores = (queries @ targets.T / np.maximum((queries > 0) @ targets.T, 1e-12)).round(
        9
    )
    kth_rows = [
        row
        for row in get_top_k_unseen(range(40), range(2_000), scores, scores == 0, 5)
        if row[1] == 5
    ]
    thresholds = small_table(
        spark, kth_rows, "query_id bigint, k int, last_id bigint, floor double"
    )
    terms = (
        entries(spark, queries, "query_id", value="total")
        .selectExpr("*", "1D AS mass")
        .join(thresholds, "query_id")
    )
    blocks = TailBlocks.of(entries(spark, targets, "target_id"))
    candidates = set(
        blocks.open_to(terms)
        .join(blocks.members, "cell")
        .select("query_id", "target_id")
        .collect()
    )
    for query, _, last_id, threshold in kth_rows:
        in_top_k = (scores[query] > threshold) | (
            (scores[query] == threshold) & (np.arange(2_000) <= last_id)
        )
        assert {
            (query, target) for target in np.flatnonzero(in_top_k).tolist()
        } <= candidates
    assert len(candidates) < 0.2 * scores.size


def test_queries_unresolved_by_heads_avoid_full_hot_key_scans(
    spark, monkeypatch, scalable_plans
):
    rng, n_targets = np.random.default_rng(1), 4_000
    targets = rng.uniform(0.01, 1, (n_targets, 30)) * (
        rng.random((n_targets, 30)) < [1] * 2 + [0.005] * 28
    )
    queries = rng.choice([2.0, 3.0, 4.0], (24, 30)) * (
        rng.random((24, 30)) < [1] * 2 + [0.1] * 28
    )
    queries[np.arange(24), np.arange(24) % 2] = 5
    excluded = rng.random((24, n_targets)) < 0.01
    passes = record_calls(monkeypatch, WeightedMeanSearch, "_by_tiles")
    with settings(
        spark,
        HOT_KEY_CONFIG | {"spark.shelfrank.hot_key": 200, "spark.shelfrank.head": 64},
    ):
        actual = WeightedMeanSearch(
            asks=TopKRequests.of(
                spark.range(24).selectExpr("id AS query_id", "4 AS k")
            ),
            queries=entries(spark, queries, "query_id"),
            postings=entries(spark, targets, "target_id"),
            hidden=entries(spark, excluded, "query_id", "target_id").drop("weight"),
        ).exact()
    expected = get_top_k_unseen(
        range(24),
        range(n_targets),
        queries @ targets.T / ((queries > 0) @ targets.T),
        excluded,
        4,
    )
    assert_same_rows(actual.select("query_id", "rank", "target_id", "score"), expected)
    assert len(passes) > 1 and all(search.tails is not None for (search,) in passes)
    assert sum(search._load.steps for (search,) in passes) < 0.15 * 24 * 2 * n_targets


@pytest.mark.parametrize("exclude_seen", [True, False])
def test_item_cf_recommendations_are_exact_with_two_hot_products(
    spark, monkeypatch, scalable_plans, exclude_seen
):
    rng = np.random.default_rng(2)
    visits = record_calls(monkeypatch, WeightedMeanSearch, "_visiting")
    matrix = (
        rng.integers(10, 51, (300, 900))
        / 10
        * (rng.random((300, 900)) < [0.9] * 2 + [0.008] * 898)
    )
    matrix = matrix[matrix.any(axis=1)][:, matrix.any(axis=0)]
    normalized = matrix / np.linalg.norm(matrix, axis=0)
    similarity = normalized.T @ normalized * (1 - np.eye(matrix.shape[1]))
    scores = matrix @ similarity / np.maximum((matrix > 0) @ similarity, 1e-12)
    with settings(spark, HOT_KEY_CONFIG):
        model = ItemCF.fit(make_ratings(spark, matrix))
        actual = model.recommend(model.known_users, 3, exclude_seen).drop(
            "personalized"
        )
    assert_same_rows(
        actual,
        get_top_k_unseen(
            *map(range, matrix.shape), scores, (matrix > 0) & exclude_seen, 3
        ),
    )
    assert visits


@pytest.fixture(scope="module")
def two_crowds():
    """Return a rating matrix of 60 heavy users in six preference clusters and 1,500 users with four ratings each."""
    rng = np.random.default_rng(3)
    heavy_users = rng.uniform(1.5, 4.5, (6, 40))[np.arange(60) % 6] + rng.uniform(
        -0.5, 0.5, (60, 40)
    )
    light_users = rng.uniform(1, 5, (1_500, 40)) * (
        rng.random((1_500, 40)).argsort(axis=1) < 4
    )
    return np.vstack([heavy_users, light_users]).round(1)


def test_rater_sample_is_bounded_deterministic_and_includes_low_weights(
    spark, two_crowds, scalable_plans
):
    ratings = make_ratings(spark, two_crowds)
    postings = neighbors.centered_rows(ratings.cells, ratings.users).toDF(
        "target_id", "key", "weight"
    )
    sampled, rest = (
        part.select(postings.columns)
        for part in neighbors.sample_raters(postings, ratings, 15, seed=1)
    )
    assert_same_rows(sampled.union(rest), postings)
    assert all(30 <= size <= 60 for _, size in sampled.groupBy("key").count().collect())
    for agg_func in ("min", "max"):
        assert_same_rows(
            *(df.groupBy("key").agg({"weight": agg_func}) for df in (sampled, postings))
        )
    assert not sampled.filter("target_id < 60").isEmpty()
    samples = (
        neighbors.sample_raters(postings.repartition(3), ratings, 15, seed)[0]
        for seed in (1, 2)
    )
    same_seed_rows, other_seed_rows = (
        collect_sorted_rows(sample.select("target_id", "key")) for sample in samples
    )
    assert (
        same_seed_rows == collect_sorted_rows(sampled.drop("weight")) != other_seed_rows
    )


@pytest.mark.parametrize(("recall", "grows"), [(0.1, False), (0.97, True)])
def test_sample_grows_until_target_recall_is_reached(
    spark, two_crowds, monkeypatch, recall, grows
):
    rated = two_crowds > 0
    sample_calls = record_calls(monkeypatch, neighbors, "sample_raters")
    centered = np.where(
        rated, two_crowds - two_crowds.mean(axis=1, keepdims=True, where=rated), 0
    )
    normalized = centered / np.linalg.norm(centered, axis=1, keepdims=True)
    similarity = normalized @ normalized.T
    users = range(len(normalized))
    actual = neighbors.approx_user_neighbors(
        make_ratings(spark, two_crowds), 3, Approximation(recall, audited=len(users))
    )
    assert_approximate_top_k(
        actual.collect(),
        get_top_k_unseen(users, users, similarity, np.eye(len(users)), 3),
        similarity,
        recall,
    )
    assert (sample_calls[-1][2] > sample_calls[0][2]) == grows
