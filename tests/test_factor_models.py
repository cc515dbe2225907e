"""Test SVD and NMF against NumPy's exact decomposition, and their outputs against their fitted factors."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from shelfrank import NMF, SVD, Ratings, TableStore, read_table
from shelfrank.kernels.codes import QuantizedTargets
from shelfrank.models import nmf, svd
from shelfrank.models.factors import ShortFitWarning
from shelfrank.operators.relational import small_table
from shelfrank.operators.shards import ShardedRatings
from shelfrank.operators.strata import in_strata
from shelfrank.plans import recommenders
from tests.support import (
    assert_approximate_top_k,
    assert_same_rows,
    get_top_k_unseen,
    load_dense_ratings,
    to_factor_matrices,
    collect_sorted_rows,
    settings,
    write_tables,
)


def compute_top_singular_energy(matrix, rank):
    return np.sum(np.linalg.svd(matrix, compute_uv=False)[:rank] ** 2)


def assert_good_factors(model_type, matrix, left, right):
    rank = max(1, min(model_type.default_rank, min(matrix.shape) - 1))
    assert left.shape[1] == right.shape[1] == rank
    if model_type is SVD:
        np.testing.assert_allclose(right.T @ right, np.eye(rank), atol=1e-8)
        np.testing.assert_allclose(left, matrix @ right, atol=1e-8)
        assert np.all(np.diff(np.linalg.norm(left, axis=0)) < 1e-8)
        assert np.sum(left**2) >= 0.97 * compute_top_singular_energy(matrix, rank)
    else:
        assert left.min() >= 0 and right.min() >= 0
        assert np.sum(matrix**2) - np.sum(
            (matrix - left @ right.T) ** 2
        ) >= 0.88 * compute_top_singular_energy(matrix, rank)


@pytest.fixture(scope="module", params=[SVD, NMF])
def fitted(spark, shop_dir, request):
    interactions = read_table(spark, shop_dir, "interactions")
    store = TableStore(spark)
    factors_df = request.param.fit(interactions).save(store)
    users, products, matrix = load_dense_ratings(shop_dir)
    return (
        request.param.load(store, interactions),
        users,
        products,
        matrix,
        *to_factor_matrices(factors_df, users, products),
    )


def test_factors_are_near_optimal(fitted):
    model, _, _, matrix, left, right = fitted
    assert_good_factors(type(model), matrix, left, right)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"tile_targets": 200}, {"tile_targets": 200, "unpruned_pairs": 1_000}],
    ids=["one stripe", "several stripes", "pruned"],
)
def test_recommend_ranks_by_raw_dot_product_and_clips_scores(
    spark, fitted, scalable_plans, sizes
):
    model, users, products, matrix, left, right = fitted
    expected = get_top_k_unseen(users, products, left @ right.T, matrix > 0)
    with settings(
        spark, {f"spark.shelfrank.{name}": size for name, size in sizes.items()}
    ):
        actual = model.recommend(model.known_users).drop("personalized")
        assert_same_rows(
            actual, [(*row[:3], min(5.0, max(1.0, row[3]))) for row in expected]
        )


def test_approximate_recommendations_have_k_items_exact_scores_and_high_recall(
    fitted, scalable_plans
):
    model, users, products, matrix, left, right = fitted
    scores = left @ right.T
    true_scores = {
        (users[u], products[p]): scores[u, p] for u, p in zip(*np.nonzero(matrix == 0))
    }
    actual = (
        model.approximate()
        .unclipped()
        .recommend(model.known_users)
        .drop("personalized")
        .collect()
    )
    assert len(actual) == 10 * len(users)
    assert_approximate_top_k(
        actual, get_top_k_unseen(users, products, scores, matrix > 0), true_scores, 0.93
    )


def test_predictions_are_clipped_and_default_to_neutral_for_unknown_ids(spark, fitted):
    model, users, products, _, left, right = fitted
    ratings = np.clip(left @ right.T, 1, 5)
    expected = [
        (user, products[p], float(ratings[u, p]), True)
        for u, user in enumerate(users)
        for p in range(3)
    ]
    expected += [
        ("stranger", products[0], 3.0, False),
        (users[0], "unrated", 3.0, False),
    ]
    assert_same_rows(
        model.predict(
            small_table(spark, expected * 2, "user_id string, product_id string")
        ),
        expected,
    )


def test_fit_metrics_match_dense_computation(fitted):
    model, _, _, matrix, left, right = fitted
    if isinstance(model, SVD):
        total = float(matrix.var(axis=0).sum())
        explained = float(left.var(axis=0).sum())
        assert_same_rows(
            model.explained_variance(), [(50, total, explained, explained / total)]
        )
    else:
        norm = float(np.linalg.norm(matrix))
        error = float(np.linalg.norm(matrix - left @ right.T))
        assert_same_rows(
            model.reconstruction_error(), [(15, norm, error, error / norm)]
        )


def test_factors_do_not_depend_on_row_order_or_partitioning(spark, shop_dir, fitted):
    model, users, products, _, left, right = fitted
    interactions = read_table(spark, shop_dir, "interactions")
    shuffled = interactions.repartition(5, "rated_at").sortWithinPartitions(
        desc("rating")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        refit_factors = to_factor_matrices(
            type(model).fit(shuffled).save(TableStore(spark)), users, products
        )
    np.testing.assert_allclose(
        np.vstack(refit_factors), np.vstack([left, right]), rtol=0, atol=1e-9
    )


@pytest.mark.parametrize("shard_ratings", [4_500, 1_900])
def test_factors_do_not_depend_on_shard_count(spark, fitted, shard_ratings):
    model, users, products, _, left, right = fitted
    with settings(spark, {"spark.shelfrank.shard_ratings": shard_ratings}):
        refit_factors = to_factor_matrices(
            type(model).fit(model.ratings).save(TableStore(spark)), users, products
        )
    np.testing.assert_allclose(
        np.vstack(refit_factors), np.vstack([left, right]), rtol=0, atol=1e-6
    )


@pytest.mark.parametrize("model_type", [SVD, NMF])
def test_splitting_long_histories_across_shards_preserves_fit_quality(
    spark, odd_dir, store, tiny_tasks, scalable_plans, model_type
):
    users, products, matrix = load_dense_ratings(odd_dir)
    factors_df = model_type.fit(read_table(spark, odd_dir, "interactions")).save(store)
    assert_good_factors(
        model_type, matrix, *to_factor_matrices(factors_df, users, products)
    )


DEGENERATE_MATRICES = {
    "one cell": np.array([[4.0]]),
    "all alike": np.full((9, 7), 5.0),
    "no overlap": np.eye(8) * 3,
    "two tastes": np.kron([[4.3, 1.1], [0.0, 3.7]], np.ones((40, 35))),
    "one large rating": np.diag([900, 1, 2, 3, 4, 5]) + np.eye(6, k=1),
    "one huge rating": np.diag([1e6, 1, 2, 3, 4, 5]) + np.eye(6, k=1),
}


@pytest.mark.parametrize("shape", DEGENERATE_MATRICES)
def test_degenerate_matrices_produce_factors_of_expected_rank(spark, tmp_path, shape):
    ratings = DEGENERATE_MATRICES[shape]
    rows = [(f"U{u}", f"P{p}", ratings[u, p]) for u, p in zip(*np.nonzero(ratings))]
    data_dir = write_tables(tmp_path, interactions=rows)
    users, products, matrix = load_dense_ratings(data_dir)
    for model_type, job in ((SVD, recommenders.svd_fit), (NMF, recommenders.nmf_fit)):
        assert_good_factors(
            model_type,
            matrix,
            *to_factor_matrices(job(spark, data_dir), users, products),
        )


def reference_coordinate_descent(matrix, rank: int, n_iterations: int):
    """Run dense coordinate descent with NNDSVDa initialization, updating each coordinate from the full residual."""
    u, singular_values, vt = np.linalg.svd(matrix)
    factors = np.zeros((len(matrix), rank)), np.zeros((matrix.shape[1], rank))
    for j in range(rank):
        candidates = [
            [np.maximum(sign * vector, 0) for vector in (u[:, j], vt[j])]
            for sign in (1, -1)
        ]
        norm_products = [
            np.prod([np.linalg.norm(part) for part in parts]) for parts in candidates
        ]
        for factor, part in zip(factors, candidates[np.argmax(norm_products)]):
            factor[:, j] = (
                np.sqrt(singular_values[j] * max(norm_products))
                * part
                / np.linalg.norm(part)
            )
    left, right = (np.where(factor < 1e-6, matrix.mean(), factor) for factor in factors)
    for _ in range(n_iterations):
        for active, fixed, ratings in ((left, right, matrix), (right, left, matrix.T)):
            for j in np.flatnonzero(fixed.any(axis=0)):
                step = (ratings @ fixed[:, j] - active @ (fixed.T @ fixed[:, j])) / (
                    fixed[:, j] @ fixed[:, j]
                )
                active[:, j] = np.maximum(active[:, j] + step, 0)
    return left, right


def gain(matrix, left, right):
    return np.sum(matrix**2) - np.sum((matrix - left @ right.T) ** 2)


@pytest.fixture
def unstructured_dir(tmp_path):
    rated = np.random.default_rng(5).random((200, 200)) < 0.1
    return write_tables(
        tmp_path,
        interactions=[(f"U{u}", f"P{p}", 4.5) for u, p in zip(*np.nonzero(rated))],
    )


@pytest.mark.filterwarnings("error::shelfrank.models.factors.ShortFitWarning")
def test_nmf_reaches_target_gain_on_random_ratings_where_reference_barely_does(
    spark, unstructured_dir
):
    users, products, matrix = load_dense_ratings(unstructured_dir)
    assert (
        0.85
        <= gain(matrix, *reference_coordinate_descent(matrix, 15, 300))
        / compute_top_singular_energy(matrix, 15)
        < 0.851
    )
    factors = to_factor_matrices(
        recommenders.nmf_fit(spark, unstructured_dir), users, products
    )
    assert gain(matrix, *factors) >= 0.85 * compute_top_singular_energy(matrix, 15)


def test_nmf_warns_and_matches_reference_at_max_iterations(
    spark, unstructured_dir, monkeypatch
):
    users, products, matrix = load_dense_ratings(unstructured_dir)
    monkeypatch.setattr(nmf, "_MOST_ITERATIONS", 6)
    monkeypatch.setattr(nmf, "_QUICK_SWEEPS", 0)
    with pytest.warns(ShortFitWarning, match="After 6 iterations the factors reach"):
        left, right = to_factor_matrices(
            recommenders.nmf_fit(spark, unstructured_dir), users, products
        )
    expected_left, expected_right = reference_coordinate_descent(matrix, 15, 6)
    np.testing.assert_allclose(
        left @ right.T, expected_left @ expected_right.T, atol=1e-3
    )


@pytest.mark.parametrize(
    ("deal", "n_shards", "n_rows"),
    [(ShardedRatings.by_user, 59, 11_667), (in_strata, 128, 14_000)],
)
def test_shards_are_balanced_and_summaries_aggregate_across_many_shards(
    spark, deal, n_shards, n_rows
):
    df = spark.range(14_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 1500) AS user_id",
        "IF(id % 6 = 0, 0, id) AS product_id",
        "1.0D AS rating",
    )
    shards = deal(Ratings.of(df), 200)
    sizes = shards.step(
        lambda shard: {"summary": np.eye(n_shards)[shard.number] * len(shard.ratings)}
    ).summary()
    assert (
        shards.n_shards == n_shards and sizes.sum() == n_rows and sizes.max() < 2 * 200
    )


def test_recommend_jobs_save_factors_and_fall_back_to_popularity(spark, odd_dir, store):
    exact_df = recommenders.svd_recommend(spark, odd_dir, store.root)
    approx_df = recommenders.approx_svd_recommend(spark, odd_dir, store.root)
    popular = [
        (rank, product, float(n))
        for rank, product, n in recommenders.popular_items(spark, odd_dir).collect()
    ]
    assert list(store.versions("svd_factors")) == [1, 2]
    assert collect_sorted_rows(store.read("svd_lists")) == collect_sorted_rows(exact_df)
    assert_same_rows(
        exact_df.filter("user_id = 'U-new'"),
        [("U-new", *row, False) for row in popular],
    )
    assert_same_rows(
        approx_df.filter("raw_score IS NULL").drop("raw_score"),
        exact_df.filter("NOT personalized"),
    )
    assert approx_df.filter(
        "personalized AND score <> least(5, greatest(1, raw_score))"
    ).isEmpty()


def test_svd_warns_when_not_converged_after_max_passes(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(svd, "_MOST_PASSES", 1)
    with pytest.warns(ShortFitWarning, match="still improving"):
        SVD.fit(read_table(spark, odd_dir, "interactions"))


def test_hot_product_in_every_shard_uses_two_stage_aggregation_and_join_routing(spark):
    df = spark.range(1_200).selectExpr(
        "id div 2 AS user_id", "id % 2 * id AS product_id", "1.0D AS rating"
    )
    with settings(spark, {"spark.shelfrank.hot_key": 4}):
        shards = ShardedRatings.by_user(Ratings.of(df), 100)
    rater_counts = shards.step(
        lambda shard: {
            "product": shard.onto("product", np.ones((len(shard.ids["user"]), 1)))
        }
    )
    totals = shards.total(rater_counts).stored()
    assert (
        shards.n_shards == 12
        and totals.by_id.agg(F.max(F.size("shards"))).first()[0] == 3
    )
    shares = shards.step(
        lambda shard: {
            "product": shard.vectors("product") / shard.n_holders("product")[:, None]
        },
        totals,
    )
    recomputed_totals = dict(
        shards.factor_table(shards.total(shards.total(shares)), "product").collect()
    )
    assert recomputed_totals == {0: [600.0]} | {
        product: [1.0] for product in range(1, 1_200, 2)
    }


def test_minority_user_cluster_probes_its_own_cells_and_maintains_recall(spark):
    rng = np.random.default_rng(0)
    n_users = 200
    n_products = 1_500
    preferences = np.where(np.arange(n_users) < 10, 0, 1 + np.arange(n_users) % 4)
    categories = np.arange(n_products) % 5
    left = np.eye(5)[preferences] + rng.normal(0, 0.02, (n_users, 5))
    norms = rng.uniform(0.1, 1, n_products) * np.where(categories == 0, 0.2, 1)
    right = (np.eye(5)[categories] + rng.normal(0, 0.02, (n_products, 5))) * norms[
        :, None
    ]
    history = spark.range(n_products).selectExpr(
        f"id % {n_users} AS user_id", "id AS product_id", "4.0D AS rating"
    )
    sides = zip((left.tolist(), right.tolist()), ("user_id", "product_id"))
    factors = (
        small_table(spark, enumerate(side), f"{key} long, factors array<double>")
        for side, key in sides
    )
    model = SVD(Ratings.of(history), *factors).unclipped().approximate()
    actual = (
        model.recommend(model.known_users, exclude_seen=False)
        .filter("user_id < 10")
        .drop("personalized")
        .collect()
    )
    scores = left[:10] @ right.T
    exact = get_top_k_unseen(
        range(10), range(n_products), scores, np.zeros_like(scores)
    )
    assert_approximate_top_k(actual, exact, dict(np.ndenumerate(scores)), 0.9)
    probed_cells = QuantizedTargets(model.index.groups.toArrow()).likely_cells(left, 1)
    minority_cells = set(probed_cells[:10].flat)
    majority_cells = set(probed_cells[10:].flat)
    assert minority_cells - majority_cells and len(
        majority_cells - minority_cells
    ) > len(minority_cells)
