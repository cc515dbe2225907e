"""Check that factor models recommend from high-norm vectors and prune most low-norm ones before the shuffle."""

import numpy as np
import pytest

from shelfrank import SVD
from shelfrank.operators import tile_search
from shelfrank.operators.relational import small_table
from shelfrank.operators.tiles import apply_per_tile
from tests.support import assert_same_rows, get_top_k_unseen, settings
from tests.test_bands import make_ratings

N_USERS, N_PRODUCTS = 24, 1_200


def make_factor_model(spark, scales: np.ndarray) -> tuple[SVD, np.ndarray, np.ndarray]:
    """Return an SVD model with random factors, its scores and a mask of rated pairs. User 0 has a zero vector."""
    rng = np.random.default_rng(0)
    users = rng.normal(size=(N_USERS, 16))
    products = rng.normal(size=(N_PRODUCTS, 16)) * scales[:, None]
    users[0], seen = 0, np.arange(N_USERS)[:, None] == np.arange(N_PRODUCTS) % N_USERS
    factor_rows = {
        "user_id": enumerate(users.tolist()),
        "product_id": enumerate(products.tolist()),
    }
    tables = (
        small_table(spark, rows, f"{key} long, factors array<double>")
        for key, rows in factor_rows.items()
    )
    return (
        SVD(make_ratings(spark, 4.0 * seen), *tables, clipped=False),
        users @ products.T,
        seen,
    )


@pytest.mark.parametrize(("decay", "most_share"), [(1, 0.3), (0, 1)])
def test_top_k_is_exact_and_low_norm_vectors_are_pruned(
    spark, monkeypatch, scalable_plans, decay, most_share
):
    scales = np.random.default_rng(1).permutation(
        1 / np.arange(1, N_PRODUCTS + 1) ** decay
    )
    (model, scores, seen), pair_counts = make_factor_model(spark, scales), []

    def spy_apply_per_tile(kernel, schema, n_tiles, **inputs):
        if "hidden" in inputs:
            pairs = (
                inputs["queries"]
                .drop("vector")
                .join(inputs["targets"].drop("vector"), "tile")
            )
            pair_counts.append(
                pairs.filter(
                    "visits & bit != 0" if "bit" in pairs.columns else "true"
                ).count()
            )
        return apply_per_tile(kernel, schema, n_tiles, **inputs)

    monkeypatch.setattr(tile_search, "apply_per_tile", spy_apply_per_tile)
    with settings(
        spark,
        {"spark.shelfrank.tile_targets": 400, "spark.shelfrank.unpruned_pairs": 1},
    ):
        actual = model.recommend(model.known_users).drop("personalized")
        assert_same_rows(
            actual, get_top_k_unseen(range(N_USERS), range(N_PRODUCTS), scores, seen)
        )
    assert sum(pair_counts) <= most_share * N_USERS * N_PRODUCTS
