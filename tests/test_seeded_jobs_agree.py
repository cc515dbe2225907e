"""Jobs that independently fit the same seeded model must produce consistent results."""

from functools import partial

import numpy as np
import pytest

from shelfrank.cli import JOBS
from shelfrank.session import run_concurrently
from tests.support import (
    assert_same_rows,
    get_top_k_unseen,
    load_dense_ratings,
    to_factor_matrices,
    predict_ratings_from_weights,
    run_sql,
)

MODEL_KEYS = ("svd", "nmf", "ncf")
REPORTS = ("svd_explained_variance", "nmf_reconstruction_error", "ncf_loss_history")


def format_column_types(df) -> str:
    return " ".join(dtype for _, dtype in df.dtypes)


@pytest.fixture(scope="module")
def results(spark, odd_dir):
    job_names = [
        f"{key}_{action}"
        for key in MODEL_KEYS
        for action in ("fit", "recommend", "predict")
    ]
    job_names += [*REPORTS, "hybrid_predict", "approx_ncf_recommend"]
    return run_concurrently(
        spark, {name: partial(JOBS[name], spark, odd_dir) for name in job_names}
    )


@pytest.mark.parametrize("key", MODEL_KEYS)
def test_recommendations_and_predictions_match_stored_model(odd_dir, results, key):
    users, products, matrix = load_dense_ratings(odd_dir)
    if key == "ncf":
        raw_scores = predictions = predict_ratings_from_weights(
            results["ncf_fit"], users, products
        )
    else:
        user_factors, product_factors = to_factor_matrices(
            results[f"{key}_fit"], users, products
        )
        raw_scores, predictions = user_factors @ product_factors.T, np.clip(
            user_factors @ product_factors.T, 1, 5
        )
    ratings = {
        (users[u], products[p]): float(value)
        for (u, p), value in np.ndenumerate(predictions)
    }

    recommendations = (
        results[f"{key}_recommend"].filter("personalized").drop("personalized")
    )
    shopper_ids = {
        user for (user,) in run_sql(odd_dir, "SELECT user_id FROM shoppers")[1]
    }
    top_k = [
        row
        for row in get_top_k_unseen(users, products, raw_scores, matrix > 0)
        if row[0] in shopper_ids
    ]
    assert len(shopper_ids) > 50
    assert_same_rows(
        recommendations,
        [
            (user, rank, product, ratings[user, product])
            for user, rank, product, _ in top_k
        ],
    )

    _, pairs = run_sql(
        odd_dir, "SELECT DISTINCT user_id, product_id FROM rating_feedback"
    )
    assert_same_rows(
        results[f"{key}_predict"],
        [(*pair, ratings.get(pair, 3.0), pair in ratings) for pair in pairs],
    )
    assert (
        format_column_types(results[f"{key}_recommend"])
        == "string int string double boolean"
    )
    assert (
        format_column_types(results[f"{key}_predict"]) == "string string double boolean"
    )
    assert format_column_types(results[f"{key}_fit"]) == "string string array<double>"


def test_fit_reports_match_stored_models(odd_dir, results):
    users, products, matrix = load_dense_ratings(odd_dir)
    variance, error, losses = (results[name] for name in REPORTS)
    user_factors, _ = to_factor_matrices(results["svd_fit"], users, products)
    total = float(matrix.var(axis=0).sum())
    explained = float(user_factors.var(axis=0).sum())
    assert_same_rows(variance, [(50, total, explained, explained / total)])
    user_factors, product_factors = to_factor_matrices(
        results["nmf_fit"], users, products
    )
    norm = float(np.linalg.norm(matrix))
    residual_norm = float(np.linalg.norm(matrix - user_factors @ product_factors.T))
    assert_same_rows(error, [(15, norm, residual_norm, residual_norm / norm)])
    _, [(n_rows,)] = run_sql(
        odd_dir,
        "SELECT count(*) FROM interactions WHERE isfinite(rating) AND rating > 0",
    )
    assert_same_rows(
        losses.filter("loss > 0").drop("loss"),
        [(epoch, n_rows) for epoch in range(1, 11)],
    )
    assert (
        format_column_types(variance)
        == format_column_types(error)
        == "int double double double"
        and format_column_types(losses) == "int bigint double"
    )


@pytest.mark.parametrize("key", ["svd", "ncf"])
def test_hybrid_component_predictions_match_standalone_models(results, key):
    component_predictions = results["hybrid_predict"].select(
        "user_id", "product_id", f"{key}_prediction"
    )
    assert_same_rows(component_predictions, results[f"{key}_predict"].drop("known"))


def test_approx_ncf_recommend_has_high_recall(results):
    approx = results["approx_ncf_recommend"]
    exact = results["ncf_recommend"]
    actual, expected = (
        {(row.user_id, row.product_id) for row in df.collect()}
        for df in (approx, exact)
    )
    assert (
        approx.dtypes == exact.dtypes
        and len(actual) == len(expected)
        and len(actual & expected) >= 0.93 * len(expected)
    )
