from collections import defaultdict

import pytest

from shelfrank import Hybrid, ItemCF, StoredModels, fit_models
from shelfrank.models.lineup import recommend_all
from shelfrank.operators.code_index import CodeIndex
from shelfrank.plans import recommenders
from shelfrank.session import run_concurrently
from shelfrank.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, run_sql, settings

WEIGHTS = {"cb": 0.2, "svd": 0.3, "ncf": 0.5}
RESPONSE_COLUMNS = ["request_id", "rank", "model_key", "route", "product_id", "score"]


@pytest.fixture(scope="module")
def models(spark, odd_dir):
    return fit_models(*read_tables(spark, odd_dir, "interactions", "products"))


@pytest.fixture(scope="module")
def rankings(spark, odd_dir, models):
    """Return each non-hybrid model's full rankings as (product_id, score) lists, keyed by (model key, user)."""
    users = (
        read_table(spark, odd_dir, "shoppers")
        .select("user_id")
        .union(models["svd"].known_users)
    )
    jobs = {
        key: lambda key=key: models[key].recommend(users, 999).collect()
        for key in models
        if key != "hybrid"
    }
    ranked_products = defaultdict(list)
    for key, rows in run_concurrently(spark, jobs).items():
        for user, _, product, score, _ in sorted(rows):
            ranked_products[key, user].append((product, score))
    return ranked_products


def blend_rankings(rankings, user, k):
    totals = defaultdict(float)
    for key, weight in WEIGHTS.items():
        scores = dict(rankings[key, user][: max(3 * k, 30)])
        low = min(scores.values())
        high = max(scores.values())
        for product, score in scores.items():
            totals[product] += (
                weight * (score - low) / (high - low) if high > low else 0.0
            )
    return sorted(
        ((product, round(total, 9)) for product, total in totals.items()),
        key=lambda e: (-e[1], e[0]),
    )[:k]


def test_hybrid_reuses_fitted_models(models):
    assert list(models["hybrid"].members.values()) == [models[key] for key in WEIGHTS]


def test_hybrid_job_stores_and_blends_member_recommendations(
    spark, odd_dir, store, models, rankings, scalable_plans
):
    known_users = {row.user_id for row in models["svd"].known_users.collect()}
    expected = [
        (user, rank, product, score, user in known_users)
        for user, *_ in read_table(spark, odd_dir, "shoppers").collect()
        for rank, (product, score) in enumerate(
            blend_rankings(rankings, user, 10), start=1
        )
    ]
    assert_same_rows(
        recommenders.hybrid_recommend(spark, odd_dir, store.root), expected
    )
    max_ranks = store.read("hybrid_member_lists").groupBy("member").max("rank")
    assert_same_rows(max_ranks, [("content", 30), ("svd", 30), ("ncf", 30)])


def test_recommend_all_matches_individual_models(models, rankings):
    users = models["svd"].known_users
    recs_by_model = recommend_all(
        {key: models[key] for key in ("svd", "hybrid")}, users, 4
    )
    assert_same_rows(recs_by_model["hybrid"], models["hybrid"].recommend(users, 4))
    expected = [
        (user, rank, *entry, True)
        for (user,) in users.collect()
        for rank, entry in enumerate(rankings["svd", user][:4], start=1)
    ]
    assert_same_rows(recs_by_model["svd"], expected)


def test_hybrid_predictions_are_the_weighted_mean(spark, odd_dir, models):
    pairs = read_table(spark, odd_dir, "rating_feedback")
    by_member = [
        {row[:2]: row.prediction for row in models[key].predict(pairs).collect()}
        for key in WEIGHTS
    ]
    expected = [
        (
            *pair,
            *(pred[pair] for pred in by_member),
            sum(w * pred[pair] for w, pred in zip(WEIGHTS.values(), by_member)),
        )
        for pair in by_member[0]
    ]
    predictions = models["hybrid"].predict(pairs)
    assert predictions.columns[2:] == [
        "content_prediction",
        "svd_prediction",
        "ncf_prediction",
        "prediction",
    ]
    assert_same_rows(predictions, expected)


def test_hybrid_accepts_fitted_and_unfitted_members_and_validates_arguments(models):
    ratings = models["svd"].ratings
    members = {"ready": models["svd"], "fresh": ItemCF.fit}
    hybrid = Hybrid.fit(ratings, members=members)
    assert hybrid.members["ready"] is models["svd"] and isinstance(
        hybrid.members["fresh"], ItemCF
    )
    assert hybrid.weights == {"ready": 0.5, "fresh": 0.5}
    with pytest.raises(ValueError, match="3 weights for 2 members"):
        Hybrid.fit(ratings, members=members, weights=[1, 2, 3])
    with pytest.raises(ValueError, match="Unknown model"):
        fit_models(ratings, keys=["als"])


@pytest.fixture(scope="module")
def blocks(odd_dir):
    return set(run_sql(odd_dir, "FROM blocked_products")[1])


@pytest.fixture(scope="module")
def unblocked(rankings, blocks):
    return {
        key: [entry for entry in ranking if (key[1], entry[0]) not in blocks]
        for key, ranking in rankings.items()
    }


def test_loading_raises_if_store_has_no_complete_models(store):
    with pytest.raises(FileNotFoundError, match="no completely stored models"):
        StoredModels(store)
