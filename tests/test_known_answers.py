"""Known-answer tests on a dataset small enough to verify by hand."""

import pytest
from pyspark.sql.functions import col, when

from shelfrank import ContentModel, ItemCF, Ratings, UserCF, similarity_join
from shelfrank.operators import evaluation, ranking
from shelfrank.operators.relational import small_table
from shelfrank.sources.tables import SCHEMAS
from tests.support import assert_same_rows

HISTORIES = {
    "U1": {"P1": 5, "P2": 3, "P3": 1},
    "U2": {"P1": 4, "P3": 2, "P4": 3},
    "U3": {"P1": 1, "P3": 5, "P5": 3},
    "U4": {"P2": 4, "P5": 4},
}
CATALOG = [
    ("P1", "one", "A", "x", 10, 4.0, 0.1, "a|b"),
    ("P2", "two", "A", "y", 20, 3.0, 0.2, "b"),
    ("P3", "three", "B", "y", 30, 5.0, 0.3, "c"),
    ("P4", "four", "B", "z", 40, 4.0, 0.4, "a|c"),
    ("P5", "five", "A", "x", 50, 3.5, 0.5, ""),
    ("P6", "six", "B", "z", 10, 3.0, 0.6, None),
]


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [
        (user, product, rating)
        for user, history in HISTORIES.items()
        for product, rating in history.items()
    ]
    return Ratings.of(
        small_table(spark, rows, "user_id string, product_id string, rating double")
    )


@pytest.fixture(scope="module")
def products(spark):
    return small_table(spark, CATALOG, SCHEMAS["products"])


def users(spark, *ids):
    return small_table(spark, zip(ids), "user_id string")


def make_pairs_df(spark, *rows):
    return small_table(spark, rows, "user_id string, product_id string")


def assert_recommendations(recs, **expected):
    rows = [
        (user, rank, product, float(score))
        for user, scores in expected.items()
        for rank, (product, score) in enumerate(scores.items(), start=1)
    ]
    assert_same_rows(recs.select("user_id", "rank", "product_id", "score"), rows, 1e-6)


def assert_predictions(spark, model, *expected):
    predictions = model.predict(make_pairs_df(spark, *expected)).select(
        "user_id", "product_id", "prediction"
    )
    assert_same_rows(predictions, expected, 1e-6)


def test_two_table_similarity_join_computes_all_metrics(spark):
    schema = "vec_id bigint, embedding array<double>"
    left = small_table(spark, [(1, [1, 0, 1, 1])], schema)
    right = small_table(spark, [(2, [1, 1, 0, 1])], schema)
    expected = {
        "cosine": 2 / 3,
        "jaccard": 0.5,
        "pearson": -1 / 3,
        "euclidean": 2**0.5 - 1,
        "hamming": 0.5,
    }
    joined = similarity_join(left, right, dimensions=4)
    assert_same_rows(
        joined, [(metric, 1, 1, 2, score) for metric, score in expected.items()]
    )
    with pytest.raises(ValueError, match="manhattan"):
        similarity_join(left, metrics="manhattan")


def test_content_model(spark, ratings, products):
    model = ContentModel.fit(ratings, products)
    assert_recommendations(
        model.recommend(users(spark, "U1", "new"), 3, exclude_seen=False),
        U1={"P1": 0.929293, "P2": 0.801327, "P5": 0.596680},
        new={"P4": 0.749172, "P3": 0.697558, "P1": 0.672645},
    )
    assert_predictions(spark, model, ("U1", "P4", 3.609734), ("new", "P4", 3.0))
    jaccard_model = ContentModel.fit(ratings, products, "jaccard")
    assert_recommendations(
        jaccard_model.recommend(users(spark, "U1")),
        U1={"P4": 0.5, "P5": 0.444444, "P6": 0.1},
    )


def test_content_model_requires_products_and_valid_metric(ratings, products):
    with pytest.raises(ValueError, match="product table"):
        ContentModel.fit(ratings)
    with pytest.raises(ValueError, match="Unknown metric"):
        ContentModel.fit(ratings, products, "pearson")


def test_user_cf_ranks_zero_similarity_neighbors_above_negative_ones(spark, ratings):
    model_k3, model_k4 = (UserCF.fit(ratings, n_neighbors=n) for n in (3, 4))
    assert_recommendations(
        model_k3.recommend(users(spark, "U1", "new")),
        U1={"P4": 3, "P5": 0},
        new={"P1": 3, "P3": 3, "P2": 2, "P5": 2, "P4": 1},
    )
    assert_recommendations(
        model_k4.recommend(users(spark, "U1")), U1={"P4": 1.5, "P5": -1.5}
    )
    assert_predictions(
        spark, model_k3, ("U2", "P1", 5.0), ("U4", "P1", 4.0), ("U1", "P6", 3.0)
    )


def test_item_cf_model(spark, ratings):
    model = ItemCF.fit(ratings, n_neighbors=1)
    assert_recommendations(
        model.recommend(users(spark, "U1")), U1={"P4": 3.513182, "P5": 2.289012}
    )
    assert_predictions(
        spark, model, ("U1", "P4", 5.0), ("U3", "P4", 1.0), ("U4", "P4", 3.0)
    )


def test_blocked_products_and_per_user_k_apply_to_known_and_unknown_users(
    spark, ratings
):
    requests = small_table(
        spark, [("U1", 5), ("new", 2), ("U2", 0)], "user_id string, length int"
    )
    blocked = make_pairs_df(
        spark, ("U1", "P4"), ("new", "P1"), ("new", "P1"), ("U3", "P3")
    )
    recs = ItemCF.fit(ratings).recommend(requests, col("length"), blocked=blocked)
    assert_recommendations(recs, U1={"P5": 2.289012}, new={"P3": 3, "P2": 2})


def test_blend_min_max_scales_scores_per_member(spark):
    rows = zip("UUUUU", "aaabb", ["P1", "P2", "P3", "P2", "P4"], [10, 6, 2, 0.9, 0.1])
    recs = small_table(
        spark, rows, "user_id string, member string, product_id string, score double"
    )
    weight = when(col("member") == "a", 0.6).otherwise(0.4)
    assert_recommendations(
        ranking.blend(recs, ["user_id"], "member", weight, 4),
        U={"P2": 0.7, "P1": 0.6, "P3": 0, "P4": 0},
    )


@pytest.mark.parametrize(
    ("listed", "relevant", "k", "expected"),
    [
        ("12345", "139", 5, (3, 2, 0.4, 0.666667, 0.555556, 0.703918)),
        ("12", "2789", 3, (4, 1, 0.333333, 0.25, 0.166667, 0.296082)),
    ],
)
def test_ranking_metrics(spark, listed, relevant, k, expected):
    recs = small_table(
        spark, [("U", list(listed))], "user_id string, product_ids array<string>"
    )
    labels = make_pairs_df(spark, *(("U", product) for product in relevant))
    metrics = evaluation.ranking_metrics(
        recs.select("user_id"), evaluation.list_entries(recs), labels, ["user_id"], k
    )
    assert_same_rows(metrics, [("U", *expected)], 1e-6)


def test_rating_errors_default_missing_predictions_to_three(spark):
    test_df = small_table(
        spark,
        zip("UUU", "abc", [4, 4, 3]),
        "user_id string, product_id string, rating double",
    )
    rows = [
        ("m", "U", "b", 4),
        ("m", "U", "c", 5),
        *zip(["exact"] * 3, "UUU", "abc", [4, 4, 3]),
    ]
    predictions = small_table(
        spark,
        rows,
        "model string, user_id string, product_id string, prediction double",
    )
    models = small_table(spark, zip(["m", "exact", "mute"]), "model string")
    errors = evaluation.rating_errors(models, predictions, test_df)
    assert_same_rows(
        errors,
        [
            ("m", (5 / 3) ** 0.5, 1.0),
            ("exact", 0.0, 0.0),
            ("mute", (2 / 3) ** 0.5, 2 / 3),
        ],
    )


def test_tied_models_get_average_rank(spark):
    schema = "model string, " + ", ".join(
        f"{metric} double" for metric in evaluation.ranking_metric_names()
    )
    metrics = small_table(
        spark,
        [(name, *[value] * 4) for name, value in zip("abcd", [0.3, 0.2, 0.2, 0.2])],
        schema,
    )
    ranks = evaluation.model_ranks(metrics).select("model", "ndcg_rank", "top_place")
    assert_same_rows(ranks, [("a", 1, 1), ("b", 3, 2), ("c", 3, 3), ("d", 3, None)])
