from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count_distinct, sort_array, struct

from shelfrank import read_table
from shelfrank.operators.relational import small_table
from shelfrank.operators.weighted_sample import preference_weighted_sample
from tests.support import assert_same_rows, settings


def assert_within_binomial_tolerance(count, n_trials, probability):
    assert (
        abs(count - n_trials * probability)
        <= 4.5 * (n_trials * probability * (1 - probability)) ** 0.5 + 1
    )


def test_weighted_sample_draw_order_matches_exact_probabilities(spark):
    catalog = [
        ("a", "Pets", 1.0),
        ("b", "Pets", 0.85),
        ("c", "Pets", 0.1),
        ("d", "Tools", 0.9),
        ("top", "Tools", 1e12),
    ]
    products = small_table(
        spark, catalog, "product_id string, category string, popularity double"
    )
    weights = {"a": 0.7, "b": 0.595, "c": 0.07, "d": 0.27}
    n_shoppers = 40_000
    shoppers = spark.range(n_shoppers).selectExpr(
        "id AS user_id", "0.7D AS pref_pets", "0.3D AS pref_tools"
    )
    draw_order = sort_array(collect_list(struct("draw_no", "product_id")))[
        "product_id"
    ].alias("order")
    orders = (
        preference_weighted_sample(shoppers, products, 3)
        .groupBy("user_id")
        .agg(draw_order)
        .groupBy("order")
        .count()
    )
    counts = {tuple(order): count for order, count in orders.collect()}
    total = sum(weights.values())
    for first, second in permutations(weights, 2):
        probability = (
            weights[first] / total * weights[second] / (total - weights[first])
        )
        assert_within_binomial_tolerance(
            counts["top", first, second], n_shoppers, probability
        )


def test_weighted_sample_is_unbiased_across_high_and_low_weight_products(spark):
    catalog = [
        (f"pet {n}", "Pets", score)
        for n, score in enumerate([3.0, 1.1, 1.0, 0.9, 0.9, 0.8, 0.8, 0.1])
    ]
    catalog += [(f"tool {n}", "Tools", 20.0) for n in range(4)]
    products = small_table(
        spark, catalog, "product_id string, category string, popularity double"
    )
    weights = {
        id: popularity * (0.7 if category == "Pets" else 0.05)
        for id, category, popularity in catalog
    }
    n_shoppers, total = 100_000, sum(weights.values())
    shoppers = spark.range(n_shoppers).selectExpr(
        "id AS user_id", "0.7D AS pref_pets", "0.05D AS pref_tools"
    )
    draws = (
        preference_weighted_sample(shoppers, products, 2)
        .groupBy("user_id")
        .pivot("draw_no", [1, 2])
    )
    counts = Counter(row[1:] for row in draws.agg(F.max("product_id")).collect())
    assert counts.total() == n_shoppers and set(counts) == set(permutations(weights, 2))
    for (first, second), count in counts.items():
        probability = (
            weights[first] / total * weights[second] / (total - weights[first])
        )
        assert_within_binomial_tolerance(count, n_shoppers, probability)


def test_weighted_sample_has_requested_size_and_is_independent_of_row_order(
    spark, shop_dir, scalable_plans
):
    shoppers = read_table(spark, shop_dir, "shoppers")
    products = read_table(spark, shop_dir, "products")
    sample = preference_weighted_sample(shoppers, products, 5)
    assert (
        sample.groupBy("user_id")
        .agg(count_distinct("product_id").alias("n"))
        .filter("n <> 5")
        .isEmpty()
    )
    assert_same_rows(
        preference_weighted_sample(shoppers.repartition(3), products.repartition(5), 5),
        sample,
    )
