"""Tests for partitioning ratings into user-by-product strata."""

import pytest

from shelfrank import Ratings, read_table
from shelfrank.operators.ratings import PAIR_KEYS
from shelfrank.operators.strata import cheapest_grid, with_strata
from shelfrank.operators.tiles import Grid
from tests.support import collect_sorted_rows


def count_shuffled_embeddings(ratings: Ratings, grid: Grid, max_rows: int) -> int:
    strata_df = with_strata(ratings, grid, max_rows)
    return sum(strata_df.select(key, "tile").distinct().count() for key in PAIR_KEYS)


def test_selected_grid_minimizes_shuffled_embeddings(spark, shop_dir, scalable_plans):
    ratings = Ratings.of(read_table(spark, shop_dir, "interactions"))
    shuffle_costs = {
        grid: count_shuffled_embeddings(ratings, grid, 8_000)
        for grid in (Grid(8, 1), Grid(4, 2), Grid(2, 4), Grid(1, 8))
    }
    selected_cost = shuffle_costs[cheapest_grid(ratings, 8_000)]
    assert (
        selected_cost < 1.02 * min(shuffle_costs.values())
        and selected_cost < 0.85 * shuffle_costs[Grid(8, 1)]
    )


@pytest.mark.parametrize(
    ("n_users", "n_products", "grid"),
    [(3_001, 7, Grid(16, 1)), (101, 103, Grid(4, 4)), (7, 3_001, Grid(1, 16))],
)
def test_grid_partitions_by_higher_cardinality_key(spark, n_users, n_products, grid):
    ratings_df = (
        spark.range(6_000)
        .selectExpr(f"id % {n_users}", f"id % {n_products}", "4D")
        .toDF(*PAIR_KEYS, "rating")
    )
    assert cheapest_grid(Ratings.of(ratings_df), 400) == grid


@pytest.mark.parametrize("hot", [["user_id"], ["product_id"], PAIR_KEYS])
def test_hot_key_does_not_create_oversized_strata(spark, scalable_plans, hot):
    id_exprs = (
        f"if(id % 3 = 0 AND {key in hot}, -1, id % {n}) AS {key}"
        for key, n in zip(PAIR_KEYS, (2_003, 1_999))
    )
    ratings_df = spark.range(12_000).selectExpr(*id_exprs, "4D AS rating")
    strata_df, rerun_df = (
        with_strata(Ratings.of(df), Grid(8, 8), 200)
        for df in (ratings_df, ratings_df.repartition(3))
    )
    assert collect_sorted_rows(strata_df.drop("tile")) == collect_sorted_rows(
        ratings_df
    ) and collect_sorted_rows(strata_df) == collect_sorted_rows(rerun_df)
    assert (
        max(size for _, size in strata_df.groupBy("tile").count().collect()) < 1.4 * 200
    )
