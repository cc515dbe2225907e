"""Test that a query is shuffled once per stripe, regardless of how many of the stripe's cells it probes."""

from dataclasses import replace

import pytest

from shelfrank.operators import tile_search
from shelfrank.operators.asks import TopKRequests
from shelfrank.operators.catalog import ATTRIBUTE_METRICS, Catalog
from shelfrank.operators.tiles import apply_per_tile
from tests.support import assert_same_rows, settings


@pytest.mark.parametrize("metric", ATTRIBUTE_METRICS)
def test_query_is_shuffled_once_per_stripe_per_pass_with_loose_bounds(
    spark, monkeypatch, scalable_plans, metric
):
    products = spark.range(1_200).selectExpr(
        "string(id) AS product_id",
        "string(id % 2) AS category",
        "string(id % 7) AS brand",
        "concat_ws('|', id % 11, 20 + id % 13, 40 + id % 17) AS tags",
        "double(id % 19) AS price",
        "double(id % 5) AS avg_rating",
    )
    catalog = Catalog.of(products)
    n_queries = 40
    shuffled_query_counts = []
    requests = catalog.vectors.filter(f"int(product_id) < {n_queries}").selectExpr(
        "product_id AS query_id",
        "1 + 2 * int(product_id) AS k",
        "features",
        "length",
        "size(features) AS size",
    )
    search = replace(
        catalog.search(TopKRequests.of(requests), metric),
        hidden=requests.selectExpr("query_id", "query_id AS target_id"),
    )
    expected = search.exact().collect()

    def apply_per_tile_spy(kernel, schema, n_tiles, **inputs):
        if "hidden" in inputs:
            shuffled_query_counts.append(inputs["queries"].count())
        return apply_per_tile(kernel, schema, n_tiles, **inputs)

    monkeypatch.setattr(tile_search, "apply_per_tile", apply_per_tile_spy)
    # This tile size produces nine cells across two stripes.
    with settings(spark, {"spark.shelfrank.tile_targets": 700}):
        assert_same_rows(search.exact_by_index(), expected)
    assert (
        len(shuffled_query_counts) == 2 and max(shuffled_query_counts) <= 2 * n_queries
    )
