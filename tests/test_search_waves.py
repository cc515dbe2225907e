"""A sparse search whose shuffle would fill the disk runs in batches (waves) and returns the same results."""

from shelfrank.operators import posting_search
from shelfrank.operators.asks import TopKRequests
from shelfrank.operators.posting_scores import WeightedMeanSearch
from shelfrank.operators.tiles import apply_per_tile
from tests.support import assert_same_rows, settings


def test_requests_are_batched_when_postings_exceed_shuffle_limit(spark, monkeypatch):
    ids = spark.range(120)
    weight_expr = "1D + id % 3 AS weight"
    search = WeightedMeanSearch(
        asks=TopKRequests.of(spark.range(20).selectExpr("id AS query_id", "3 AS k")),
        queries=ids.selectExpr("id % 20 AS query_id", "id % 13 AS key", weight_expr),
        links=ids.selectExpr("id % 13 AS key", "id % 17 AS next_key", weight_expr),
        postings=ids.selectExpr("id % 17 AS key", "id % 19 AS target_id", weight_expr),
    )
    expected = search.exact().collect()
    batch_sizes = []

    def spy_apply_per_tile(kernel, schema, n_tiles, **inputs):
        batch_sizes.append(inputs["asks"].count())
        return apply_per_tile(kernel, schema, n_tiles, **inputs)

    monkeypatch.setattr(posting_search, "apply_per_tile", spy_apply_per_tile)
    with settings(spark, {"spark.shelfrank.wave_entries": 500}):
        assert_same_rows(search.only(search.asks).exact(), expected)
    assert len(batch_sizes) == 2 and sum(batch_sizes) == 20 and max(batch_sizes) < 20
