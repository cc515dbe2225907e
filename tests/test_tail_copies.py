"""The tail of a posting list that every query reads is replicated to the tiles by multiple tasks."""

from pyspark.sql.functions import size, spark_partition_id

from shelfrank.operators import posting_search
from shelfrank.operators.asks import TopKRequests
from shelfrank.operators.posting_scores import DotProductSearch
from shelfrank.operators.tiles import apply_per_tile
from tests.support import assert_same_rows, settings


def test_shared_tail_replication_is_spread_across_tasks(spark, monkeypatch):
    ids = spark.range(600)
    weight_expr = "1D + id AS weight"
    entries_per_task = []
    heads, shared_tail = (
        ids.selectExpr("id AS target_id", f"{key} AS key", weight_expr)
        for key in ("id % 30", "-1L")
    )
    queries = heads.union(shared_tail).selectExpr(
        "target_id AS query_id", "key", "1D AS weight"
    )

    def spy_apply_per_tile(kernel, schema, n_tiles, **inputs):
        replicas = inputs["tails"].select(
            spark_partition_id().alias("task"), size("entries").alias("n_entries")
        )
        entries_per_task.extend(
            n_entries
            for _, n_entries in replicas.groupBy("task").sum("n_entries").collect()
        )
        return apply_per_tile(kernel, schema, n_tiles, **inputs)

    monkeypatch.setattr(posting_search, "apply_per_tile", spy_apply_per_tile)
    with settings(
        spark,
        {"spark.shelfrank.tile_queries": 50, "spark.shelfrank.tile_entries": 2_400},
    ):
        search = DotProductSearch(
            TopKRequests.of(ids.selectExpr("id AS query_id", "1 AS k")),
            queries,
            heads.union(shared_tail),
        )
        actual = search.approximate(heads, shared_tail).select(
            "query_id", "target_id", "score"
        )
        assert_same_rows(
            actual, [(id, 570 + id % 30, 2.0 * (571 + id % 30)) for id in range(600)]
        )
    assert (
        sum(entries_per_task) == 12 * 600
        and max(entries_per_task) < sum(entries_per_task) / 2
    )
