"""Test that batched searches share one catalog index and do not retain copies of it."""

from shelfrank import read_table
from shelfrank.operators import catalog
from shelfrank.operators.asks import TopKRequests
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.tile_search import cut_into_cells
from tests.support import settings


def test_large_catalog_searches_build_index_once_and_materialize_results(
    spark, odd_dir, monkeypatch
):
    index_builds = []
    product_catalog = Catalog.of(read_table(spark, odd_dir, "products"))
    request_exprs = (
        "product_id AS query_id",
        "1 AS k",
        "features",
        "length",
        "size(features) AS size",
    )
    requests = TopKRequests.of(
        product_catalog.vectors.filter("length > 0").selectExpr(*request_exprs)
    )

    def cut_into_cells_spy(*args):
        index_builds.append(args)
        return cut_into_cells(*args)

    monkeypatch.setattr(catalog, "cut_into_cells", cut_into_cells_spy)
    with settings(
        spark, {"spark.shelfrank.tile_targets": 20, "spark.shelfrank.unpruned_pairs": 1}
    ):
        batches = [product_catalog.search(requests, "cosine").exact() for _ in range(2)]
    assert len(index_builds) == 1
    for result_df in batches:
        assert (
            "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
        )
        assert [row.score for row in result_df.collect()] == [1.0] * requests.n_queries
