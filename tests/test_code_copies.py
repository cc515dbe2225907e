"""Test that more queries share each replica of a quantized index as the index grows."""

import numpy as np

from shelfrank.operators import code_index
from shelfrank.operators.tiles import apply_per_tile
from tests.support import assert_same_rows, settings
from tests.test_length_cells import N_PRODUCTS, make_factor_model


def test_index_is_not_replicated_per_small_query_block(spark, monkeypatch):
    model = make_factor_model(spark, np.ones(N_PRODUCTS))[0].approximate(0.8)
    replica_counts = []
    expected = model.recommend(model.known_users).collect()

    def apply_per_tile_spy(kernel, schema, n_tiles, **inputs):
        if "groups" in inputs:
            replica_counts.append(inputs["groups"].select("tile").distinct().count())
        return apply_per_tile(kernel, schema, n_tiles, **inputs)

    monkeypatch.setattr(code_index, "apply_per_tile", apply_per_tile_spy)
    with settings(
        spark, {"spark.shelfrank.tile_targets": 400, "spark.shelfrank.tile_queries": 2}
    ):
        assert_same_rows(model.recommend(model.known_users), expected)
    assert max(replica_counts) <= spark.sparkContext.defaultParallelism
