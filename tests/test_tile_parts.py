"""A tile's input tables are passed to its kernel without being copied."""

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.kernels import arrays
from shelfrank.operators.tiles import apply_per_tile


def test_large_tile_inputs_are_zero_copy(spark):
    def kernel(wide, narrow):
        yield {
            "n_wide": [len(wide)],
            "n_narrow": [len(narrow)],
            "copied": [pa.total_allocated_bytes()],
        }

    wide_df = spark.range(20).selectExpr(
        "0 AS tile", "repeat(string(id % 10), 1048576) AS filling"
    )
    inputs = {
        "wide": wide_df,
        "narrow": spark.range(5).selectExpr("0 AS tile", "string(id) AS filling"),
    }
    (result,) = apply_per_tile(
        kernel, "n_wide int, n_narrow int, copied long", 1, **inputs
    ).collect()
    assert (result.n_wide, result.n_narrow) == (20, 5) and result.copied < 2**20


@pytest.mark.parametrize("run_length", [1, 40_000, 200_000])
@pytest.mark.parametrize("part", [0, 1])
def test_filter_rows_matches_arrow_filter(run_length, part):
    table = pa.table({"number": np.arange(200_000)})
    mask = np.arange(200_000) // run_length % 2 == part
    assert arrays.filter_rows(table, mask).equals(table.filter(mask))
