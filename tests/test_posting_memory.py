"""Check that a tile of posting lists is processed in place, without copying."""

import tracemalloc

import numpy as np
import pyarrow as pa

from shelfrank.kernels.postings import rank_posting_tile


def test_peak_memory_per_posting_is_bounded():
    n_lists, list_length = 10_000, 100
    target_ids = np.arange(n_lists * list_length) % 5_003
    entries = pa.StructArray.from_arrays(
        [target_ids, 1.0 + target_ids], ["id", "weight"]
    )
    lists = pa.ListArray.from_arrays(np.arange(n_lists + 1) * list_length, entries)
    postings = pa.table(
        {"key": np.arange(n_lists), "entries": pa.chunked_array([lists[:7], lists[7:]])}
    )
    requests = pa.table({"query_id": [1], "k": [2]})
    queries = pa.table({"query_id": [1], "key": [9], "weight": [2.0]})
    tracemalloc.start()
    try:
        (actual,) = rank_posting_tile(
            False, requests, queries=queries, postings=postings
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual["target_id"].to_pylist() == [999, 998] and actual[
        "score"
    ].tolist() == [2_000, 1_998]
    assert peak_bytes < 30 * len(target_ids)
