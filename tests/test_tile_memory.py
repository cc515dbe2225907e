"""A Python worker releases its scratch memory after processing a large tile."""

import os
from pathlib import Path

import pyarrow as pa

from shelfrank.operators.tiles import apply_per_tile


def test_worker_releases_scratch_memory_after_large_tile(spark):
    def get_rss_megabytes(pid: int) -> float:
        return (
            int(Path(f"/proc/{pid}/statm").read_text().split()[1])
            * os.sysconf("SC_PAGE_SIZE")
            / 2**20
        )

    def kernel(rows):
        scratch = [pa.repeat(value, 8_192) for value in range(2_048)]
        yield {
            "n_arrays": [len(scratch)],
            "worker": [os.getpid()],
            "resident": [get_rss_megabytes(os.getpid())],
        }

    df = spark.range(20).selectExpr(
        "0 AS tile", "repeat(string(id % 10), 1048576) AS filling"
    )
    (result,) = apply_per_tile(
        kernel, "n_arrays int, worker int, resident double", 1, rows=df
    ).collect()
    assert get_rss_megabytes(result.worker) < result.resident - 100
