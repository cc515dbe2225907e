"""Test that a Python worker releases a task's memory when the task finishes."""

import os
from pathlib import Path

import pyarrow as pa

from shelfrank.llm.corpus import with_memory_release


def get_rss_megabytes() -> float:
    return (
        int(Path("/proc/self/statm").read_text().split()[1])
        * os.sysconf("SC_PAGE_SIZE")
        / 2**20
    )


def test_task_releases_freed_memory_to_os():
    def task(batches):
        temp_arrays = [pa.repeat(i, 8_192) for i in range(2_048)]
        yield pa.record_batch(
            {"n_arrays": [len(temp_arrays)], "resident": [get_rss_megabytes()]}
        )

    original_backend = pa.default_memory_pool().backend_name
    (batch,) = with_memory_release(task)(iter([]))
    assert get_rss_megabytes() < batch["resident"][0].as_py() - 100
    assert pa.default_memory_pool().backend_name == original_backend
