"""Utilities for releasing a task's memory to the operating system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa


@contextmanager
def borrowed_memory() -> Iterator[pa.MemoryPool]:
    """Temporarily switch Arrow to the system allocator, which NumPy also uses, and release unused memory on exit.

    Python workers are reused across tasks and would otherwise retain their peak memory through later stages. Arrow's
    default allocator retains much of the freed memory, even after an explicit release.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    default_pool.release_unused()
    pa.set_memory_pool(system_pool)
    try:
        yield system_pool
    finally:
        # Only the active pool can be released.
        system_pool.release_unused()
        pa.set_memory_pool(default_pool)
