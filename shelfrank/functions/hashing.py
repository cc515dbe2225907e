"""Deterministic hash-based randomness. Results depend on row values, not row order, so task retries reproduce them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pmod,
    sha2,
    shiftrightunsigned,
    to_json,
    unhex,
    xxhash64,
)

DEFAULT_SEED = 42


def hash_bucket(n_buckets: int | Column, *keys: Column | str) -> Column:
    """Hash keys uniformly into buckets numbered 0 to ``n_buckets - 1``."""
    return pmod(xxhash64(*keys), lit(n_buckets))


def digest(value: Column | str) -> Column:
    """Return the SHA-256 digest of an array or struct. Unlike a 64-bit hash, it is safe for equality checks."""
    return unhex(sha2(to_json(value), 256))


def seeded_hash(seed: int, namespace: str, *keys: Column | str) -> Column:
    """Return a pseudorandom 64-bit integer per key, independent across seeds and namespaces."""
    return xxhash64(lit(f"{namespace}:{seed}"), *keys)


def uniform(seed: int, namespace: str, *keys: Column | str) -> Column:
    """Return a uniform pseudorandom value in the open interval (0, 1) per key."""
    return (shiftrightunsigned(seeded_hash(seed, namespace, *keys), 12) + 0.5) / 2.0**52
