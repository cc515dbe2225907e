"""Near-duplicate detection using SimHash (Charikar 2002) and meet-in-the-middle ball hashing.

Two fingerprints within a Hamming radius share a variant within half that radius of both. Each distinct fingerprint
is expanded into these variants, and only fingerprints that share a variant are compared. Regardless of how many
duplicates a text has, the group size per variant is bounded by the variants per fingerprint: 65 at radius 2.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    struct,
    xxhash64,
)

from shelfrank.llm.components import connected_components
from shelfrank.llm.corpus import (
    iter_text_parts,
    add_row_numbers,
    row_key,
    resample_rows,
    text_or_empty,
)
from shelfrank.operators.relational import skew_safe_join

SHINGLE_SEED = 42

# Radius 4 emits 2,081 variants per fingerprint, and radius 5 would emit 43,745.
MAX_RADIUS = 4


def _iter_shingle_batches(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield all word shingles of a text, one batch per text chunk."""
    words: list[bytes] = []
    n_words = 0
    for part in iter_text_parts(text):
        new_words = part.lower().split()
        words, n_words = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + new_words, n_words + len(new_words)
        yield zip(*(words[start:] for start in range(shingle_words)))
    if 0 < n_words < shingle_words:
        yield [words]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash. A bit is set if it is set in over half of the shingles' XXH64 hashes."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)),
            ">u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def fingerprint_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return (fingerprint, hub) edges within ``radius`` bits, with the same connected components as all such pairs.

    Fingerprints that share a variant are paired only with its hub, the fingerprint nearest to it. Any two within the
    radius share a variant at most ``radius // 2`` bits from one of them, so its hub is within the radius of both.
    """
    bit_flips = (
        bits
        for n_flips in range((radius + 1) // 2 + 1)
        for bits in combinations(range(64), n_flips)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    ).view(np.int64)
    mask = explode(expr(f"array({', '.join(f'{value}L' for value in masks)})"))
    # An explicit partition count stops AQE from coalescing partitions based on their size before the explode.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(n_partitions, xxhash64("fingerprint"))
    )
    variants = distinct.withColumn("mask", mask).selectExpr(
        "fingerprint", "fingerprint ^ mask AS variant"
    )
    distance_window = Window.partitionBy("variant").orderBy(
        expr("bit_count(fingerprint ^ variant)"), "fingerprint"
    )
    edges = variants.select(
        "fingerprint", first("fingerprint").over(distance_window).alias("hub")
    )
    return (
        edges.filter("fingerprint <> hub")
        .distinct()
        .filter(expr("bit_count(fingerprint ^ hub)") <= radius)
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Cluster near duplicates and return (doc_id, fingerprint, component_id, group_size, kept, row_key) per row.

    Texts are ASCII-lowercased and split on whitespace. A text with fewer than ``shingle_words`` words is one shingle.
    Null and blank texts have fingerprint 0, which is matched like any other. Documents are connected when their
    fingerprints differ in at most ``radius`` bits. ``component_id`` is the smallest id in the connected component, and
    is null only if all its ids are null. Exactly one row with that id is ``kept``, even if there are duplicate rows.
    """
    if shingle_words < 1 or not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"shingle_words must be positive, and radius from 0 to {MAX_RADIUS}."
        )

    @arrow_udf("long")
    def fingerprint_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
            )

    text_bytes = text_or_empty().cast("binary")
    rows = add_row_numbers(
        docs.select(
            "doc_id", fingerprint_udf(text_bytes).alias("fingerprint"), row_key()
        )
    )
    roots = connected_components(fingerprint_edges(rows, radius)).withColumnRenamed(
        "node", "fingerprint"
    )
    clustered = skew_safe_join(rows, roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "row_key", "row_no")
    groups = clustered.groupBy("root").agg(
        F.min(sort_key).alias("best"), count("*").alias("group_size")
    )
    return skew_safe_join(clustered, groups, "root").select(
        "doc_id",
        "fingerprint",
        col("best.doc_id").alias("component_id"),
        "group_size",
        (col("row_no") == col("best.row_no")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Deduplicate ``docs`` to the one row per cluster that ``find_near_duplicates`` keeps, preserving all columns."""
    return resample_rows(
        docs, find_near_duplicates(docs, shingle_words, radius), row_key(), col("kept")
    )
