"""Join and union helpers that tolerate heavily skewed keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.functions.hashing import hash_bucket
from shelfrank.session import TaskSizes, materialize, materialize_and_measure

_COPIES_PER_PAGE = 100_000

# Maximum number of ids to broadcast (a few megabytes).
_MAX_BROADCAST_IDS = 200_000

# Approximate cost of a row with product features, in sparse entries, across all of its shuffles and sorts.
_ENTRIES_PER_WIDE_ROW = 128

# Each batch scans the full input, so the batch count must not grow with the row count.
_MAX_BATCHES = 8


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow to avoid the Python tasks a list would launch."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables, recording each source table's name in a leading ``label_col`` column."""
    return union_tables(
        table.select(lit(name).alias(label_col), "*") for name, table in tables.items()
    )


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys in ``left`` across tasks.

    Spark does not split a skewed join that shares its partitioning with an upstream or downstream aggregation,
    as is typical when joining a per-key aggregate back. Adding a hash of the key as an extra join key forces
    a separate shuffle for the join. A small ``right`` side is still broadcast based on its runtime size.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*join_keys)
    joined = left.withColumn("_route", key_hash).join(
        right.withColumn("_route", key_hash), [*join_keys, "_route"], how
    )
    return joined.drop("_route")


def broadcast_if_small(ids: DataFrame, row_count_bound: int) -> DataFrame:
    """Add a broadcast hint to ``ids`` if its row count upper bound is small, to avoid shuffling the other side."""
    return broadcast(ids) if row_count_bound <= _MAX_BROADCAST_IDS else ids


def flag_matches(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in ``lookup``, whose keys must be unique."""
    flagged_keys = lookup.select(on).withColumn(name, lit(True))
    return skew_safe_join(df, flagged_keys, on, "left").withColumn(
        name, col(name).isNotNull()
    )


def apply_in_batches(
    df: DataFrame,
    group_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a row-widening ``transform``, processing large inputs in sequential batches to limit disk usage.

    The transform must process each group independently.
    """
    n_entries = df.count() * _ENTRIES_PER_WIDE_ROW
    n_batches = min(
        math.ceil(n_entries / TaskSizes.of(df.sparkSession).wave_entries), _MAX_BATCHES
    )
    if n_batches <= 1:
        return transform(df)
    batch_id = hash_bucket(n_batches, lit("wave"), *group_cols)
    return union_tables(
        materialize(transform(df.where(batch_id == i))) for i in range(n_batches)
    )


def split_large_groups(
    df: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups small enough to sort in one task and oversized groups (``None`` if there are none)."""
    oversized = (
        df.groupBy(*group_cols)
        .count()
        .where(col("count") > TaskSizes.of(df.sparkSession).window_rows)
    )
    large_groups, stats = materialize_and_measure(oversized, n_groups=count("*"))
    if not stats.n_groups:
        return df, None
    return skew_safe_join(df, large_groups, group_cols, "left_anti"), skew_safe_join(
        df, large_groups, group_cols, "left_semi"
    )


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add ``copy_no``, a zero-based index within each set of identical rows, making every row unique.

    Duplicates are counted before the shuffle and expanded again in pages, so no single task processes all of them.
    """
    page_start = col("page") * _COPIES_PER_PAGE
    return (
        df.groupBy(*df.columns)
        .agg((count("*") - 1).alias("last_copy"))
        .withColumn(
            "page",
            explode(sequence(lit(0), floor(col("last_copy") / _COPIES_PER_PAGE))),
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "page"
        )
        .withColumn(
            "copy_no",
            explode(
                sequence(
                    page_start, least("last_copy", page_start + _COPIES_PER_PAGE - 1)
                )
            ),
        )
        .drop("page", "last_copy")
    )
