"""Ranks, positions and quantiles that never sort a whole table or a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from shelfrank.operators.relational import skew_safe_join
from shelfrank.session import materialize

Order = Sequence[Column | str]

# Up to this rank, Spark applies the per-group limit map-side, before the shuffle.
MAP_SIDE_RANK_LIMIT = 1_000

# monotonically_increasing_id stores the row number within its partition in this many low bits.
_ROW_NUMBER_BITS = 33


def with_position(df: DataFrame, order: Order, weight: str | None = None) -> DataFrame:
    """Add ``position``, the count or total ``weight`` of preceding rows. ``order`` must have no ties.

    Rows are range-partitioned and sorted. Only one total per partition is collected, to compute partition offsets.
    """
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": spark_partition_id(),
                "_row": monotonically_increasing_id() % 2**_ROW_NUMBER_BITS,
            }
        )
    )
    totals = dict(
        partitioned.groupBy("_range")
        .agg(F.sum(weight) if weight else count("*"))
        .collect()
    )
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        col("_range")
    ]
    local_position = col("_row")
    if weight:
        local_position = F.sum(weight).over(
            Window.partitionBy("_range").orderBy("_row")
        ) - col(weight)
    return partitioned.withColumn("position", offset + local_position).drop(
        "_range", "_row"
    )


def with_group_position(
    df: DataFrame, group_cols: Sequence[str], order: Order, weight: str | None = None
) -> DataFrame:
    """Add a 0-based ``position`` within each group, and ``group_size``. A group may span any number of tasks.

    The group columns must not be null.
    """
    indexed = with_position(df, [*group_cols, *order], weight)
    size = F.sum(weight) if weight else count("*")
    if not group_cols:
        return indexed.withColumn("group_size", indexed.agg(size).scalar())
    group_stats = indexed.groupBy(*group_cols).agg(
        F.min("position").alias("_start"), size.alias("group_size")
    )
    return (
        skew_safe_join(indexed, group_stats, group_cols)
        .withColumn("position", col("position") - col("_start"))
        .drop("_start")
    )


def _top_k_by_position(indexed: DataFrame, k: int) -> DataFrame:
    top_rows = indexed.filter(col("position") < k)
    return top_rows.withColumn("rank", (col("position") + 1).cast("int")).drop(
        "position", "group_size"
    )


def top_k(df: DataFrame, group_cols: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``."""
    if k > MAP_SIDE_RANK_LIMIT:
        return _top_k_by_position(with_group_position(df, group_cols, order), k)
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def top_k_each(
    df: DataFrame, group_cols: Sequence[str], order: Order, max_k: int
) -> DataFrame:
    """Apply ``top_k`` using each group's ``k`` column, up to ``max_k``. Only groups with very large k are fully sorted."""
    if max_k <= MAP_SIDE_RANK_LIMIT:
        return top_k(df, group_cols, order, max_k).filter("rank <= k")
    df = materialize(df)
    is_large_k = col("k") > MAP_SIDE_RANK_LIMIT
    small_k_rows = top_k(df.filter(~is_large_k), group_cols, order, MAP_SIDE_RANK_LIMIT)
    return small_k_rows.unionByName(
        top_k(df.filter(is_large_k), group_cols, order, max_k)
    ).filter("rank <= k")


def top_n(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows of a DataFrame with a 1-based ``rank``."""
    if n > MAP_SIDE_RANK_LIMIT:
        return _top_k_by_position(with_position(df, order), n)
    top_rows = (
        df.orderBy(*order).limit(max(n, 0)).coalesce(1).sortWithinPartitions(*order)
    )
    return top_rows.withColumn("rank", (monotonically_increasing_id() + 1).cast("int"))


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    levels: Mapping[str, Fraction],
    weight: str | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``value_col`` for each group, with one column per level.

    ``weight`` names a column of frequency weights. Unlike ``percentile``, no task buffers a group's values.
    """
    value_counts = df.groupBy(*group_cols, value_col).agg(
        (F.sum(weight) if weight else count("*")).alias("_count")
    )

    def quantile(level: Fraction) -> Column:
        scaled_target = (col("group_size") - 1) * level.numerator
        scaled_position = col("position") * level.denominator
        lower = F.max(when(scaled_position <= scaled_target, col(value_col)))
        upper = F.max(
            when(scaled_position < scaled_target + level.denominator, col(value_col))
        )
        return lower + (upper - lower) * (
            F.max(scaled_target % level.denominator) / level.denominator
        )

    indexed = with_group_position(value_counts, group_cols, [value_col], "_count")
    return indexed.groupBy(*group_cols).agg(
        *(quantile(level).alias(name) for name, level in levels.items())
    )
