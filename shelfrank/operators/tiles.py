"""Apply an Arrow function to tiles: bounded groups of co-partitioned rows from several DataFrames.

This generalizes ``cogroup(...).applyInArrow`` to more than two DataFrames, with explicit control over partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import nullcontext
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.functions.hashing import hash_bucket
from shelfrank.kernels.arrays import filter_rows, to_numpy
from shelfrank.kernels.memory import borrowed_memory

# With more tiles than this, each task processes several tiles sequentially.
_MAX_TASKS = 100_000

# Workers release scratch memory after tiles above this size. For smaller tiles, reusing it is more efficient.
_LARGE_TILE_BYTES = 16 * 2**20

# A column's data type and its index among the DataFrame's columns of that type.
_Slot = tuple[str, int]


def type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def count_chunks(size: float, chunk_size: float) -> int:
    """Return ``size / chunk_size`` rounded up, with a minimum of 1."""
    return max(1, int(-(-size // chunk_size)))


@dataclass(frozen=True)
class Grid:
    """A grid of query blocks by target stripes, both hash-partitioned by id. Each (block, stripe) pair is a tile."""

    n_blocks: int
    n_stripes: int

    def filling(self, n_cores: int, by_stripes: bool = False) -> Grid:
        """Return a grid with enough extra blocks, or stripes, for the last wave of tasks to use most cores."""
        n_task_slots = count_chunks(self.n_tiles, n_cores) * n_cores
        if by_stripes:
            return Grid(self.n_blocks, n_task_slots // self.n_blocks)
        return Grid(n_task_slots // self.n_stripes, self.n_stripes)

    @property
    def n_tiles(self) -> int:
        return self.n_blocks * self.n_stripes

    def in_blocks(self, df: DataFrame, key: str = "query_id") -> DataFrame:
        """Add a ``block`` column. If the ``key`` column is missing, replicate the rows to every block."""
        return _along(df, "block", key, self.n_blocks)

    def in_stripes(self, df: DataFrame) -> DataFrame:
        """Add a ``stripe`` column. If the ``target_id`` column is missing, replicate the rows to every stripe."""
        return _along(df, "stripe", "target_id", self.n_stripes)

    def in_tiles(self, df: DataFrame) -> DataFrame:
        """Add a ``tile`` column, plus ``block`` and ``stripe`` if they are missing."""
        tile_id = col("block").cast("bigint") * self.n_stripes + col("stripe")
        return self.in_stripes(self.in_blocks(df)).withColumn("tile", tile_id)


def _along(df: DataFrame, axis: str, key: str, n_buckets: int) -> DataFrame:
    if axis in df.columns:
        return df
    if n_buckets == 1:
        return df.withColumn(axis, lit(0))
    if key in df.columns:
        return df.withColumn(axis, hash_bucket(n_buckets, lit(axis), key).cast("int"))
    return df.withColumn(axis, explode(sequence(lit(0), lit(n_buckets - 1))))


def _slots(df: DataFrame) -> dict[_Slot, str]:
    """Map slots to column names. All inputs share the slots, which keeps the schema of their union narrow."""
    slots: dict[_Slot, str] = {}
    for column, dtype in df.dtypes:
        if column not in ("tile", "block", "stripe"):
            slots[dtype, sum(dtype == slot_dtype for slot_dtype, _ in slots)] = column
    return slots


def _placeholder_sql(dtype: str) -> str:
    # Converting a long run of null arrays to Arrow takes quadratic time; empty arrays avoid that cost.
    return f"CAST({'array()' if dtype.startswith('array') else 'NULL'} AS {dtype})"


def apply_per_tile(
    kernel: Callable[..., Iterable[dict]], schema: str, n_tiles: int, **parts: DataFrame
) -> DataFrame:
    """Cogroup ``parts`` by their ``tile`` column in a single shuffle and call ``kernel`` on each tile.

    The kernel receives one Arrow table per input as a keyword argument and yields column batches matching ``schema``.
    Tiles are assigned to tasks round-robin: they are CPU-bound, so Spark must not coalesce them by byte size.
    """
    layouts = {name: _slots(df) for name, df in parts.items()}
    aliases = {
        slot: f"slot{index}"
        for index, slot in enumerate(sorted(set().union(*layouts.values())))
    }
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)
    n_tasks = min(n_tiles, _MAX_TASKS)

    def pack_part(index: int, name: str) -> DataFrame:
        quoted_columns = {slot: f"`{column}`" for slot, column in layouts[name].items()}
        exprs = (
            f"{quoted_columns.get(slot) or _placeholder_sql(slot[0])} AS {alias}"
            for slot, alias in aliases.items()
        )
        task_expr = f"int(pmod(tile, {n_tasks})) AS task"
        return parts[name].selectExpr(
            task_expr, "bigint(tile)", f"{index} AS part", *exprs
        )

    def unpack_part(tile: pa.Table, index: int, name: str) -> pa.Table:
        table = pa.table(
            {column: tile[aliases[slot]] for slot, column in layouts[name].items()}
        )
        return filter_rows(table, to_numpy(tile["part"]) == index)

    def apply_kernel(tile: pa.Table) -> pa.Table:
        tables = {
            name: unpack_part(tile, index, name) for index, name in enumerate(layouts)
        }
        batches = [
            pa.table(columns, schema=arrow_schema) for columns in kernel(**tables)
        ]
        return (
            pa.concat_tables(batches).combine_chunks()
            if batches
            else arrow_schema.empty_table()
        )

    def process_tile(tile: pa.Table) -> pa.Table:
        with borrowed_memory() if tile.nbytes > _LARGE_TILE_BYTES else nullcontext():
            return apply_kernel(tile)

    unioned = reduce(
        DataFrame.union, (pack_part(index, name) for index, name in enumerate(parts))
    )
    return (
        unioned.repartitionById(n_tasks, "task")
        .groupBy("task", "tile")
        .applyInArrow(process_tile, output_schema)
    )
