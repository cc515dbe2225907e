"""Passing wide vectors through sharded ratings without a copy of them for nearly every rating.

In a large catalog, a shard meets most of its products only once. So shards are joined into bands, to which a vector
travels once for all their shards. Where the columns are independent, a task takes only a panel of them, which keeps it
small. Vectors are kept, sent and added up in blocks of many ids, so a pass shuffles few rows and no ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, size, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.functions.hashing import hash_bucket
from shelfrank.kernels import band
from shelfrank.kernels.shard import PRODUCT, USER, Finalizer, Step
from shelfrank.operators.relational import union_tables
from shelfrank.operators.shards import ShardedRatings, ShardedVectors
from shelfrank.operators.tiles import Grid, apply_per_tile, count_chunks
from shelfrank.session import TaskSizes, materialize

_BLOCK_ID_SCHEMA = "id string, number int, ids array<string>, n_shards binary"
_PACKED_SCHEMA = (
    f"band int, {_BLOCK_ID_SCHEMA}, user binary, product binary, rating binary"
)
_BLOCK_SCHEMA = f"{_BLOCK_ID_SCHEMA}, shards array<int>, places array<binary>, vector binary, width int"
_MESSAGE_SCHEMA = "id string, number int, band int, panel int, n_bands binary, n_shards binary, vector binary, width int"
_PARTIAL_SCHEMA = (
    "id string, number int, shards array<int>, panel int, vector binary, width int"
)

# Every panel costs a copy of the ratings, so none is cut narrower than this.
_MIN_PANEL_WIDTH = 4

# A block is sent about one partial vector for this many of the ratings in a full shard.
_RATINGS_PER_PART = 4


class Blocks(ShardedVectors):
    """Vectors in rows of many. Here an ``id`` names a block, ``vector`` is its matrix and ``shards`` are bands."""


def _per_block(
    kernel: Callable[[pa.Table], Iterable[dict]], schema: str, blocks: Blocks
) -> DataFrame:
    """Call ``kernel`` on each block where it lies."""
    layout = StructType.fromDDL(schema)
    arrow_layout = to_arrow_schema(layout)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                for columns in kernel(pa.table(batch.slice(row, 1))):
                    yield from pa.table(columns, schema=arrow_layout).to_batches()

    return blocks.by_id.mapInArrow(run, layout)


class Bands:
    """Shards, each in the band that ``band_of`` works out from its ``number``. The bands lie on ``grid``."""

    def __init__(self, shards: ShardedRatings, grid: Grid, band_of: Column):
        self.shards = shards
        self.shape = shards.shape
        self.n_bands = grid.n_tiles
        self._limits = TaskSizes.of(shards.packed.sparkSession)
        copies = {
            USER: self.shape.n_users * grid.n_stripes,
            PRODUCT: self.shape.n_products * grid.n_blocks,
        }
        self._most_copies = {
            side: min(n_copies, self.shape.n_cells) for side, n_copies in copies.items()
        }
        per_block = count_chunks(self._limits.shard_ratings, _RATINGS_PER_PART)
        self._n_blocks = {
            side: max(2, count_chunks(n, per_block))
            for side, n in self._most_copies.items()
        }
        blocks = {
            f"{side}_blocks": F.transform(
                f"{side}_ids", lambda id: hash_bucket(n_blocks, id).cast("int")
            )
            for side, n_blocks in self._n_blocks.items()
        }
        dealt = shards.packed.withColumns(
            blocks | {"band": band_of.cast("int"), "tile": band_of}
        )
        packed = materialize(
            apply_per_tile(band.pack_band, _PACKED_SCHEMA, self.n_bands, shards=dealt)
        )
        self._ratings = packed.where("id IS NULL").select(
            "band", "number", USER, PRODUCT, "rating"
        )
        holdings = packed.where("id IS NOT NULL").select(
            "band", "id", "number", "ids", "n_shards", self._block_tile
        )
        n_blocks = sum(self._n_blocks.values())
        routes = apply_per_tile(
            band.route_block, _BLOCK_SCHEMA, n_blocks, holdings=holdings
        )
        self.blanks = Blocks(routes, n_blocks).stored()
        self._holdings = holdings.select(
            "band", "id", "number", size("ids").alias("n_ids")
        )

    @classmethod
    def by_user(cls, shards: ShardedRatings) -> Bands:
        """Shards that were cut by user, in as few bands as a task can hold, and at least two."""
        wanted = count_chunks(
            shards.shape.n_cells, TaskSizes.of(shards.packed.sparkSession).tile_entries
        )
        n_bands = min(max(2, wanted), shards.n_shards)
        return cls(shards, Grid(n_bands, 1), col("number") % n_bands)

    @property
    def _block_tile(self) -> Column:
        first = when(col("id").startswith(USER), 0).otherwise(self._n_blocks[USER])
        return (first + col("number")).alias("tile")

    def _n_panels(self, width: int) -> int:
        """As many as keep a task's vectors within its size, or as keep the cores busy."""
        by_size = count_chunks(
            width * sum(self._most_copies.values()) / self.n_bands,
            self._limits.tile_entries,
        )
        cores = min(
            self._ratings.sparkSession.sparkContext.defaultParallelism,
            self.shards.n_shards,
        )
        return min(
            max(by_size, cores // self.n_bands), count_chunks(width, _MIN_PANEL_WIDTH)
        )

    def _per_panel(
        self,
        kernel: Callable[..., Iterable[dict]],
        n_panels: int,
        *sources: tuple[Blocks, Finalizer | None],
    ) -> Blocks:
        """Call ``kernel`` on every panel of every band, with its share of the sources' finished vectors."""
        sent = [
            _per_block(
                partial(band.send_block, finish, n_panels), _MESSAGE_SCHEMA, blocks
            )
            for blocks, finish in sources
        ]
        every_panel = explode(sequence(lit(0), lit(n_panels - 1)))
        parts = {
            "shards": self._ratings.withColumn("panel", every_panel),
            "holdings": self._holdings.withColumn("panel", every_panel),
            "vectors": union_tables(sent),
        }
        placed = {
            name: part.selectExpr("*", f"band * {n_panels}L + panel AS tile")
            for name, part in parts.items()
        }
        return Blocks(
            apply_per_tile(kernel, _PARTIAL_SCHEMA, self.n_bands * n_panels, **placed),
            self.n_bands,
        )

    def _multiply(
        self,
        path: Sequence[str],
        width: int,
        *sources: tuple[Blocks, Finalizer | None],
        shift: float = 0.0,
    ) -> Blocks:
        return self._per_panel(
            partial(band.multiply_panel, path, shift), self._n_panels(width), *sources
        )

    def _total(
        self, side: str, parts: Blocks, finish: Finalizer | None = None
    ) -> Blocks:
        """Add a side's partial vectors up and pass them through ``finish``. The summary is the results' Gram matrix."""
        tables = {"block": self.blanks.of_side(side), "parts": parts}
        placed = {
            name: table.rows.select("*", self._block_tile)
            for name, table in tables.items()
        }
        n_blocks = self._n_blocks[side]
        return Blocks(
            apply_per_tile(
                partial(band.add_block, finish), _BLOCK_SCHEMA, n_blocks, **placed
            ),
            n_blocks,
        )

    def step(self, step: Step, vectors: Blocks) -> Blocks:
        """Run ``step`` on every shard, with its ids' whole vectors. The results are added up within each band only."""
        return self._per_panel(partial(band.step_band, step), 1, (vectors, None))

    def total_keeping_summary(self, parts: Blocks) -> Blocks:
        """Add both sides' partial vectors up, and leave their summary as it is."""
        tables = {"block": self.blanks, "parts": parts}
        placed = {
            name: table.rows.select("*", self._block_tile)
            for name, table in tables.items()
        }
        sums = apply_per_tile(
            band.add_block_keeping_summaries,
            _BLOCK_SCHEMA,
            self.blanks.n_tiles,
            **placed,
        )
        return Blocks(sums, self.n_bands)

    def sketch(self, draw: Callable[[pa.Array], np.ndarray], width: int) -> Blocks:
        """M' W, for the rating matrix M and the vectors W that ``draw`` gives the users' ids."""
        users = self.blanks.of_side(USER), lambda _, ids: draw(ids)
        return self._total(PRODUCT, self._multiply((USER, PRODUCT), width, users))

    def to_users(
        self, products: Blocks, width: int, finish: Finalizer | None = None
    ) -> Blocks:
        """finish(M X), for product vectors X."""
        return self._total(
            USER, self._multiply((PRODUCT, USER), width, (products, None)), finish
        )

    def round_trip(
        self, products: Blocks, transform: np.ndarray, shift: float = 0.0
    ) -> Blocks:
        """(M' M - shift) X T, for product vectors X and their ``transform`` T.

        Where every history lies in one shard, M X T never has to leave its band, which saves two shuffles.
        """
        width = transform.shape[1]
        forth = (products, lambda vectors, _: vectors @ transform)
        if not self.shards.splits_users:
            return self._total(
                PRODUCT,
                self._multiply((PRODUCT, USER, PRODUCT), width, forth, shift=shift),
            )
        back = (
            self._total(USER, self._multiply((PRODUCT, USER), width, forth)).stored(),
            None,
        )
        sources = (back, forth) if shift else (back,)
        return self._total(
            PRODUCT, self._multiply((USER, PRODUCT), width, *sources, shift=shift)
        )

    def mapped(self, blocks: Blocks, finish: Finalizer) -> Blocks:
        """The vectors after ``finish``. The summary is their Gram matrix."""
        return Blocks(
            _per_block(partial(band.map_block, finish), _BLOCK_SCHEMA, blocks),
            blocks.n_tiles,
        )

    def by_id(self, blocks: Blocks, finish: Finalizer) -> DataFrame:
        """The vectors after ``finish``, as (id, vector, width)."""
        return _per_block(
            partial(band.list_block, finish),
            "id string, vector binary, width int",
            blocks,
        )

    def factor_table(
        self, blocks: Blocks, side: str, finish: Finalizer | None = None
    ) -> DataFrame:
        """One side's vectors after ``finish``, as (user_id or product_id, factors)."""
        rows = _per_block(
            partial(band.list_block, finish),
            "id string, factors array<double>",
            blocks.of_side(side),
        )
        return materialize(rows.select(self.shards.own_id(side), "factors"))
