"""Iterative computation over ratings partitioned into bounded shards, with vectors stored in DataFrames.

Each iteration takes two shuffles. Each vector is sent only to the shards that reference its id; the shards return
partial vectors, which are summed by id. A popular product thus costs one row per shard, regardless of its rating count.
Hot keys (ids present in many shards) use two-stage aggregation and are routed to their shards with a join.
Only fixed-size summaries, such as Gram matrices, are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    lit,
    substr,
    when,
)

from shelfrank.functions.hashing import hash_bucket
from shelfrank.kernels.arrays import from_bytes, matrix_to_lists
from shelfrank.kernels.shard import (
    PRODUCT,
    SUMMARY,
    USER,
    Finalizer,
    Shard,
    Step,
    Update,
    add_by_id,
    add_by_id_keeping_summaries,
    add_summaries,
    gram_matrix,
    pack_shard,
    revise_by_id,
    run_step,
)
from shelfrank.operators.ratings import PAIR_KEYS, MatrixShape, Ratings
from shelfrank.operators.relational import flag_matches, skew_safe_join
from shelfrank.operators.tiles import apply_per_tile, count_chunks
from shelfrank.session import TaskSizes, materialize

_SHARD_SCHEMA = (
    "number int, user_ids array<string>, product_ids array<string>, user array<int>, product array<int>, "
    "rating array<double>"
)
_VECTOR_SCHEMA = "id string, shards array<int>, vector binary, width int"

_SUMMARIES_PER_TASK = 64


@dataclass(frozen=True)
class ShardedVectors:
    """Full or partial vectors with their shard assignments. Rows with a null id hold one summary per tile.

    For a hot key's sum, ``shards`` holds numbers past the last shard, which identify shard groups.
    """

    rows: DataFrame
    n_tiles: int

    @property
    def by_id(self) -> DataFrame:
        return self.rows.filter("id IS NOT NULL")

    @property
    def summaries(self) -> DataFrame:
        return self.rows.filter("id IS NULL")

    def of_side(self, side: str) -> Self:
        return replace(self, rows=self.rows.filter(col("id").startswith(f"{side} ")))

    def stored(self) -> Self:
        return replace(self, rows=materialize(self.rows))

    def summary(self) -> np.ndarray:
        """Sum the per-tile summaries using tree aggregation in a deterministic order."""
        rows, n_rows = self.summaries, self.n_tiles
        while n_rows > _SUMMARIES_PER_TASK:
            n_rows = count_chunks(n_rows, _SUMMARIES_PER_TASK)
            group = col("shards")[0] % n_rows
            grouped = rows.withColumns({"tile": group, "number": group})
            rows = apply_per_tile(add_summaries, _VECTOR_SCHEMA, n_rows, rows=grouped)
        partial_sums = sorted(rows.select("shards", "vector").collect())
        return np.sum([np.frombuffer(vector) for _, vector in partial_sums], axis=0)

    def gram(self) -> np.ndarray:
        """Return the summary reshaped into a square matrix."""
        flat = self.summary()
        return flat.reshape(math.isqrt(len(flat)), -1)

    def grams(self) -> np.ndarray:
        """Return the summary reshaped into two square matrices."""
        flat = self.summary()
        return flat.reshape(2, math.isqrt(len(flat) // 2), -1)


class ShardedRatings:
    """(user_id, product_id, rating) rows partitioned into shards by their ``tile`` column."""

    def __init__(
        self,
        shape: MatrixShape,
        rows: DataFrame,
        n_shards: int,
        splits_users: bool = True,
    ):
        self.shape = shape
        self.n_shards = n_shards
        self.splits_users = splits_users
        self._id_types = {
            side: rows.schema[f"{side}_id"].dataType for side in (USER, PRODUCT)
        }
        prefixed_ids = [
            concat(lit(f"{side} "), f"{side}_id").alias(side)
            for side in (USER, PRODUCT)
        ]
        tiled_ratings = rows.select(
            *prefixed_ids, "rating", "tile", col("tile").alias("number")
        )
        self.packed = materialize(
            apply_per_tile(
                pack_shard, _SHARD_SCHEMA, self.n_shards, ratings=tiled_ratings
            )
        )
        self._group_size = TaskSizes.of(rows.sparkSession).hot_key
        self._widely_held, self._routes = (
            self._find_widely_held()
            if self.n_shards > self._group_size
            else (None, None)
        )

    @classmethod
    def by_user(cls, ratings: Ratings, shard_size: int) -> ShardedRatings:
        """Partition by user into at least two shards of about ``shard_size`` cells, salting only heavy users."""
        rows = ratings.cells.select(*PAIR_KEYS, "rating")
        chunk_size = count_chunks(shard_size, 16)
        n_shards = max(2, count_chunks(ratings.shape.n_cells, shard_size))
        shard = hash_bucket(n_shards, "user_id")
        splits_users = ratings.shape.most_rated > chunk_size
        if splits_users:
            chunk_counts = ratings.users.select(
                "user_id", ceil(col("n_rated") / chunk_size).alias("n_pieces")
            )
            rows = skew_safe_join(
                rows, chunk_counts.filter("n_pieces > 1"), "user_id", "left"
            )
            shard = (
                shard + hash_bucket(coalesce("n_pieces", lit(1)), "product_id")
            ) % n_shards
        return cls(
            ratings.shape, rows.withColumn("tile", shard), n_shards, splits_users
        )

    def _find_widely_held(self) -> tuple[DataFrame, DataFrame]:
        """Return hot keys (id, n_holders) that span too many shards for one row or task, and their ``tile`` routes."""
        id_shards = self.packed.selectExpr(
            "explode(concat(user_ids, product_ids)) AS id", "number AS tile"
        )
        shard_counts = id_shards.groupBy("id").agg(
            count("*").cast("int").alias("n_holders")
        )
        hot_keys = materialize(shard_counts.filter(col("n_holders") > self._group_size))
        return hot_keys, materialize(skew_safe_join(id_shards, hot_keys, "id"))

    def _added_by_group(self, rows: DataFrame) -> DataFrame:
        """Pre-aggregate each hot key's partial vectors into one row per shard group."""
        flagged = materialize(
            flag_matches(rows, self._widely_held, "id", "widely_held")
        )
        source_shard = col("shards")[0]
        group_size = self._group_size
        is_hot_partial = col("widely_held") & (source_shard < self.n_shards)
        tile = source_shard - source_shard % group_size + hash_bucket(group_size, "id")
        hot_partials = flagged.filter(is_hot_partial).withColumns(
            {"tile": tile, "number": tile}
        )
        sums = apply_per_tile(
            add_by_id_keeping_summaries,
            _VECTOR_SCHEMA,
            self.n_shards,
            rows=hot_partials,
        )
        group = array((self.n_shards + floor(source_shard / group_size)).cast("int"))
        return (
            flagged.filter(~is_hot_partial)
            .select(rows.columns)
            .unionByName(sums.withColumn("shards", group))
        )

    def step(self, step: Step, vectors: ShardedVectors | None = None) -> ShardedVectors:
        """Run ``step`` on each shard with the vectors for its ids, and return the unaggregated partial results."""
        inputs = {"packed": self.packed.withColumn("tile", col("number"))}
        if vectors is not None:
            replica_exprs = ["size(shards) AS n_holders", "explode(shards) AS tile"]
            inputs["vectors"] = vectors.by_id.selectExpr(
                "id", "vector", "width", *replica_exprs
            )
            if self._routes is not None:
                hot_vectors = vectors.by_id.filter(
                    col("shards")[0] >= self.n_shards
                ).drop("shards")
                routed = skew_safe_join(self._routes, hot_vectors, "id")
                inputs["vectors"] = (
                    inputs["vectors"]
                    .filter(col("tile") < self.n_shards)
                    .unionByName(routed)
                )
        return ShardedVectors(
            apply_per_tile(
                partial(run_step, step), _VECTOR_SCHEMA, self.n_shards, **inputs
            ),
            self.n_shards,
        )

    def total(
        self, partial_vectors: ShardedVectors, finalizer: Finalizer | None = None
    ) -> ShardedVectors:
        """Sum partial vectors by id and apply ``finalizer``. The summary is the Gram matrix of the results."""
        return self._per_block(partial(add_by_id, finalizer), partial_vectors.by_id)

    def revise(
        self, vectors: ShardedVectors, partial_sums: ShardedVectors, update: Update
    ) -> ShardedVectors:
        """Apply ``update`` to each vector X and its aggregated sum S. The summary is X' X followed by X' S."""
        current = vectors.by_id.select(
            "id", "vector", "width", hash_bucket(self.n_shards, "id").alias("tile")
        )
        return self._per_block(
            partial(revise_by_id, update), partial_sums.by_id, current=current
        )

    def revise_users(
        self, users: ShardedVectors, products: ShardedVectors, update: Update
    ) -> tuple[ShardedVectors, np.ndarray, ShardedVectors]:
        """Update the user vectors W with M X, and return W, its Gram matrix and the partial sums of M' W.

        This takes a single step if no user's ratings are split across shards.
        """

        def project_to_users(shard: Shard) -> np.ndarray:
            return shard.onto(USER, shard.vectors(PRODUCT))

        def update_and_project_back(shard: Shard) -> dict[str, np.ndarray]:
            updated = update(shard.vectors(USER), project_to_users(shard))
            return {
                USER: updated,
                PRODUCT: shard.onto(PRODUCT, updated),
                SUMMARY: gram_matrix(updated),
            }

        if self.splits_users:
            users = self.revise(
                users,
                self.step(lambda shard: {USER: project_to_users(shard)}, products),
                update,
            ).stored()
            product_partials = self.step(
                lambda shard: {PRODUCT: shard.onto(PRODUCT, shard.vectors(USER))}, users
            )
            return users, users.grams()[0], product_partials
        combined = self.step(
            update_and_project_back,
            ShardedVectors(users.rows.union(products.rows), self.n_shards),
        ).stored()
        return combined.of_side(USER), combined.gram(), combined.of_side(PRODUCT)

    def rating_sum(self) -> float:
        """Return the sum of the ratings across all shards."""
        return (
            self.packed.select(explode("rating").alias("rating"))
            .agg(F.sum("rating"))
            .first()[0]
        )

    def _per_block(
        self,
        kernel: Callable[..., Iterable[dict]],
        rows: DataFrame,
        **extra_inputs: DataFrame,
    ) -> ShardedVectors:
        rows = rows if self._routes is None else self._added_by_group(rows)
        block = when(col("id").isNull(), col("shards")[0]).otherwise(
            hash_bucket(self.n_shards, "id")
        )
        tiled_rows = rows.withColumns({"tile": block, "number": block})
        return ShardedVectors(
            apply_per_tile(
                kernel, _VECTOR_SCHEMA, self.n_shards, rows=tiled_rows, **extra_inputs
            ),
            self.n_shards,
        )

    def placed(self, rows: DataFrame) -> ShardedVectors:
        """Attach shard assignments to (id, vector, width) rows."""
        placeholders = self.step(
            lambda shard: {
                side: np.zeros((len(ids), 1)) for side, ids in shard.ids.items()
            }
        )
        return ShardedVectors(
            self.total(placeholders)
            .by_id.select("id", "shards")
            .join(rows.hint("merge"), "id"),
            self.n_shards,
        )

    def own_id(self, side: str) -> Column:
        """Strip the side prefix from ``id`` to recover the original user_id or product_id."""
        return (
            substr("id", lit(len(side) + 2))
            .cast(self._id_types[side])
            .alias(f"{side}_id")
        )

    def factor_table(self, vectors: ShardedVectors, side: str) -> DataFrame:
        """Return one side's vectors as (user_id or product_id, factors)."""

        @arrow_udf("array<double>")
        def unpack_factors(packed: pa.Array, widths: pa.Array) -> pa.Array:
            return matrix_to_lists(
                from_bytes(pa.chunked_array([packed]), widths[0].as_py())
            )

        side_vectors = vectors.of_side(side).rows
        return materialize(
            side_vectors.select(
                self.own_id(side), unpack_factors("vector", "width").alias("factors")
            )
        )
