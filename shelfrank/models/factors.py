"""Matrix factorisation: the score is the dot product of a user's and a product's latent factors.

Both SVD and NMF treat missing ratings as zeros, so MLlib's ALS, which fits observed ratings only, is not a substitute.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from shelfrank.functions.hashing import DEFAULT_SEED
from shelfrank.functions.numeric import clip, dot
from shelfrank.kernels.measures import (
    dense_points,
    dense_scorer,
    dot_product,
    pair_dots,
)
from shelfrank.kernels.shard import PRODUCT, USER
from shelfrank.models.base import ReadTable, prediction_or_neutral
from shelfrank.models.indexed import IndexedModel
from shelfrank.operators.asks import TopKRequests
from shelfrank.operators.code_index import CodeIndex
from shelfrank.operators.ratings import PAIR_KEYS, Ratings
from shelfrank.operators.relational import skew_safe_join, union_with_label
from shelfrank.operators.shards import ShardedRatings
from shelfrank.operators.tile_search import TileSearch
from shelfrank.operators.tiles import count_chunks
from shelfrank.operators.vector_cells import cells_by_length
from shelfrank.session import TaskSizes, CheckpointTracker, run_concurrently

_SMALLEST_USEFUL_SHARD = 32_768

# The two jobs that materialize the final iteration as ``user_factors`` and ``product_factors``.
FactorJobs = dict[str, Callable[[], DataFrame]]


def with_factors(
    pairs: DataFrame, user_factors: DataFrame, product_factors: DataFrame
) -> DataFrame:
    """Join the distinct pairs to their ``user`` and ``product`` vectors, setting ``known`` where both exist."""
    joined = skew_safe_join(
        pairs.select(*PAIR_KEYS).distinct(),
        user_factors.toDF("user_id", USER),
        "user_id",
        "left",
    )
    joined = skew_safe_join(
        joined, product_factors.toDF("product_id", PRODUCT), "product_id", "left"
    )
    return joined.withColumn("known", col(USER).isNotNull() & col(PRODUCT).isNotNull())


def with_raw_scores(recommendations: DataFrame, *extra_cols: str) -> DataFrame:
    """Clip ``score`` on personalized rows and keep the unclipped value in ``raw_score``, which is null elsewhere."""
    raw_score = when(col("personalized"), col("score"))
    score_cols = raw_score.alias("raw_score"), coalesce(clip(raw_score), "score").alias(
        "score"
    )
    return recommendations.select(
        "user_id", "rank", "product_id", *score_cols, "personalized", *extra_cols
    )


def empty_factors(ratings: Ratings) -> tuple[DataFrame, ...]:
    """Return the user and product factor tables for an empty set of ratings."""
    return tuple(
        ratings.cells.select(key, lit(None).cast("array<double>").alias("factors"))
        for key in PAIR_KEYS
    )


def _shard_size(ratings: Ratings) -> int:
    """Return the configured shard size, reduced if that improves parallelism. This does not affect the factors."""
    spark = ratings.cells.sparkSession
    ratings_per_core = count_chunks(
        ratings.shape.n_cells, spark.sparkContext.defaultParallelism
    )
    return min(
        TaskSizes.of(spark).shard_ratings, max(ratings_per_core, _SMALLEST_USEFUL_SHARD)
    )


class ShortFitWarning(UserWarning):
    """A fit reached its iteration limit without converging to the target tolerance."""


@dataclass(frozen=True, eq=False)
class FactorModel(IndexedModel):
    """Ranks by the raw dot product. If ``clipped`` is set, reported scores are clipped to the rating range."""

    user_factors: DataFrame
    product_factors: DataFrame
    clipped: bool = True

    default_rank: ClassVar[int]

    @classmethod
    def fit(
        cls,
        interactions: DataFrame | Ratings,
        products: DataFrame | None = None,
        n_factors: int | None = None,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        ratings = Ratings.of(interactions)
        if not ratings.shape.n_cells:
            return cls(ratings, *empty_factors(ratings))
        rank = max(
            1,
            min(
                n_factors or cls.default_rank,
                ratings.shape.n_users - 1,
                ratings.shape.n_products - 1,
            ),
        )
        with CheckpointTracker() as checkpoints:
            jobs = cls._factorize(
                ShardedRatings.by_user(ratings, _shard_size(ratings)), rank, seed
            )
            with checkpoints.superseded():
                return cls(
                    ratings, **run_concurrently(ratings.cells.sparkSession, jobs)
                )

    @staticmethod
    @abstractmethod
    def _factorize(shards: ShardedRatings, rank: int, seed: int) -> FactorJobs:
        """Iterate until the factors converge and return the jobs that materialize them."""

    def _encoded(self) -> dict[str, DataFrame]:
        targets = self.product_factors.toDF("target_id", "vector")
        return {
            f"{self.name.lower()}_index": CodeIndex.encode(
                targets, self.ratings.shape.n_products, dense_points
            )
        }

    def _index_from(self, read_table: ReadTable) -> CodeIndex:
        return CodeIndex(
            read_table(f"{self.name.lower()}_index"), dense_points, pair_dots
        )

    def unclipped(self) -> Self:
        return replace(self, clipped=False)

    def _tile_search(
        self, requests: TopKRequests, excluded: DataFrame | None
    ) -> TileSearch:
        return TileSearch(
            requests.with_details(self.user_factors.toDF("query_id", "vector")),
            self.product_factors.toDF("target_id", "vector"),
            self.ratings.shape.n_products,
            {"dot": partial(dense_scorer, dot_product)},
            hidden=excluded,
            index=cells_by_length,
        )

    def _search(
        self, requests: TopKRequests, excluded: DataFrame | None, exclude_seen: bool
    ) -> DataFrame:
        results = super()._search(requests, excluded, exclude_seen)
        return results.withColumn("score", clip("score")) if self.clipped else results

    def predict(self, pairs: DataFrame) -> DataFrame:
        raw_score = dot(USER, PRODUCT)
        joined = with_factors(pairs, self.user_factors, self.product_factors)
        return joined.select(
            *PAIR_KEYS,
            prediction_or_neutral(clip(raw_score) if self.clipped else raw_score),
            "known",
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the user and product factors as a single (entity, id, factors) table."""
        by_entity = {USER: self.user_factors, PRODUCT: self.product_factors}
        aligned = {
            entity: df.selectExpr(f"string({entity}_id) AS id", "factors")
            for entity, df in by_entity.items()
        }
        return {f"{self.name.lower()}_factors": union_with_label(aligned, "entity")}

    @classmethod
    def table_keys(cls) -> dict[str, Column | str]:
        return {f"{cls.name.lower()}_factors": when(col("entity") == USER, col("id"))}

    @classmethod
    def from_tables(cls, read_table: ReadTable, ratings: Ratings) -> Self:
        factors_df = read_table(f"{cls.name.lower()}_factors")

        def select_factors(entity: str, key: str) -> DataFrame:
            entity_id = col("id").cast(ratings.cells.schema[key].dataType).alias(key)
            return factors_df.filter(col("entity") == entity).select(
                entity_id, "factors"
            )

        return cls(
            ratings,
            select_factors(USER, "user_id"),
            select_factors(PRODUCT, "product_id"),
        )
