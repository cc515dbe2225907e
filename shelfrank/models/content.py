"""Content-based recommendation: rank products by attribute similarity to those a user has rated."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    inline,
    inline_outer,
    least,
    lit,
    size,
    sqrt,
)

from shelfrank.functions.hashing import hash_bucket
from shelfrank.functions.numeric import (
    EPSILON,
    MAX_RATING,
    NEUTRAL_RATING,
    safe_divide,
    round_score,
)
from shelfrank.kernels.attributes import pair_cosines, sketched_points
from shelfrank.models.base import ReadTable, prediction_or_neutral
from shelfrank.models.indexed import IndexedModel
from shelfrank.operators.asks import TopKRequests
from shelfrank.operators.catalog import ATTRIBUTE_METRICS, Catalog, Profiles
from shelfrank.operators.code_index import CodeIndex
from shelfrank.operators.ratings import PAIR_KEYS, Ratings
from shelfrank.operators.relational import skew_safe_join, small_table
from shelfrank.operators.similarity import validate_metrics
from shelfrank.operators.tile_search import TileSearch
from shelfrank.operators.tiles import count_chunks
from shelfrank.session import (
    TaskSizes,
    materialize,
    materialize_and_measure,
    run_concurrently,
)

# Number of most frequent features that get a dedicated dimension in the index.
_COMMON_FEATURES = 192


def _rated_vectors(
    ratings_df: DataFrame, vectors: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join ratings to catalog product features. The weight is the sum of a user's ratings of the product."""
    rated = skew_safe_join(
        ratings_df, vectors.select("product_id", "features"), "product_id"
    )
    return rated.select(
        "user_id",
        (col("rating") * col("n_rows")).alias("weight"),
        "features",
        *extra_cols,
    )


def _weighted_sums(rated: DataFrame, *user_cols: str) -> DataFrame:
    """Return weighted feature sums as (user_id, feature, value). Products without features yield a null feature."""
    entries = rated.select("user_id", *user_cols, "weight", inline_outer("features"))
    return entries.groupBy("user_id", *user_cols, "feature").agg(
        F.sum(col("weight") * col("value")).alias("value")
    )


def content_profiles(ratings_df: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the rating-weighted mean of the features of each user's rated products as (user_id, feature, value).

    Ratings are repartitioned by user before features are exploded, with a bounded number of ratings per task.
    Users with very long histories are salted across partitions and partially aggregated first.
    """
    spark = ratings_df.sparkSession
    limits = TaskSizes.of(ratings_df.sparkSession)
    ratings_df = materialize(ratings_df)
    weight = col("rating") * col("n_rows")
    by_user = skew_safe_join(
        ratings_df, vectors.select("product_id"), "product_id"
    ).groupBy("user_id")
    totals = by_user.agg(
        (F.sum(weight) + EPSILON).alias("total"), count("*").alias("n_rated")
    )
    totals, stats = materialize_and_measure(
        totals, n_cells=F.sum("n_rated"), most_rated=F.max("n_rated")
    )
    partition_cols = ["user_id"]
    if stats.most_rated > limits.long_row:
        partition_cols.append(
            hash_bucket(ceil(col("n_rated") / limits.long_row), "product_id")
        )
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        count_chunks(stats.n_cells, limits.shard_ratings),
    )
    rated = _rated_vectors(
        skew_safe_join(ratings_df, totals, "user_id"),
        vectors,
        "product_id",
        "total",
        "n_rated",
    )
    profiles = _weighted_sums(
        rated.repartition(n_tasks, *partition_cols), "total"
    ).filter(col("feature").isNotNull())
    return profiles.select(
        "user_id", "feature", (col("value") / col("total")).alias("value")
    )


@dataclass(frozen=True, eq=False)
class ContentModel(IndexedModel):
    """Ranks the whole catalog, including unrated products, by cosine or Jaccard similarity to a user's profile.

    Both metrics are scale-invariant, so ``tastes`` stores unnormalized profiles.
    """

    catalog: Catalog
    tastes: Profiles
    metric: str = "cosine"

    name = "Content-Based"

    @classmethod
    def fit(
        cls,
        interactions: DataFrame | Ratings,
        products: DataFrame | None = None,
        metric: str = "cosine",
    ) -> Self:
        if products is None:
            raise ValueError(
                "The content model needs a product table to take attributes from."
            )
        validate_metrics(metric, ATTRIBUTE_METRICS)
        jobs = {
            "ratings": partial(Ratings.of, interactions),
            "catalog": partial(Catalog.of, products),
        }
        ratings, catalog = run_concurrently(products.sparkSession, jobs).values()
        rated = _rated_vectors(ratings.cells, catalog.vectors)
        if ratings.shape.most_rated <= TaskSizes.of(products.sparkSession).long_row:
            # With no skewed user to pre-aggregate, shuffling one row per rating is cheaper than one per feature.
            rated = rated.repartition("user_id")
        profiles = Profiles.of(
            _weighted_sums(rated).withColumnRenamed("user_id", "vector_id")
        )
        return cls(ratings, catalog, profiles, metric)

    def _encoded(self) -> dict[str, DataFrame]:
        """Build the cosine index tables. Jaccard is not a dot product and searches sorted catalog cells instead."""
        if self.metric != "cosine":
            return {}
        targets = self.catalog.vectors.selectExpr(
            "product_id AS target_id", "features", "length"
        )
        feature_counts = targets.select(inline("features")).groupBy("feature").count()
        top_features = [
            name
            for name, _ in feature_counts.orderBy(desc("count"), "feature").take(
                _COMMON_FEATURES
            )
        ]
        return {
            "content_index": CodeIndex.encode(
                targets, self.catalog.n_products, partial(sketched_points, top_features)
            ),
            "content_index_features": small_table(
                targets.sparkSession, [(top_features,)], "common array<string>"
            ),
        }

    def _index_from(self, read_table: ReadTable) -> CodeIndex | None:
        if self.metric != "cosine":
            return None
        to_points = partial(
            sketched_points, read_table("content_index_features").first().common
        )
        return CodeIndex(read_table("content_index"), to_points, pair_cosines)

    def tables(self) -> dict[str, DataFrame]:
        settings_rows = [(self.metric, self.catalog.n_products, self.tastes.widest)]
        schema = "metric string, n_products bigint, widest bigint"
        return {
            "content_tastes": self.tastes.entries,
            "content_taste_sizes": self.tastes.sizes,
            "content_catalog": self.catalog.vectors,
            "content_settings": small_table(
                self.catalog.vectors.sparkSession, settings_rows, schema
            ),
        }

    @classmethod
    def table_keys(cls) -> dict[str, Column | str]:
        return {"content_tastes": "vector_id", "content_taste_sizes": "vector_id"}

    @classmethod
    def from_tables(cls, read_table: ReadTable, ratings: Ratings) -> Self:
        metric, n_products, max_features = read_table("content_settings").first()
        profiles = Profiles(
            read_table("content_tastes"),
            read_table("content_taste_sizes"),
            max_features,
        )
        return cls(
            ratings,
            Catalog(read_table("content_catalog"), n_products),
            profiles,
            metric,
        )

    @property
    def known_users(self) -> DataFrame:
        return self.tastes.sizes.selectExpr("vector_id AS user_id")

    def fallback_scores(self) -> DataFrame:
        """Score each product by its similarity to the catalog's mean vector."""
        entries = self.catalog.vectors.select(
            "product_id", "length", inline_outer("features")
        )
        totals = (
            entries.filter(col("feature").isNotNull())
            .groupBy("feature")
            .agg(F.sum("value").alias("total"))
        )
        if self.metric == "jaccard":
            similarity = safe_divide(size("features"), totals.agg(count("*")).scalar())
            return self.catalog.vectors.select(
                "product_id", round_score(similarity).alias("score")
            )
        catalog_norm = totals.agg(sqrt(F.sum(col("total") * col("total")))).scalar()
        terms = skew_safe_join(entries, totals, "feature", "left")
        dots = terms.groupBy("product_id", "length").agg(
            F.sum(col("value") * col("total")).alias("dot")
        )
        return dots.select(
            "product_id",
            round_score(safe_divide("dot", col("length") * catalog_norm)).alias(
                "score"
            ),
        )

    def _tile_search(
        self, requests: TopKRequests, excluded: DataFrame | None
    ) -> TileSearch:
        profile_requests = replace(
            requests, rows=requests.rows.withColumn("vector_id", col("query_id"))
        )
        return replace(
            self.catalog.search_by_profile(profile_requests, self.tastes, self.metric),
            hidden=excluded,
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Predict ratings as 3 + 2 * cosine similarity, regardless of the ranking metric."""
        vectors = self.catalog.vectors.select("product_id", "features", "length")
        profiles = self.tastes.entries.selectExpr(
            "vector_id AS user_id", "feature", "value AS taste"
        )
        profile_norms = self.tastes.sizes.selectExpr(
            "vector_id AS user_id", "length AS taste_length"
        )
        pair_features = skew_safe_join(
            pairs.select(*PAIR_KEYS).distinct(), vectors, "product_id", "left"
        )
        entries = pair_features.select(*PAIR_KEYS, "length", inline_outer("features"))
        terms = skew_safe_join(entries, profiles, ["user_id", "feature"], "left")
        dots = terms.groupBy(*PAIR_KEYS, "length").agg(
            F.sum(col("value") * col("taste")).alias("dot")
        )
        norm_product = col("length") * col("taste_length")
        rating = NEUTRAL_RATING + (MAX_RATING - NEUTRAL_RATING) * least(
            safe_divide("dot", norm_product), lit(1.0)
        )
        scored = skew_safe_join(dots, profile_norms, "user_id", "left").withColumn(
            "known", norm_product.isNotNull()
        )
        return scored.select(*PAIR_KEYS, prediction_or_neutral(rating), "known")
