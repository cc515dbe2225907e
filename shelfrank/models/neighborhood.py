"""User-based and item-based collaborative filtering."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from shelfrank.functions.numeric import EPSILON, NEUTRAL_RATING, safe_divide
from shelfrank.models.base import (
    ReadPart,
    ReadTable,
    SingleModel,
    prediction_or_neutral,
)
from shelfrank.operators.asks import TopKRequests
from shelfrank.operators.neighbors import (
    item_neighbors,
    normalize_item_vectors,
    user_neighbors,
)
from shelfrank.operators.ordering import top_n
from shelfrank.operators.posting_scores import DotProductSearch, WeightedMeanSearch
from shelfrank.operators.ratings import PAIR_KEYS, Ratings
from shelfrank.operators.relational import skew_safe_join, small_table, union_tables
from shelfrank.operators.tiles import count_chunks
from shelfrank.session import (
    TaskSizes,
    lasting_tables,
    materialize,
    materialize_and_cleanup,
)

# A large item-based search first tries the 1/N of products with the lowest IDs, where N is this divisor.
_INITIAL_ATTEMPT_DIVISOR = 10

_FACTOR_TABLES = ("item_cf_links", "item_cf_postings")


def _via(prefix: str, column: str) -> Column:
    return concat(lit(f"{prefix} "), column).alias("via")


def _with_weighted_mean(
    pairs: DataFrame, neighbor_ratings: DataFrame, value: Column, default: float
) -> DataFrame:
    """Add each pair's similarity-weighted ``mean`` of ``value`` and its contributing neighbour count ``n_used``."""
    sums = neighbor_ratings.groupBy(*PAIR_KEYS).agg(
        F.sum(col("similarity") * value).alias("total"),
        F.sum(F.abs("similarity")).alias("mass"),
        count("*").cast("int").alias("n_used"),
    )
    return (
        pairs.join(sums, PAIR_KEYS, "left")
        .fillna({"n_used": 0})
        .withColumn("mean", safe_divide("total", "mass", default))
    )


def _with_normalized_weights(neighbors: DataFrame) -> DataFrame:
    total_similarity = (
        F.sum(F.abs("similarity")).over(Window.partitionBy("user_id")) + EPSILON
    )
    return neighbors.withColumn("say", col("similarity") / total_similarity)


@dataclass(frozen=True, eq=False)
class UserCF(SingleModel):
    """Ranks by the ratings of a user's nearest neighbours and predicts from their mean-centred ratings.

    The ``say`` column is a neighbour's ranking weight: their similarity normalized over all the user's neighbours.
    Each additional neighbour who rated a product therefore adds to its score.
    """

    neighbors: DataFrame

    name = "User-CF"

    @classmethod
    def fit(
        cls,
        interactions: DataFrame | Ratings,
        products: DataFrame | None = None,
        n_neighbors: int = 20,
    ) -> Self:
        ratings = Ratings.of(interactions)
        return cls(
            ratings,
            materialize_and_cleanup(
                lambda: _with_normalized_weights(user_neighbors(ratings, n_neighbors))
            ),
        )

    @classmethod
    def of(cls, ratings: Ratings, neighbors: DataFrame) -> Self:
        """Build a model from precomputed ``user_neighbors``."""
        return cls(ratings, materialize(_with_normalized_weights(neighbors)))

    def tables(self) -> dict[str, DataFrame]:
        return {"user_cf_neighbors": self.neighbors}

    @classmethod
    def from_tables(cls, read_table: ReadTable, ratings: Ratings) -> Self:
        return cls(ratings, read_table("user_cf_neighbors"))

    @classmethod
    def table_keys(cls) -> dict[str, Column | str]:
        return {"user_cf_neighbors": "user_id"}

    def reaching(self, users: DataFrame, bucket_reader: ReadPart) -> Self:
        """Load the ratings of the given users and their neighbours."""
        user_ids = users.union(
            self.neighbors.join(users, "user_id", "left_semi").select("neighbor_id")
        )
        return replace(
            self,
            ratings=replace(self.ratings, cells=bucket_reader(user_ids)("rated_cells")),
        )

    def _search(
        self, requests: TopKRequests, excluded: DataFrame | None, exclude_seen: bool
    ) -> DataFrame:
        neighbor_weights = self.neighbors.selectExpr(
            "user_id AS query_id", "neighbor_id AS key", "say AS weight"
        )
        return DotProductSearch(
            asks=requests,
            queries=self._narrowed_to(requests, neighbor_weights),
            postings=self.ratings.cells.selectExpr(
                "user_id AS key", "product_id AS target_id", "rating AS weight"
            ),
            hidden=excluded,
            fillers=self.ratings.products.selectExpr("product_id AS target_id"),
        ).exact()

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Predict the user's mean plus the weighted deviation of neighbours who rated the product, without clipping."""
        pairs = pairs.select(*PAIR_KEYS).distinct()
        neighbor_ratings = self.ratings.cells.selectExpr(
            "user_id AS neighbor_id", "product_id", "rating"
        )
        neighbor_means = self.ratings.users.selectExpr(
            "user_id AS neighbor_id", "user_mean"
        )
        rated = skew_safe_join(
            skew_safe_join(pairs, self.neighbors, "user_id"),
            neighbor_ratings,
            ["neighbor_id", "product_id"],
        )
        with_means = skew_safe_join(rated, neighbor_means, "neighbor_id")
        scored = self.ratings.flag_known(
            _with_weighted_mean(
                pairs, with_means, col("rating") - col("user_mean"), 0.0
            )
        )
        return scored.select(
            *PAIR_KEYS,
            prediction_or_neutral(col("user_mean") + col("mean")),
            "known",
            "n_used",
        )


@dataclass(frozen=True, eq=False)
class ItemCF(SingleModel):
    """Scores a candidate by the mean of the user's ratings, weighted by each rated product's similarity to it.

    Ranking uses all similarities unless ``pruned`` restricts it to each candidate's nearest neighbours.
    Prediction always uses only the nearest neighbours.
    """

    n_neighbors: int = 20
    pruned: bool = False
    stored_neighbors: DataFrame | None = None
    stored_factors: tuple[DataFrame, DataFrame] | None = None

    name = "Item-CF"

    @classmethod
    def fit(
        cls,
        interactions: DataFrame | Ratings,
        products: DataFrame | None = None,
        n_neighbors: int = 20,
        pruned: bool = False,
    ) -> Self:
        return cls(Ratings.of(interactions), n_neighbors, pruned)

    @cached_property
    @lasting_tables()
    def neighbors(self) -> DataFrame:
        """Each product's nearest neighbours, computed lazily because unpruned ranking does not need them."""
        if self.stored_neighbors is not None:
            return self.stored_neighbors
        return materialize_and_cleanup(
            partial(item_neighbors, self.ratings, self.n_neighbors)
        )

    def tables(self) -> dict[str, DataFrame]:
        spark = self.neighbors.sparkSession
        schema = "n_neighbors int, pruned boolean"
        settings = small_table(spark, [(self.n_neighbors, self.pruned)], schema)
        factors = dict(zip(_FACTOR_TABLES, self._similarity_factors))
        return {
            "item_cf_neighbors": self.neighbors,
            "item_cf_settings": settings,
        } | factors

    @classmethod
    def from_tables(cls, read_table: ReadTable, ratings: Ratings) -> Self:
        factors = tuple(map(read_table, _FACTOR_TABLES))
        return cls(
            ratings,
            *read_table("item_cf_settings").first(),
            read_table("item_cf_neighbors"),
            factors,
        )

    @classmethod
    def table_keys(cls) -> dict[str, Column | str]:
        return dict.fromkeys(_FACTOR_TABLES, "key")

    def reaching(self, users: DataFrame, bucket_reader: ReadPart) -> Self:
        """Load the links for the users' rated products and the postings that those links reference."""
        rated = (
            skew_safe_join(self.ratings.cells, users, "user_id", "left_semi")
            .selectExpr("product_id AS key")
            .distinct()
        )
        links = materialize(
            skew_safe_join(
                bucket_reader(rated)(_FACTOR_TABLES[0]), rated, "key", "left_semi"
            )
        )
        return replace(
            self,
            stored_factors=(
                links,
                bucket_reader(links.select("next_key"))(_FACTOR_TABLES[1]),
            ),
        )

    def _search(
        self, requests: TopKRequests, excluded: DataFrame | None, exclude_seen: bool
    ) -> DataFrame:
        histories = self.ratings.cells.selectExpr(
            "user_id AS query_id", "product_id AS key", "rating AS weight"
        )
        queries = self._narrowed_to(requests, histories)
        if self.pruned:
            similarities = self.neighbors.selectExpr(
                "neighbor_id AS key", "product_id AS target_id", "similarity AS weight"
            )
            return WeightedMeanSearch(requests, queries, similarities, excluded).exact()
        links, postings = self._similarity_factors
        if not exclude_seen:
            # Cancel out each product's self-similarity.
            self_links = self.ratings.products.select(
                "product_id", _via("self", "product_id")
            )
            links = links.union(self_links.select("product_id", "via", lit(1.0)))
            postings = postings.union(self_links.select("via", "product_id", lit(-1.0)))
        candidates = self.ratings.products.selectExpr("product_id AS target_id")
        search = WeightedMeanSearch(
            requests, queries, postings, excluded, candidates, links
        )
        if not self._gains_from_first_try(requests):
            return search.exact()
        lowest_ids = top_n(
            candidates,
            ["target_id"],
            count_chunks(self.ratings.shape.n_products, _INITIAL_ATTEMPT_DIVISOR),
        )
        return search.lowest_ids_first(lowest_ids.agg(F.max("target_id")).first()[0])

    def _gains_from_first_try(self, requests: TopKRequests) -> bool:
        """Return whether an initial pass over the lowest product IDs is worthwhile.

        The search must be large, and no user may have rated half or more of the products, as that links them all.
        """
        shape = self.ratings.shape
        if 2 * shape.most_rated >= shape.n_products:
            return False
        # Long histories and popular products are visited more often, which roughly doubles each effective mean.
        mean_rated = shape.n_cells / shape.n_users
        mean_raters = shape.n_cells / shape.n_products
        estimated_steps = (
            requests.n_queries * mean_rated * (2 * mean_raters) * (2 * mean_rated)
        )
        return estimated_steps > TaskSizes.of(requests.rows.sparkSession).unpruned_steps

    @cached_property
    @lasting_tables()
    def _similarity_factors(self) -> tuple[DataFrame, DataFrame]:
        """Two sparse factors, each about the size of the ratings, of the potentially much larger similarity matrix.

        Links map products to their raters, and postings map raters to their products. A hot product has too much
        fan-out, so its similarity row is pre-aggregated once across the cluster and it links directly to that row.
        """
        if self.stored_factors:
            return self.stored_factors
        normalized = materialize(normalize_item_vectors(self.ratings))
        products = self.ratings.products
        hot_key_threshold = TaskSizes.of(normalized.sparkSession).hot_key
        is_hot = col("n_raters") > hot_key_threshold
        links = [
            normalized.filter(~is_hot).select(
                "product_id", _via("rater", "user_id"), "weight"
            )
        ]
        postings = [normalized.select(_via("rater", "user_id"), "product_id", "weight")]
        if self.ratings.shape.most_raters > hot_key_threshold:
            raters = normalized.filter(is_hot).select(
                "user_id", _via("row", "product_id"), col("weight").alias("own")
            )
            terms = skew_safe_join(normalized, raters, "user_id").withColumn(
                "weight", col("own") * col("weight")
            )
            links.append(
                products.filter(is_hot).select(
                    "product_id", _via("row", "product_id"), lit(1.0)
                )
            )
            postings.append(
                materialize(terms.groupBy("via", "product_id").sum("weight"))
            )
        return (
            union_tables(df.toDF("key", "next_key", "weight") for df in links),
            union_tables(df.toDF("key", "target_id", "weight") for df in postings),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Predict the weighted mean of the user's ratings of the product's nearest neighbours, or 3 if none exist."""
        pairs = pairs.select(*PAIR_KEYS).distinct()
        user_ratings = self.ratings.cells.selectExpr(
            "user_id", "product_id AS neighbor_id", "rating"
        )
        rated = skew_safe_join(
            skew_safe_join(pairs, self.neighbors, "product_id"),
            user_ratings,
            ["user_id", "neighbor_id"],
        )
        scored = self.ratings.flag_known(
            _with_weighted_mean(pairs, rated, col("rating"), NEUTRAL_RATING)
        )
        return scored.select(
            *PAIR_KEYS, col("mean").alias("prediction"), "known", "n_used"
        )
