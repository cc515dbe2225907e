"""Base recommender interfaces: top-k recommendations for users and rating predictions for user-product pairs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from shelfrank.functions.numeric import NEUTRAL_RATING
from shelfrank.operators.asks import TopKRequests
from shelfrank.operators.ranking import top_k_from_global_ranking
from shelfrank.operators.ratings import PAIR_KEYS, Ratings
from shelfrank.operators.relational import flag_matches, union_tables
from shelfrank.session import materialize, materialize_and_measure, run_concurrently
from shelfrank.sources.store import TableStore

RECOMMENDATION_COLUMNS = ["user_id", "rank", "product_id", "score", "personalized"]

# Reads a stored table by name.
ReadTable = Callable[[str], DataFrame]

# Returns a reader pruned to the buckets containing the keys in a single-column DataFrame. None reads all buckets.
ReadPart = Callable[[DataFrame | None], ReadTable]


def max_k_per_user(users: DataFrame, k: int | Column) -> DataFrame:
    """Return (user_id, k) with the largest k requested per user, dropping null user IDs and non-positive k."""
    max_k = (
        users.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max(lit(k)).alias("k"))
    )
    return max_k.filter(col("k") > 0)


def prediction_or_neutral(prediction: Column) -> Column:
    """Return the prediction where the ``known`` column is true, and the neutral rating otherwise."""
    return when(col("known"), prediction).otherwise(NEUTRAL_RATING).alias("prediction")


class Recommender(ABC):
    """A fitted, immutable model. Any implementation can be blended, served and evaluated."""

    name: ClassVar[str]

    @property
    def fills_cluster(self) -> bool:
        """Whether this model saturates the cluster, so ranking with another model concurrently gives no speedup."""
        return False

    @classmethod
    @abstractmethod
    def fit(
        cls, interactions: DataFrame | Ratings, products: DataFrame | None = None
    ) -> Self:
        """Fit on (user_id, product_id, rating) rows, or on ``Ratings`` to share its tables between models."""

    @abstractmethod
    def recommend(
        self,
        users: DataFrame,
        k: int | Column = 10,
        exclude_seen: bool = True,
        blocked: DataFrame | None = None,
    ) -> DataFrame:
        """Return the top ``k`` products per user as (user_id, rank, product_id, score, personalized).

        ``k`` may be a column of ``users``. The (user_id, product_id) pairs in ``blocked`` are always excluded.
        """

    @abstractmethod
    def predict(self, pairs: DataFrame) -> DataFrame:
        """Return (user_id, product_id, prediction, ...) per distinct pair, defaulting to 3 if data is insufficient."""


@dataclass(frozen=True, eq=False)
class SingleModel(Recommender):
    """A model with personalized rankings for known users and a global fallback ranking for cold-start users."""

    ratings: Ratings

    @property
    def fills_cluster(self) -> bool:
        return self.ratings.fills_cluster

    @property
    def known_users(self) -> DataFrame:
        return self.ratings.users.select("user_id")

    def fallback_scores(self) -> DataFrame:
        """Return (product_id, score) for cold-start users. The default score is the number of raters."""
        return self.ratings.products.select(
            "product_id", col("n_raters").cast("double").alias("score")
        )

    @abstractmethod
    def _search(
        self, requests: TopKRequests, excluded: DataFrame | None, exclude_seen: bool
    ) -> DataFrame:
        """Return (query_id, target_id, score, rank) for requests from known users."""

    @abstractmethod
    def tables(self) -> dict[str, DataFrame]:
        """Return the fitted state as named tables, with the main table first."""

    @classmethod
    @abstractmethod
    def from_tables(cls, read_table: ReadTable, ratings: Ratings) -> Self:
        """Restore a model from its stored ``tables``."""

    def index_tables(self) -> dict[str, DataFrame]:
        """Return the named tables used only for approximate search. They can be rebuilt from ``tables``."""
        return {}

    def with_index(self, read_table: ReadTable) -> Self:
        """Return the model with its stored ``index_tables`` loaded."""
        return self

    @classmethod
    def table_keys(cls) -> dict[str, Column | str]:
        """Return the lookup keys of the ``tables`` read by key during ranking. Unkeyed rows are needed for all users."""
        return {}

    def reaching(self, users: DataFrame, bucket_reader: ReadPart) -> Self:
        """Extend a model loaded from only the users' buckets with any other data needed to rank for them."""
        return self

    def save(self, store: TableStore) -> DataFrame:
        """Save the model and return its main table, read back from the store."""
        return next(iter(store.write_all(self.tables()).values()))

    @classmethod
    def load(cls, store: TableStore, interactions: DataFrame | Ratings) -> Self:
        """Load a saved model, using its training interactions to determine seen products and popularity."""
        return cls.from_tables(store.read, Ratings.of(interactions))

    def _narrowed_to(self, requests: TopKRequests, df: DataFrame) -> DataFrame:
        """Filter to the requested users. Skipped if most users are requested, as the join costs more than it saves."""
        return (
            df
            if 2 * requests.n_queries > self.ratings.shape.n_users
            else requests.own(df)
        )

    def recommend(
        self,
        users: DataFrame,
        k: int | Column = 10,
        exclude_seen: bool = True,
        blocked: DataFrame | None = None,
    ) -> DataFrame:
        flagged = flag_matches(
            max_k_per_user(users, k), self.known_users, "user_id", "known"
        )
        requested, stats = materialize_and_measure(
            flagged, n_users=count("*"), n_known=count_if("known"), longest=F.max("k")
        )
        exclusions = [self.ratings.cells.select(*PAIR_KEYS)] if exclude_seen else []
        if blocked is not None:
            blocked = materialize(blocked.select(*PAIR_KEYS).distinct())
            exclusions.append(blocked)

        def recommend_personalized() -> DataFrame:
            requests = TopKRequests(
                requested.filter("known").selectExpr("user_id AS query_id", "k"),
                stats.n_known,
                stats.longest,
            )
            excluded = (
                self._narrowed_to(
                    requests, union_tables(exclusions).toDF("query_id", "target_id")
                )
                if exclusions
                else None
            )
            results = self._search(requests, excluded, exclude_seen)
            return results.select(
                "query_id", "rank", "target_id", "score", lit(True)
            ).toDF(*RECOMMENDATION_COLUMNS)

        def recommend_fallback() -> DataFrame:
            global_top_k = top_k_from_global_ranking(
                requested.filter("NOT known"), self.fallback_scores(), blocked
            )
            return global_top_k.withColumn("personalized", lit(False))

        if stats.n_known == stats.n_users:
            return recommend_personalized()
        return union_tables(
            run_concurrently(
                requested.sparkSession,
                {"personal": recommend_personalized, "fallback": recommend_fallback},
            ).values()
        )
