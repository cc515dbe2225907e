"""The rating matrix in long format: one row per rated user-product pair, never pivoted."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, sqrt, var_pop

from shelfrank.functions.numeric import is_positive
from shelfrank.operators.ordering import with_position
from shelfrank.operators.relational import flag_matches, skew_safe_join
from shelfrank.session import TaskSizes, materialize_and_measure, run_concurrently

PAIR_KEYS = ["user_id", "product_id"]


def valid_ratings(df: DataFrame) -> DataFrame:
    """Return the rows with a finite, positive rating."""
    return df.filter(is_positive("rating"))


def rating_cells(interactions: DataFrame) -> DataFrame:
    """Average the valid ratings for each user-product pair, with their count in ``n_rows``."""
    grouped = valid_ratings(interactions).groupBy(*PAIR_KEYS)
    return grouped.agg(avg("rating").alias("rating"), count("*").alias("n_rows"))


def user_totals(cells: DataFrame) -> DataFrame:
    """Compute each user's rated product count, rating row count, mean rating and mean-centered L2 norm."""
    return cells.groupBy("user_id").agg(
        count("*").alias("n_rated"),
        F.sum("n_rows").alias("n_ratings"),
        avg("rating").alias("user_mean"),
        sqrt(var_pop("rating") * count("*")).alias("centered_length"),
    )


def product_totals(cells: DataFrame) -> DataFrame:
    """Compute each product's rater count and the L2 norm of its rating vector."""
    return cells.groupBy("product_id").agg(
        count("*").alias("n_raters"),
        sqrt(F.sum(col("rating") * col("rating"))).alias("length"),
    )


def known_raters(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return (user_id, in_catalog) for every user with a rating, flagging those who rated a catalog product."""
    rated = flag_matches(
        valid_ratings(interactions).select(*PAIR_KEYS),
        products,
        "product_id",
        "in_catalog",
    )
    return (
        rated.filter(col("user_id") != "")
        .groupBy("user_id")
        .agg(bool_or("in_catalog").alias("in_catalog"))
    )


def center_ratings(cells: DataFrame, users: DataFrame) -> DataFrame:
    """Add the columns of ``user_totals`` and ``centered``, the rating minus the user's mean."""
    return skew_safe_join(cells, users, "user_id").withColumn(
        "centered", col("rating") - col("user_mean")
    )


def category_preferences(cells: DataFrame, products: DataFrame) -> DataFrame:
    """Return (user_id, category, n_rated, mean_rating) for every category in which a user has rated a product."""
    categories = products.filter(col("category").isNotNull()).select(
        "product_id", "category"
    )
    per_category = skew_safe_join(cells, categories, "product_id").groupBy(
        "user_id", "category"
    )
    return per_category.agg(
        count("*").alias("n_rated"), avg("rating").alias("mean_rating")
    )


def id_index(df: DataFrame, id_col: str) -> DataFrame:
    """Return (id, idx), mapping a column's distinct values to zero-based indices in ascending order."""
    ids = df.select(col(id_col).alias("id")).distinct()
    return with_position(ids, ["id"]).withColumnRenamed("position", "idx")


@dataclass(frozen=True)
class MatrixShape:
    """Rating matrix statistics that models use to size their workloads."""

    n_users: int
    n_products: int = 0
    n_cells: int = 0
    n_rows: int = 0
    most_rated: int = 0  # maximum rated products per user
    most_ratings: int = 0  # maximum rating rows per user
    most_raters: int = 0  # maximum raters per product
    rating_sum: float = 0.0  # over all rating rows


@dataclass(frozen=True, eq=False)
class Ratings:
    """Valid interaction ``rows`` and their derived tables, computed once and shared by all models.

    Ratings saved with their models have no ``rows``, which are only needed for fitting.
    """

    rows: DataFrame | None
    cells: DataFrame
    users: DataFrame
    products: DataFrame
    shape: MatrixShape

    @classmethod
    def of(cls, interactions: DataFrame | Ratings) -> Ratings:
        if isinstance(interactions, Ratings):
            return interactions
        cells, cell_stats = materialize_and_measure(
            rating_cells(interactions),
            n_cells=count("*"),
            n_rows=F.sum("n_rows"),
            rating_sum=F.sum(col("rating") * col("n_rows")),
        )
        user_aggs = {
            "n_users": count("*"),
            "most_rated": F.max("n_rated"),
            "most_ratings": F.max("n_ratings"),
        }
        product_aggs = {"n_products": count("*"), "most_raters": F.max("n_raters")}
        jobs = {
            "users": partial(materialize_and_measure, user_totals(cells), **user_aggs),
            "products": partial(
                materialize_and_measure, product_totals(cells), **product_aggs
            ),
        }
        (users, user_stats), (products, product_stats) = run_concurrently(
            cells.sparkSession, jobs
        ).values()
        shape = MatrixShape(
            **cell_stats.asDict(), **user_stats.asDict(), **product_stats.asDict()
        )
        return cls(
            valid_ratings(interactions).select(*PAIR_KEYS, "rating"),
            cells,
            users,
            products,
            shape,
        )

    @property
    def fills_cluster(self) -> bool:
        """Whether there are enough ratings for a single model to saturate every core in the cluster."""
        spark = self.cells.sparkSession
        return (
            self.shape.n_cells
            > TaskSizes.of(spark).shard_ratings * spark.sparkContext.defaultParallelism
        )

    def flag_known(self, pairs: DataFrame) -> DataFrame:
        """Add ``user_mean`` and a ``known`` flag that is true when both the user and the product have a rating."""
        flagged = flag_matches(pairs, self.products, "product_id", "known")
        with_means = skew_safe_join(
            flagged, self.users.select("user_id", "user_mean"), "user_id", "left"
        )
        return with_means.withColumn(
            "known", col("known") & col("user_mean").isNotNull()
        )
