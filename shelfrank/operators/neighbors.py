"""User-user and item-item nearest neighbours by rating similarity."""

from __future__ import annotations

from dataclasses import replace
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, lit, ln, rint, signum, sqrt, when

from shelfrank.functions.hashing import uniform
from shelfrank.functions.numeric import EPSILON, safe_divide
from shelfrank.operators.asks import Approximation, TopKRequests
from shelfrank.operators.ordering import top_k
from shelfrank.operators.posting_scores import DotProductSearch
from shelfrank.operators.ratings import Ratings, center_ratings
from shelfrank.operators.relational import (
    broadcast_if_small,
    flag_matches,
    skew_safe_join,
    union_tables,
)
from shelfrank.session import materialize, materialize_and_measure, run_concurrently

# A centred rating below this fraction of its row's L2 norm is floating-point noise around the user's mean.
_EPSILON = 1e-13

# A product's raters are sampled only if their count exceeds this multiple of the sample size.
_UNSAMPLED_SIZE_FACTOR = 6
_SAMPLE_GROWTH = 3

_POSTING_KEYS = ["key", "target_id"]


def _build_self_search(
    ids: DataFrame, n_ids: int, vectors: DataFrame, k: int
) -> DotProductSearch:
    """Build a top-``k`` dot product search over (id, key, weight) vectors, excluding self-matches."""
    if k < 1:
        raise ValueError(f"The number of neighbours must be at least 1, not {k}.")
    query_ids = ids.toDF("query_id")
    return DotProductSearch(
        asks=TopKRequests(query_ids.withColumn("k", lit(k)), n_ids, k),
        queries=vectors.toDF("query_id", "key", "weight"),
        postings=vectors.toDF("target_id", "key", "weight"),
        hidden=query_ids.withColumn("target_id", col("query_id")),
    )


def centered_rows(cells: DataFrame, users: DataFrame) -> DataFrame:
    """Return (user_id, product_id, weight) with ratings mean-centred and L2-normalised per user."""
    users_with_variance = users.filter(col("centered_length") >= EPSILON)
    weight = col("centered") / col("centered_length")
    normalized = center_ratings(cells, users_with_variance).select(
        "user_id", "product_id", weight.alias("weight")
    )
    return normalized.filter(F.abs("weight") > _EPSILON)


def _build_centered_search(ratings: Ratings, k: int) -> DotProductSearch:
    vectors = materialize(centered_rows(ratings.cells, ratings.users))
    return _build_self_search(
        ratings.users.select("user_id"), ratings.shape.n_users, vectors, k
    )


def _format_neighbors(found: DataFrame, id_col: str, *extra_cols: Column) -> DataFrame:
    renamed = found.withColumnsRenamed(
        {"query_id": id_col, "target_id": "neighbor_id", "score": "similarity"}
    )
    return renamed.select(id_col, "rank", "neighbor_id", "similarity", *extra_cols)


def user_neighbors(
    ratings: Ratings, k: int = 20, users: DataFrame | None = None, n_absent: int = 0
) -> DataFrame:
    """Return (user_id, rank, neighbor_id, similarity) for the nearest users by mean-centred cosine similarity.

    All users are candidates for the top ``k``. Those with similarity 0, counting the query user, rank ahead of
    negative similarities but are not returned, so a user may have fewer rows and gaps in the ranks. ``users``
    restricts the query users but not the candidates. In that case, ``ratings`` may omit ``n_absent`` users who
    share no product with the query users.
    """
    all_users = ratings.users.select(col("user_id").alias("target_id"))
    search = replace(_build_centered_search(ratings, k), fillers=all_users)
    if users is not None:
        requests = search.asks.rows.join(
            users.selectExpr("user_id AS query_id"), "query_id", "left_semi"
        )
        search = search.only(TopKRequests.of(requests))
    matches = search.exact()
    reranked = matches.withColumn(
        "rank", col("rank") + (col("score") < 0).cast("int") * min(1 + n_absent, k)
    )
    return _format_neighbors(
        reranked.filter((col("score") != 0) & (col("rank") <= k)), "user_id"
    )


def sample_raters(
    postings: DataFrame, ratings: Ratings, size: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Split (key, target_id, weight) postings into those sampled for candidate generation and the remainder.

    Most products keep all their raters. A hot product keeps the ``size`` who deviate most in each direction, since one
    shared product can make them neighbours. Twice as many are sampled with probability proportional to squared weight
    (DIMSUM; Zadeh and Carlsson, 2013). Squared weights sum to 1 per user, so the sample also covers users with long
    rating histories, whose similarity is spread over many small weights.
    """
    max_raters = _UNSAMPLED_SIZE_FACTOR * size
    hot_keys = ratings.products.filter(col("n_raters") > max_raters).selectExpr(
        "product_id AS key"
    )
    hot_keys = broadcast_if_small(hot_keys, ratings.shape.n_cells // max_raters)
    hot_postings = materialize(skew_safe_join(postings, hot_keys, "key", "left_semi"))
    weight = col("weight")
    magnitude_order = [desc(rint(F.abs(weight) * 1e12)), "target_id"]
    top_postings = top_k(
        hot_postings.withColumn("sign", signum(weight)),
        ["key", "sign"],
        magnitude_order,
        size,
    )
    sampling_key = -ln(uniform(seed, "raters", "key", "target_id")) / weight**2
    selected = union_tables(
        [
            top_postings,
            top_k(hot_postings, ["key"], [sampling_key, "target_id"], 2 * size),
        ]
    )
    flagged = materialize(
        flag_matches(
            hot_postings,
            selected.select(*_POSTING_KEYS).distinct(),
            _POSTING_KEYS,
            "chosen",
        )
    )
    sampled, unsampled = (
        flagged.filter(condition).drop("chosen")
        for condition in ("chosen", "NOT chosen")
    )
    return (
        skew_safe_join(postings, hot_keys, "key", "left_anti").unionByName(sampled),
        unsampled,
    )


def approx_user_neighbors(
    ratings: Ratings, k: int = 20, config: Approximation = Approximation(0.9)
) -> DataFrame:
    """Approximate the positive-similarity rows of ``user_neighbors`` while bounding the cost of hot products.

    Candidates come from the co-ratings kept by ``sample_raters`` and are scored exactly. Exact neighbours for an audit
    sample of users are computed concurrently. If recall is below target, the rater sample is grown on the audited users
    until it meets the target, and all users are searched again. Results are exact once no product needs sampling.
    """
    search = _build_centered_search(ratings, k)
    is_positive = col("score") > 0
    sample_size = 2 * k

    def covers_all_raters(size: int) -> bool:
        return ratings.shape.most_raters <= _UNSAMPLED_SIZE_FACTOR * size

    def find_neighbors(search: DotProductSearch, size: int) -> DataFrame:
        matches = (
            search.exact()
            if covers_all_raters(size)
            else search.approximate(
                *sample_raters(search.postings, ratings, size, config.seed)
            )
        )
        return _format_neighbors(matches.filter(is_positive), "user_id")

    def compute_ground_truth() -> tuple[DotProductSearch, DataFrame, Row]:
        audit_search = search.only(search.asks.audit_sample(config))
        aggregations = F.min("score").alias("bar"), F.count("*").alias("n_exact")
        per_user = (
            audit_search.exact()
            .filter(is_positive)
            .groupBy(col("query_id").alias("user_id"))
            .agg(*aggregations)
        )
        return audit_search, *materialize_and_measure(
            per_user, n_exact=F.sum("n_exact")
        )

    if covers_all_raters(sample_size):
        return find_neighbors(search, sample_size)
    jobs = {
        "found": lambda: materialize(find_neighbors(search, sample_size)),
        "audit": compute_ground_truth,
    }
    neighbors, (audit_search, thresholds, audit_stats) = run_concurrently(
        ratings.cells.sparkSession, jobs
    ).values()

    def meets_recall(candidates: DataFrame) -> bool:
        hits = candidates.join(
            broadcast_if_small(thresholds, config.audited), "user_id"
        ).filter("similarity >= bar")
        return hits.count() >= config.recall * audit_stats.n_exact

    if meets_recall(neighbors):
        return neighbors
    sizes = (sample_size * _SAMPLE_GROWTH**step for step in count(1))
    return find_neighbors(
        search,
        next(
            size
            for size in sizes
            if covers_all_raters(size)
            or meets_recall(find_neighbors(audit_search, size))
        ),
    )


def normalize_item_vectors(ratings: Ratings) -> DataFrame:
    """Return (product_id, user_id, weight, n_raters) with ratings L2-normalised per product."""
    joined = skew_safe_join(ratings.cells, ratings.products, "product_id")
    return joined.select(
        "product_id",
        "user_id",
        safe_divide("rating", "length").alias("weight"),
        "n_raters",
    )


def item_neighbors(ratings: Ratings, k: int = 20) -> DataFrame:
    """Return (product_id, rank, neighbor_id, similarity, n_common), ranked by cosine similarity of raw ratings."""
    vectors = materialize(normalize_item_vectors(ratings).drop("n_raters"))
    matches = _build_self_search(
        ratings.products.select("product_id"), ratings.shape.n_products, vectors, k
    ).exact()
    return _format_neighbors(
        matches, "product_id", col("support").cast("bigint").alias("n_common")
    )


def pearson_similar_users(ratings: Ratings, k: int = 10) -> DataFrame:
    """Return (user_id, rank, other_id, score), ranked by Pearson correlation with unrated products treated as 0.

    Over d products, the correlation of rows x and y is x.y / (sx sy) - (sum x / (sx sqrt d)) (sum y / (sy sqrt d)),
    where s is the L2 norm of a centred row. This is a sparse dot product with one extra key shared by all users,
    so users with no products in common can be ranked without an all-pairs comparison.
    """
    n_products = max(ratings.shape.n_products, 1)
    n_rated = col("n_rated")
    mean = col("user_mean")
    norm = sqrt(
        col("centered_length") ** 2
        + mean**2 * n_rated * (n_products - n_rated) / n_products
    )
    users = ratings.users.withColumn(
        "scale", when(norm > mean * 1e-12, 1 / norm).otherwise(0.0)
    )
    rating_terms = skew_safe_join(
        ratings.cells, users.filter(col("scale") > 0), "user_id"
    ).select(
        "user_id", concat(lit("product "), "product_id"), col("rating") * col("scale")
    )
    mean_terms = users.select(
        "user_id", lit("mean"), mean * n_rated * col("scale") / n_products**0.5
    )
    vectors = materialize(rating_terms.union(mean_terms).toDF("id", "key", "weight"))
    query_vectors = vectors.withColumn(
        "weight", when(col("key") == "mean", -1).otherwise(1) * col("weight")
    )
    search = _build_self_search(
        users.select("user_id"), ratings.shape.n_users, vectors, k
    )
    matches = replace(
        search, queries=query_vectors.withColumnRenamed("id", "query_id")
    ).exact()
    return matches.select(
        col("query_id").alias("user_id"),
        "rank",
        col("target_id").alias("other_id"),
        "score",
    )
