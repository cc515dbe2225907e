"""Build ranked lists from scores: top-k selection, seen-product filtering, fallback ranking and blending."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    try_divide,
)

from shelfrank.functions.numeric import is_finite, min_max_scale, round_score
from shelfrank.operators.ordering import MAP_SIDE_RANK_LIMIT, top_k, top_k_each, top_n
from shelfrank.operators.ratings import PAIR_KEYS, valid_ratings
from shelfrank.operators.relational import skew_safe_join

# Candidates taken from each ensemble member before blending: this multiple of k, subject to this minimum.
BLEND_DEPTH_FACTOR = 3
BLEND_MIN_DEPTH = 30


def ranking_order(item_col: str = "product_id") -> list[Column]:
    """Return the sort order for all rankings: score descending, nulls last, ties broken by ascending id."""
    return [desc("score"), asc(item_col)]


def popular_items(product_totals: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` products with the most distinct raters."""
    return top_n(product_totals, [desc("n_raters"), "product_id"], n).select(
        "rank", "product_id", "n_raters"
    )


def seen_or_blocked(
    interactions: DataFrame, blocked: DataFrame | None = None
) -> DataFrame:
    """Return the user-product pairs to exclude from recommendations. May contain duplicates."""
    seen = valid_ratings(interactions).select(*PAIR_KEYS)
    return seen if blocked is None else seen.union(blocked.select(*PAIR_KEYS))


def unseen_scores(
    candidates: DataFrame, excluded: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return each ranker's highest finite raw score for every pair not in ``excluded``."""
    grouped = candidates.filter(is_finite("raw_score")).groupBy(
        "ranker", *PAIR_KEYS, *extra_cols
    )
    return grouped.agg(F.max("raw_score").alias("score")).join(
        excluded.distinct(), PAIR_KEYS, "left_anti"
    )


def top_k_unseen(candidates: DataFrame, excluded: DataFrame, k: int = 10) -> DataFrame:
    """Remove excluded pairs, then return the top ``k`` products per ranker and user by highest finite raw score."""
    ranked = top_k(
        unseen_scores(candidates, excluded), ["ranker", "user_id"], ranking_order(), k
    )
    return ranked.select("ranker", "user_id", "rank", "product_id", "score")


def top_k_from_global_ranking(
    requests: DataFrame,
    scores: DataFrame,
    excluded: DataFrame | None = None,
    query_col: str = "user_id",
    item_col: str = "product_id",
) -> DataFrame:
    """Return the top k non-excluded items of a global ranking for each (``query_col``, k) row in ``requests``.

    A request reads only to a depth of its k plus its number of excluded items. The ranking is split into pages
    ending at perfect squares, so a small request joins few rows and even a very large one needs few pages.
    """
    depths = requests.select(query_col, "k", col("k").cast("bigint").alias("depth"))
    if excluded is not None:
        with_excluded_counts = depths.join(
            excluded.groupBy(query_col).count(), query_col, "left"
        )
        depths = with_excluded_counts.withColumn(
            "depth", col("depth") + coalesce("count", lit(0))
        )
    max_k, max_depth = (
        value or 0 for value in depths.agg(F.max("k"), F.max("depth")).first()
    )
    ranking = top_n(
        scores.select(item_col, "score"), ranking_order(item_col), max_depth
    ).withColumn("page", ceil(sqrt("rank")))
    pages = depths.withColumn("page", explode(sequence(lit(1), ceil(sqrt("depth")))))
    candidates = skew_safe_join(
        pages,
        broadcast(ranking) if max_depth <= MAP_SIDE_RANK_LIMIT else ranking,
        "page",
    )
    candidates = candidates.filter(col("rank") <= col("depth"))
    if excluded is not None:
        eligible = candidates.drop("rank").join(
            excluded, [query_col, item_col], "left_anti"
        )
        candidates = top_k_each(eligible, [query_col], ranking_order(item_col), max_k)
    return candidates.select(query_col, "rank", item_col, "score")


def blend_depth(k: Column) -> Column:
    """Return the number of candidates needed per ensemble member for a blended list of length ``k``."""
    return greatest(k.cast("bigint") * BLEND_DEPTH_FACTOR, lit(BLEND_MIN_DEPTH))


def blend(
    member_rankings: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    weight: Column,
    k: int,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Blend the ensemble members' short rankings into one ranking per group, in a single shuffle.

    Each member's ranking is min-max scaled to [0, 1], so the original score scales do not matter. A product's score
    is the weighted sum of its scaled scores, and ``n_members`` counts the rankings that contain it. Each boolean
    column in ``flags`` is true for a blended ranking if it is true for any member's ranking.
    """
    member_window = Window.partitionBy(*group_cols, member_col)
    scaled = min_max_scale(
        col("score"),
        F.min("score").over(member_window),
        F.max("score").over(member_window),
    )
    flag_exprs = {
        flag: bool_or(flag).over(Window.partitionBy(*group_cols)) for flag in flags
    }
    blended = (
        member_rankings.repartition(*group_cols)
        .withColumns({"share": weight * scaled, **flag_exprs})
        .groupBy(*group_cols, *flags, "product_id")
        .agg(
            round_score(F.sum("share")).alias("score"),
            count("*").cast("int").alias("n_members"),
        )
    )
    return top_k(blended, group_cols, ranking_order(), k).select(
        *group_cols, "rank", "product_id", "score", "n_members", *flags
    )


def blend_rankers(candidates: DataFrame, excluded: DataFrame, k: int = 10) -> DataFrame:
    """Blend all rankers of a candidate table with equal weights."""
    n_rankers = candidates.agg(count_distinct("ranker")).scalar()
    member_rankings = top_k_unseen(
        candidates, excluded, max(BLEND_DEPTH_FACTOR * k, BLEND_MIN_DEPTH)
    )
    return blend(
        member_rankings, ["user_id"], "ranker", try_divide(lit(1.0), n_rankers), k
    )
