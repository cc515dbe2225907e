"""Offline evaluation: ranking metrics, rating errors and model leaderboards on held-out ratings."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sort_array,
    sqrt,
    transform,
    when,
)

from shelfrank.functions.hashing import DEFAULT_SEED
from shelfrank.functions.numeric import NEUTRAL_RATING, safe_divide, round_score
from shelfrank.models import Recommender
from shelfrank.models.lineup import predict_all, recommend_all
from shelfrank.operators.ordering import top_k, top_n
from shelfrank.operators.ratings import PAIR_KEYS, valid_ratings
from shelfrank.operators.relational import skew_safe_join, small_table, union_with_label
from shelfrank.operators.sampling import sample_entities
from shelfrank.session import materialize, run_concurrently

RELEVANCE_THRESHOLD = 4.0
ERROR_METRICS = ["rmse", "mae"]


def ranking_metric_names(k: int | str = 10) -> list[str]:
    """Return the names of the leaderboard's ranking metric columns."""
    return [f"{metric}_at_{k}" for metric in ("precision", "recall", "map", "ndcg")]


def list_entries(lists: DataFrame) -> DataFrame:
    """Explode ``product_ids`` into one row per non-null entry, with its ``rank``. Null entries still occupy a rank."""
    entries = lists.select(
        "*", posexplode("product_ids").alias("rank", "product_id")
    ).drop("product_ids")
    return entries.filter(col("product_id").isNotNull()).withColumn(
        "rank", col("rank") + 1
    )


def relevant_items(test: DataFrame) -> DataFrame:
    """Return the distinct user-product pairs with a held-out rating of 4 or more."""
    return (
        valid_ratings(test)
        .filter(col("rating") >= RELEVANCE_THRESHOLD)
        .select(*PAIR_KEYS)
        .distinct()
    )


def select_evaluation_rows(
    test: DataFrame, n_samples: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all valid test rows for users with a relevant item, optionally sampling those users."""
    users = relevant_items(test).select("user_id").distinct()
    if n_samples is not None:
        users = sample_entities(users, "user_id", n_samples, seed).select(
            col("id").alias("user_id")
        )
    return materialize(
        skew_safe_join(valid_ratings(test), users, "user_id", "left_semi").select(
            *PAIR_KEYS, "rating"
        )
    )


def _hit_ranks(
    entries: DataFrame, relevant: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Collect the sorted ranks of each list's relevant top-``k`` products as ``hits``, omitting lists with none."""
    hits = skew_safe_join(
        entries.filter(col("rank") <= k), relevant, PAIR_KEYS, "left_semi"
    )
    return hits.groupBy(*keys).agg(sort_array(collect_list("rank")).alias("hits"))


def _relevant_counts(relevant: DataFrame) -> DataFrame:
    return relevant.groupBy("user_id").agg(count("*").alias("n_relevant"))


def _ranking_metric_columns(k: int) -> dict[str, Column]:
    """Build a list's hit count and four ranking metrics from its ``hits`` and its user's ``n_relevant``."""

    def sum_array(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    n_hits = coalesce(array_size("hits"), lit(0))
    max_hits = least("n_relevant", lit(k))
    ideal_dcg = lit(
        list(
            accumulate(
                (1 / math.log2(rank + 1) for rank in range(1, k + 1)), initial=0.0
            )
        )
    )
    return {
        "n_hits": n_hits,
        f"precision_at_{k}": n_hits / k,
        f"recall_at_{k}": safe_divide(n_hits, "n_relevant"),
        f"ap_at_{k}": safe_divide(
            sum_array(transform("hits", lambda rank, index: (index + 1) / rank)),
            max_hits,
        ),
        f"ndcg_at_{k}": safe_divide(
            sum_array(transform("hits", lambda rank: 1 / log2(rank + 1))),
            ideal_dcg[max_hits],
        ),
    }


def ranking_metrics(
    lists: DataFrame,
    entries: DataFrame,
    relevant: DataFrame,
    keys: Sequence[str],
    k: int = 10,
) -> DataFrame:
    """Add n_relevant, n_hits, precision, recall, average precision and NDCG at ``k`` to each row of ``lists``.

    ``lists`` and their ``entries`` (rank, product_id) both contain user_id and the ``keys`` that identify a list.
    """
    with_hits = lists.join(_hit_ranks(entries, relevant, keys, k), list(keys), "left")
    with_counts = skew_safe_join(
        with_hits, _relevant_counts(relevant), "user_id", "left"
    ).fillna({"n_relevant": 0})
    metric_columns = (
        column.alias(name) for name, column in _ranking_metric_columns(k).items()
    )
    return with_counts.select(*lists.columns, "n_relevant", *metric_columns)


def _error_sums(prediction: Column, prefix: str = "") -> list[Column]:
    abs_error = F.abs(prediction - col("rating"))
    return [
        F.sum(abs_error * abs_error).alias(f"{prefix}squared"),
        F.sum(abs_error).alias(f"{prefix}absolute"),
    ]


def rating_errors(
    models: DataFrame, predictions: DataFrame, test: DataFrame
) -> DataFrame:
    """Compute each model's RMSE and MAE over all test rows. Missing predictions default to the neutral rating, 3.

    The neutral rating's errors are summed once for all models, which avoids a cross join with the test rows.
    """
    (label,) = models.columns
    neutral = lit(NEUTRAL_RATING)
    baseline = (
        test.agg(count("*").alias("n_rows"), *_error_sums(neutral)).fillna(0).first()
    )
    predicted = skew_safe_join(
        test, predictions.filter(col("prediction").isNotNull()), PAIR_KEYS
    )
    predicted_sums = predicted.groupBy(label).agg(
        count("*").alias("n_rows"),
        *_error_sums(col("prediction")),
        *_error_sums(neutral, "neutral_"),
    )

    def mean_error(error_type: str) -> Column:
        fallback_error = greatest(
            baseline[error_type] - col(f"neutral_{error_type}"), lit(0.0)
        )
        total_error = col(error_type) + when(
            col("n_rows") < baseline.n_rows, fallback_error
        ).otherwise(0.0)
        return safe_divide(total_error, lit(baseline.n_rows))

    # When all errors are equal, floating-point rounding could otherwise put the RMSE just below the MAE.
    rmse = greatest(sqrt(mean_error("squared")), mean_error("absolute"))
    sums = models.join(predicted_sums, label, "left").fillna(0)
    return sums.select(label, rmse.alias("rmse"), mean_error("absolute").alias("mae"))


def mean_ranking_metrics(
    models: DataFrame, lists: DataFrame, test: DataFrame, k: int = 10
) -> DataFrame:
    """Compute each model's mean ranking metrics and n_users. The columns of ``models`` are join keys into ``lists``."""
    labels = models.columns
    relevant = relevant_items(test)
    metric_names = ranking_metric_names(k)
    _, *metric_columns = _ranking_metric_columns(k).values()
    user_hits = _hit_ranks(lists, relevant, [*labels, "user_id"], k).join(
        _relevant_counts(relevant), "user_id"
    )
    sums = user_hits.groupBy(labels).agg(
        *(
            F.sum(column).alias(name)
            for name, column in zip(metric_names, metric_columns)
        )
    )
    with_counts = models.join(sums, labels, "left").withColumn(
        "n_users", test.agg(count_distinct("user_id")).scalar()
    )
    return with_counts.select(
        *labels,
        *(safe_divide(name, "n_users").alias(name) for name in metric_names),
        "n_users",
    )


def leaderboard(
    models: DataFrame,
    lists: DataFrame,
    predictions: DataFrame,
    test: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Return one row per model, all scored on the same ``select_evaluation_rows`` output. Users with no hits score 0.

    ``models`` has one column, which also labels the rows of ``lists`` and ``predictions``.
    """
    (label,) = models.columns
    metrics = rating_errors(models, predictions, test).join(
        mean_ranking_metrics(models, lists, test, k), label
    )
    return metrics.select(label, *ranking_metric_names(k), *ERROR_METRICS, "n_users")


def evaluate_recommenders(
    models: Mapping[str, Recommender],
    test: DataFrame,
    k: int = 10,
    n_samples: int | None = None,
    seed: int = DEFAULT_SEED,
    exclude_seen: bool = True,
) -> DataFrame:
    """Build a leaderboard of fitted models, keyed by name, on held-out (user_id, product_id, rating) rows."""
    spark = test.sparkSession
    eval_rows = select_evaluation_rows(test, n_samples, seed)
    jobs = {
        "lists": partial(
            recommend_all, models, eval_rows, k, exclude_seen=exclude_seen
        ),
        "predictions": partial(predict_all, models, eval_rows),
    }
    lists, predictions = (
        union_with_label(tables, "model")
        for tables in run_concurrently(spark, jobs).values()
    )
    return leaderboard(
        small_table(spark, zip(models), "model string"),
        lists,
        predictions,
        eval_rows,
        k,
    )


def _mean_score(k: int) -> Column:
    metric_names = ranking_metric_names(k)
    return sum(map(col, metric_names)) / len(metric_names)


def top_models(metrics: DataFrame, n: int = 3, k: int = 10) -> DataFrame:
    """Return the ``n`` models with the highest mean of the four ranking metrics, with their ``rank``."""
    return top_n(metrics, [round_score(_mean_score(k)).desc(), metrics.columns[0]], n)


def model_ranks(metrics: DataFrame, k: int = 10) -> DataFrame:
    """Rank models on each ranking metric and mark the overall top three. Ties share their mean rank, rounded down."""
    label = metrics.columns[0]
    metric_names = ranking_metric_names(k)
    window = Window.partitionBy("metric").orderBy(round_score("value").desc())
    # The default window frame ends after the last tied row, so the count is the last position in the tie.
    mean_rank = floor((F.rank().over(window) + count("*").over(window)) / 2).cast("int")
    unpivoted = metrics.withColumn("mean_score", _mean_score(k)).unpivot(
        [label, "mean_score"], metric_names, "metric", "value"
    )
    rank_columns = (
        F.max(when(col("metric") == name, col("place"))).alias(
            name.replace(f"at_{k}", "rank")
        )
        for name in metric_names
    )
    ranks = (
        unpivoted.withColumn("place", mean_rank)
        .groupBy(label)
        .agg(*rank_columns, F.max("mean_score").alias("mean_score"))
    )
    return ranks.join(
        top_models(metrics, 3, k).select(label, col("rank").alias("top_place")),
        label,
        "left",
    )


def best_model_per_metric(metrics: DataFrame, k: int = 10) -> DataFrame:
    """Return the best model per metric: the highest value for ranking metrics and the lowest for rating errors."""
    label = metrics.columns[0]
    unpivoted = metrics.unpivot(
        label, [*ranking_metric_names(k), *ERROR_METRICS], "metric", "value"
    )
    sort_key = when(col("metric").isin(ERROR_METRICS), round_score("value")).otherwise(
        -round_score("value")
    )
    return top_k(unpivoted, ["metric"], [sort_key, label], 1).select(
        "metric", label, "value"
    )
