"""DuckDB reference queries for the evaluation jobs."""

from shelfrank.plans.feedback_sql import DISTINCT_EVENTS, SHOWN_ENTRIES
from shelfrank.plans.preparation_sql import ITEM_FEATURES
from shelfrank.plans.recommenders_sql import (
    CONTENT_PREDICT,
    ITEM_CF_PREDICT,
    USER_CF_PREDICT,
    best_of,
    content_scores,
    item_cf_scores,
    user_cf_scores,
)
from shelfrank.plans.serving_sql import TOP_K_UNSEEN
from shelfrank.plans.similarity_sql import ITEM_NEIGHBORS

_RELEVANT = (
    f"SELECT DISTINCT user_id, product_id FROM ({DISTINCT_EVENTS}) WHERE rating >= 4"
)
_RANKERS = "(SELECT DISTINCT ranker FROM shown_lists)"


def _ranking_metrics_sql(lists_relation: str, entries_sql: str, keys: str) -> str:
    return f"""
    WITH hits AS (
        SELECT {keys}, rank, row_number() OVER (PARTITION BY {keys} ORDER BY rank) AS so_far
        FROM ({entries_sql}) SEMI JOIN ({_RELEVANT}) USING (user_id, product_id) WHERE rank <= 10
    ), sums AS (
        SELECT {keys}, count(*) AS found, sum(so_far / rank) AS precisions, sum(1 / log2(rank + 1)) AS gain
        FROM hits GROUP BY {keys}
    ), sizes AS (SELECT user_id, count(*) AS n FROM ({_RELEVANT}) GROUP BY user_id)
    SELECT {keys}, coalesce(n, 0) AS n_relevant, coalesce(found, 0)::INT AS n_hits, n_hits / 10 AS precision_at_10,
        coalesce(found / n, 0) AS recall_at_10, coalesce(precisions / least(n, 10), 0) AS ap_at_10,
        coalesce(gain / list_sum(list_transform(range(least(n, 10)), lambda i: 1 / log2(i + 2))), 0) AS ndcg_at_10
    FROM {lists_relation} LEFT JOIN sums USING ({keys}) LEFT JOIN sizes USING (user_id)
    """


RANKING_METRICS = _ranking_metrics_sql(
    "shown_lists", SHOWN_ENTRIES, "list_id, user_id, ranker"
)


def _leaderboard_sql(
    model_column: str, models_sql: str, entries_sql: str, predictions_sql: str
) -> str:
    model_users = f"(SELECT DISTINCT {model_column}, user_id FROM ({models_sql}) CROSS JOIN ({_RELEVANT}))"
    return f"""
    WITH quality AS (
        SELECT {model_column}, avg(precision_at_10) AS precision_at_10, avg(recall_at_10) AS recall_at_10,
            avg(ap_at_10) AS map_at_10, avg(ndcg_at_10) AS ndcg_at_10, count(*) AS n_users
        FROM ({_ranking_metrics_sql(model_users, entries_sql, f"{model_column}, user_id")}) GROUP BY {model_column}
    ), errors AS (
        SELECT {model_column}, sqrt(avg((coalesce(prediction, 3) - rating) ** 2)) AS rmse,
            avg(abs(coalesce(prediction, 3) - rating)) AS mae
        FROM {model_users} JOIN ({DISTINCT_EVENTS}) USING (user_id)
        LEFT JOIN ({predictions_sql}) USING ({model_column}, user_id, product_id) GROUP BY {model_column}
    )
    SELECT {model_column}, coalesce(COLUMNS('_at_10$|^rmse$|^mae$'), 0), coalesce(n_users, 0) AS n_users
    FROM ({models_sql}) LEFT JOIN quality USING ({model_column}) LEFT JOIN errors USING ({model_column})
    """


def _union_by_model(columns: str, *queries: str) -> str:
    model_names = ("Content-Based", "User-CF", "Item-CF")
    selects = (
        f"SELECT '{name}' AS model, {columns} FROM ({query})"
        for name, query in zip(model_names, queries)
    )
    return " UNION ALL ".join(selects)


EVALUATE_RECOMMENDERS = _leaderboard_sql(
    "model",
    "SELECT unnest(['Content-Based', 'User-CF', 'Item-CF']) AS model",
    _union_by_model(
        "*",
        *(
            best_of(score_fn(f"({_RELEVANT})"))
            for score_fn in (content_scores, user_cf_scores, item_cf_scores)
        ),
    ),
    _union_by_model(
        "user_id, product_id, prediction",
        CONTENT_PREDICT,
        USER_CF_PREDICT,
        ITEM_CF_PREDICT,
    ),
)

RANKER_LEADERBOARD = _leaderboard_sql(
    "ranker",
    "SELECT DISTINCT ranker FROM candidate_scores",
    TOP_K_UNSEEN,
    """SELECT ranker, user_id, product_id, avg(star_guess) AS prediction
    FROM candidate_scores WHERE isfinite(star_guess) GROUP BY ALL""",
)


def _average_rank_sql(figure: str) -> str:
    metric_expr = f"round({figure}_at_10, 9)"
    rank_expr = f"rank() OVER (ORDER BY {metric_expr} DESC) + (count(*) OVER (PARTITION BY {metric_expr}) - 1) // 2"
    return f"({rank_expr})::INT AS {figure}_rank"


MODEL_RANKS = f"""
SELECT * EXCLUDE (place), CASE WHEN place <= 3 THEN place::INT END AS top_place FROM (
    SELECT ranker, {", ".join(map(_average_rank_sql, ("precision", "recall", "map", "ndcg")))},
        (precision_at_10 + recall_at_10 + map_at_10 + ndcg_at_10) / 4 AS mean_score,
        row_number() OVER (ORDER BY round(mean_score, 9) DESC, ranker) AS place
    FROM ({RANKER_LEADERBOARD})
)
"""

BEST_MODEL_PER_METRIC = f"""
SELECT metric, ranker, value
FROM ({RANKER_LEADERBOARD})
UNPIVOT (value FOR metric IN (precision_at_10, recall_at_10, map_at_10, ndcg_at_10, rmse, mae))
QUALIFY row_number() OVER (
    PARTITION BY metric ORDER BY round(CASE WHEN metric IN ('rmse', 'mae') THEN value ELSE -value END, 9), ranker
) = 1
"""

CATALOG_COVERAGE = f"""
SELECT ranker, count(DISTINCT product_id) AS n_covered, (SELECT count(*) FROM products) AS n_catalog,
    count(DISTINCT product_id) / (SELECT nullif(count(*), 0) FROM products) AS coverage
FROM {_RANKERS} LEFT JOIN (FROM ({SHOWN_ENTRIES}) SEMI JOIN products USING (product_id)) USING (ranker) GROUP BY ranker
"""

GROUP_EXPOSURE = f"""
WITH members AS (
    SELECT product_id, 'category' AS dimension, category AS group_name FROM products WHERE category IS NOT NULL
    UNION ALL SELECT product_id, 'brand', brand FROM products WHERE brand IS NOT NULL
), counted AS (
    SELECT ranker, dimension, group_name, count(*) AS n_products, coalesce(sum(n), 0) AS n_slots, count(n) AS n_covered
    FROM {_RANKERS} CROSS JOIN members
    LEFT JOIN (SELECT ranker, product_id, count(*) AS n FROM ({SHOWN_ENTRIES}) GROUP BY ALL) USING (ranker, product_id)
    GROUP BY ALL
)
SELECT *, n_products / sum(n_products) OVER own AS catalog_share,
    n_slots / nullif(sum(n_slots) OVER own, 0) AS slot_share, slot_share / catalog_share AS exposure_ratio
FROM counted WINDOW own AS (PARTITION BY ranker, dimension)
"""

ITEM_SHARE = "SELECT product_id, count(*) / sum(count(*)) OVER () AS share FROM interactions GROUP BY product_id"

LIST_NOVELTY = f"""
WITH shares AS ({ITEM_SHARE})
SELECT ranker, count(product_id) AS n_slots, count(product_id) - count(share) AS n_unrated,
    coalesce(avg(-log2(coalesce(share, 1e-9) + 1e-9)) FILTER (product_id IS NOT NULL), 0) AS novelty
FROM {_RANKERS} LEFT JOIN ({SHOWN_ENTRIES}) USING (ranker) LEFT JOIN shares USING (product_id) GROUP BY ranker
"""


def _diversity_sql(entries_sql: str, similarities_sql: str) -> str:
    return f"""
    WITH entries AS ({entries_sql}), alike AS ({similarities_sql}), per_list AS (
        SELECT a.ranker, 1 - avg(coalesce(forth.similarity, back.similarity, 0)) AS spread
        FROM entries a JOIN entries b ON a.list_id = b.list_id AND a.rank < b.rank
        LEFT JOIN alike forth ON forth.product_id = a.product_id AND forth.neighbor_id = b.product_id
        LEFT JOIN alike back ON back.product_id = b.product_id AND back.neighbor_id = a.product_id
        GROUP BY a.ranker, a.list_id
    )
    SELECT ranker, count(spread) AS n_lists, coalesce(avg(spread), 0) AS diversity
    FROM {_RANKERS} LEFT JOIN per_list USING (ranker) GROUP BY ranker
    """


LIST_DIVERSITY = _diversity_sql(SHOWN_ENTRIES, ITEM_NEIGHBORS)

FEATURE_DIVERSITY = _diversity_sql(
    f"FROM ({SHOWN_ENTRIES}) SEMI JOIN products USING (product_id)",
    f"""
    WITH unit AS (
        SELECT product_id, feature, value / sqrt(sum(value * value) OVER (PARTITION BY product_id)) AS z
        FROM ({ITEM_FEATURES})
    )
    SELECT a.product_id, b.product_id AS neighbor_id, sum(a.z * b.z) AS similarity
    FROM unit a JOIN unit b USING (feature) GROUP BY ALL
    """,
)
