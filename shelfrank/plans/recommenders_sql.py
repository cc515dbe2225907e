"""DuckDB reference queries for the deterministic recommenders, scoring every user-product pair by brute force."""

from shelfrank.plans.preparation_sql import ITEM_FEATURES, RATING_MATRIX, VALID
from shelfrank.plans.similarity_sql import (
    ITEM_NEIGHBORS,
    ITEM_SIMILARITY,
    PRODUCT_SIZES,
    USER_NEIGHBORS,
    user_neighbors_of,
)

_PAIRS = "(SELECT DISTINCT user_id, product_id FROM rating_feedback)"
_IS_KNOWN_PAIR = "pairs.user_id IN (SELECT user_id FROM cells) AND pairs.product_id IN (SELECT product_id FROM cells)"

POPULAR_ITEMS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS rank, product_id, count(*) AS n_raters
FROM ({RATING_MATRIX}) GROUP BY product_id QUALIFY rank <= 10
"""

CONTENT_PROFILES = f"""
WITH used AS (
    SELECT user_id, product_id, rating, sum(rating) OVER (PARTITION BY user_id) AS total
    FROM interactions WHERE {VALID} AND product_id IN (SELECT product_id FROM products)
)
SELECT user_id, feature, sum(rating * value) / (max(total) + 1e-9) AS value
FROM used JOIN ({ITEM_FEATURES}) USING (product_id) GROUP BY user_id, feature
"""


def best_of(scores_sql: str, k: int = 10) -> str:
    """Build SQL that selects the top-k rows per user from a (user_id, product_id, score, personalized) query."""
    return f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id)::INT AS rank,
        product_id, score, personalized
    FROM ({scores_sql}) QUALIFY rank <= {k}
    """


def _content_similarities_sql(users: str) -> str:
    return f"""
    WITH features AS ({ITEM_FEATURES}), asked AS (
        SELECT user_id, user_id IN (
            SELECT user_id FROM interactions JOIN products USING (product_id) WHERE {VALID}
        ) AS personalized FROM (SELECT DISTINCT user_id FROM {users})
    ), tastes AS (
        SELECT user_id, feature, value FROM ({CONTENT_PROFILES}) JOIN asked USING (user_id)
        UNION ALL
        SELECT user_id, feature, sum(value) / (SELECT count(*) FROM products)
        FROM asked CROSS JOIN features WHERE NOT personalized GROUP BY user_id, feature
    ), taste_sizes AS (
        SELECT user_id, count(*) AS taste_size, sum(value * value) AS taste_squares FROM tastes GROUP BY user_id
    ), shared AS (
        SELECT user_id, product_id, sum(tastes.value * features.value) AS dot, count(*) AS n
        FROM tastes JOIN features USING (feature) GROUP BY ALL
    )
    SELECT user_id, product_id, personalized, coalesce(dot / sqrt(squares * taste_squares), 0) AS cosine,
        coalesce(n / (size + taste_size - n), 0) AS jaccard
    FROM asked CROSS JOIN ({PRODUCT_SIZES}) LEFT JOIN taste_sizes USING (user_id)
    LEFT JOIN shared USING (user_id, product_id)
    """


def content_scores(users: str, metric: str = "cosine") -> str:
    return f"""
    SELECT user_id, product_id, round({metric}, 9) AS score, personalized
    FROM ({_content_similarities_sql(users)}) ANTI JOIN ({RATING_MATRIX}) USING (user_id, product_id)
    """


def _popularity_fallback_sql(users: str, matrix: str) -> str:
    return f"""
    SELECT user_id, product_id, n_raters::DOUBLE, false
    FROM (SELECT user_id FROM {users} EXCEPT SELECT user_id FROM {matrix})
    CROSS JOIN (SELECT product_id, count(*) AS n_raters FROM {matrix} GROUP BY product_id)
    """


def _unseen_scores_sql(raw_scores_sql: str, users: str, matrix: str) -> str:
    return f"""
    SELECT user_id, product_id, round(coalesce(raw, 0), 9) AS score, true AS personalized
    FROM (SELECT user_id FROM {users} INTERSECT SELECT user_id FROM {matrix})
    CROSS JOIN (SELECT DISTINCT product_id FROM {matrix})
    LEFT JOIN ({raw_scores_sql}) USING (user_id, product_id) ANTI JOIN {matrix} USING (user_id, product_id)
    UNION ALL {_popularity_fallback_sql(users, matrix)}
    """


def user_cf_scores(users: str, matrix: str = RATING_MATRIX) -> str:
    raw_scores_sql = f"""
    SELECT nearest.user_id, product_id, sum(similarity * rating) / (max(mass) + 1e-9) AS raw
    FROM (
        SELECT *, sum(abs(similarity)) OVER (PARTITION BY user_id) AS mass FROM ({user_neighbors_of("cells")})
    ) nearest
    JOIN cells ON cells.user_id = neighbor_id GROUP BY nearest.user_id, product_id
    """
    return f"WITH cells AS MATERIALIZED ({matrix}) {_unseen_scores_sql(raw_scores_sql, users, 'cells')}"


def item_cf_scores(users: str) -> str:
    raw_scores_sql = f"""
    SELECT user_id, alike.product_id, sum(cosine * rating) / sum(cosine) AS raw
    FROM ({ITEM_SIMILARITY}) alike JOIN cells ON cells.product_id = neighbor_id GROUP BY user_id, alike.product_id
    """
    return f"WITH cells AS ({RATING_MATRIX}) {_unseen_scores_sql(raw_scores_sql, users, 'cells')}"


CONTENT_RECOMMEND = best_of(content_scores("shoppers"))
CONTENT_RECOMMEND_JACCARD = best_of(content_scores("shoppers", "jaccard"))
USER_CF_RECOMMEND = best_of(user_cf_scores("shoppers"))
ITEM_CF_RECOMMEND = best_of(item_cf_scores("shoppers"))

_NEAREST_ITEM_VOTES = f"""
SELECT user_id, nearest.product_id, sum(similarity * rating) / sum(similarity) AS mean, count(*) AS n
FROM ({ITEM_NEIGHBORS}) nearest JOIN cells ON cells.product_id = neighbor_id GROUP BY user_id, nearest.product_id
"""

ITEM_CF_RECOMMEND_PRUNED = best_of(f"""
WITH cells AS ({RATING_MATRIX})
SELECT user_id, product_id, round(mean, 9) AS score, true AS personalized
FROM ({_NEAREST_ITEM_VOTES}) SEMI JOIN shoppers USING (user_id) ANTI JOIN cells USING (user_id, product_id)
UNION ALL {_popularity_fallback_sql("shoppers", "cells")}
""")

CONTENT_PREDICT = f"""
SELECT user_id, product_id, CASE WHEN personalized THEN 3 + 2 * cosine ELSE 3 END AS prediction,
    coalesce(personalized, false) AS known
FROM {_PAIRS} LEFT JOIN ({_content_similarities_sql("rating_feedback")}) USING (user_id, product_id)
"""

USER_CF_PREDICT = f"""
WITH cells AS ({RATING_MATRIX}), votes AS (
    SELECT nearest.user_id, product_id, sum(similarity * (rating - user_mean)) / sum(abs(similarity)) AS shift,
        count(*) AS n
    FROM ({USER_NEIGHBORS}) nearest JOIN cells ON cells.user_id = neighbor_id GROUP BY nearest.user_id, product_id
)
SELECT user_id, product_id, CASE WHEN {_IS_KNOWN_PAIR} THEN user_mean + coalesce(shift, 0) ELSE 3 END AS prediction,
    {_IS_KNOWN_PAIR} AS known, coalesce(n, 0)::INT AS n_used
FROM {_PAIRS} pairs LEFT JOIN votes USING (user_id, product_id)
LEFT JOIN (SELECT user_id, max(user_mean) AS user_mean FROM cells GROUP BY user_id) USING (user_id)
"""

ITEM_CF_PREDICT = f"""
WITH cells AS ({RATING_MATRIX})
SELECT user_id, product_id, coalesce(mean, 3) AS prediction, {_IS_KNOWN_PAIR} AS known, coalesce(n, 0)::INT AS n_used
FROM {_PAIRS} pairs LEFT JOIN ({_NEAREST_ITEM_VOTES}) USING (user_id, product_id)
"""

EXPLAINED_LISTS = f"""
WITH lists AS MATERIALIZED ({USER_CF_RECOMMEND}), rated AS ({RATING_MATRIX}), votes AS (
    SELECT nearest.user_id, product_id, count(*) AS n
    FROM ({USER_NEIGHBORS}) nearest JOIN rated ON rated.user_id = neighbor_id WHERE similarity > 0 GROUP BY ALL
), closest AS (
    SELECT user_id, alike.product_id, neighbor_id AS liked_product_id, round(cosine, 9) AS liked_similarity
    FROM ({ITEM_SIMILARITY}) alike JOIN rated ON rated.product_id = neighbor_id
    WHERE round(rating, 9) >= 4 AND liked_similarity > 0
    QUALIFY row_number() OVER (PARTITION BY user_id, alike.product_id ORDER BY liked_similarity DESC, neighbor_id) = 1
)
SELECT lists.*, coalesce(n, 0)::INT AS n_similar_users, liked_product_id, liked_similarity
FROM lists LEFT JOIN votes USING (user_id, product_id) LEFT JOIN closest USING (user_id, product_id)
"""
