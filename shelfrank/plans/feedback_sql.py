"""DuckDB reference queries for the feedback jobs."""

from shelfrank.plans.preparation_sql import VALID, rating_matrix_of
from shelfrank.plans.recommenders_sql import best_of, user_cf_scores

SHOWN_ENTRIES = """
SELECT * FROM (
    SELECT list_id, generate_subscripts(product_ids, 1)::INT AS rank, user_id, ranker, round_no,
        unnest(product_ids) AS product_id
    FROM shown_lists
) WHERE product_id IS NOT NULL
"""

DISTINCT_EVENTS = f"SELECT DISTINCT * FROM rating_feedback WHERE {VALID}"

_FIRST_RATINGS = f"""
SELECT user_id, product_id, arg_min(rating, feedback_id) AS rating FROM ({DISTINCT_EVENTS}) GROUP BY user_id, product_id
"""

REPLAY_FEEDBACK = f"""
SELECT list_id, rank, user_id, round_no, product_id, rating, rating IS NOT NULL AS answered
FROM ({SHOWN_ENTRIES}) LEFT JOIN ({_FIRST_RATINGS}) USING (user_id, product_id)
"""

RECOMMENDATION_DRIFT = f"""
SELECT * EXCLUDE (debut), dense_rank() OVER (PARTITION BY user_id, ranker ORDER BY debut)::INT AS appearance_order
FROM (
    SELECT *, min(round_no) OVER own AS first_round, min([round_no, list_id, rank]) OVER own AS debut
    FROM ({SHOWN_ENTRIES}) WINDOW own AS (PARTITION BY user_id, ranker, product_id)
)
"""

FEEDBACK_MERGE = f"""
SELECT user_id, product_id, avg(rating) AS rating, count(*) AS n_rows, max(rated_at) AS last_rated_at,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS change
FROM (
    SELECT user_id, product_id, rating, rated_at, false AS is_new FROM interactions WHERE {VALID}
    UNION ALL
    SELECT user_id, product_id, rating, rated_at, true FROM ({DISTINCT_EVENTS})
) GROUP BY user_id, product_id
"""

LISTS_AFTER_FEEDBACK = best_of(
    user_cf_scores("shoppers", rating_matrix_of(f"({FEEDBACK_MERGE})")), 5
)


def _offers_cte(round_no: int) -> str:
    previous_cte = f"offers_{round_no - 1}"
    training_sql = f"""(
        SELECT user_id, product_id, rating FROM interactions UNION ALL SELECT user_id, product_id, rating FROM {previous_cte}
    )"""
    scores_sql = user_cf_scores("shoppers", rating_matrix_of(training_sql))
    unseen_sql = (
        f"FROM ({scores_sql}) ANTI JOIN {previous_cte} USING (user_id, product_id)"
    )
    return f"""offers_{round_no} AS MATERIALIZED (
        FROM {previous_cte}
        UNION ALL
        SELECT user_id, {round_no}, rank, product_id, score, rating
        FROM ({best_of(unseen_sql, 5)}) LEFT JOIN ({_FIRST_RATINGS}) USING (user_id, product_id)
    )"""


FEEDBACK_LOOP_USER_CF = f"""
WITH offers_0 AS (
    SELECT user_id, 0 AS round_no, 0 AS rank, product_id, rating AS score, rating FROM interactions LIMIT 0
),
{", ".join(map(_offers_cte, (1, 2, 3)))}
SELECT * FROM offers_3
"""
