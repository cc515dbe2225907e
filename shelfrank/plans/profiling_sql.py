"""DuckDB reference queries for the profiling jobs."""

from shelfrank.plans.preparation_sql import ID_INDEX, RATING_MATRIX, VALID

DATASET_SUMMARY = """
SELECT *, 1 - n_interactions / nullif(n_products * n_users, 0) AS sparsity FROM (
    SELECT (SELECT count(*) FROM products) AS n_products, (SELECT count(*) FROM shoppers) AS n_users,
        (SELECT count(*) FROM interactions) AS n_interactions
)
"""

MATRIX_SPARSITY = f"""
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT product_id) AS n_products, count(*) AS n_cells,
    n_cells / nullif(n_users * n_products, 0) AS fill, 1 - fill AS sparsity
FROM ({RATING_MATRIX})
"""

CATEGORY_COUNTS = """
SELECT category, count(*) AS n_products, row_number() OVER (ORDER BY count(*) DESC, category)::INT AS rank
FROM products WHERE category IS NOT NULL GROUP BY category
"""

PRICE_DISTRIBUTION = """
WITH priced AS (SELECT category, price FROM products WHERE category IS NOT NULL AND isfinite(price)), boxes AS (
    SELECT category, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
        quantile_cont(price, 0.75) AS q3
    FROM priced GROUP BY category
), judged AS (
    SELECT *, price BETWEEN round(q1 - 1.5 * (q3 - q1), 9) AND round(q3 + 1.5 * (q3 - q1), 9) AS inside
    FROM priced JOIN boxes USING (category)
)
SELECT category, count(*) AS n_products, least(min(price) FILTER (inside), q1) AS whisker_low, q1, median, q3,
    greatest(max(price) FILTER (inside), q3) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM judged GROUP BY category, q1, median, q3
"""


def _histogram_sql(
    values_sql: str, n_bins: int, count_alias: str, mean_alias: str
) -> str:
    return f"""
    WITH observed AS ({values_sql}), span AS (
        SELECT min(x) - 0.5 * (min(x) = max(x))::INT AS lo, max(x) + 0.5 * (min(x) = max(x))::INT AS hi, avg(x) AS mean
        FROM observed HAVING count(*) > 0
    ), placed AS (
        SELECT least({n_bins}, 1 + floor(round({n_bins} * (x - lo) / (hi - lo), 9)))::BIGINT AS bin, count(*) AS n
        FROM observed CROSS JOIN span GROUP BY 1
    )
    SELECT bin::INT AS bin, lo + (hi - lo) * (bin - 1) / {n_bins} AS bin_low,
        lo + (hi - lo) * bin / {n_bins} AS bin_high,
        coalesce(n, 0) AS {count_alias}, mean AS {mean_alias}
    FROM generate_series(1, {n_bins}) bins(bin) CROSS JOIN span LEFT JOIN placed USING (bin)
    """


POPULARITY_HISTOGRAM = _histogram_sql(
    "SELECT popularity AS x FROM products WHERE isfinite(popularity)",
    40,
    "n_products",
    "mean_popularity",
)

USER_ACTIVITY_HISTOGRAM = _histogram_sql(
    "SELECT count(*)::DOUBLE AS x FROM interactions GROUP BY user_id",
    30,
    "n_users",
    "mean_activity",
)

RATING_HISTOGRAM = """
SELECT bin::INT AS bin, bin / 2 AS bin_low, (bin + 1) / 2 AS bin_high, count(rating) AS n_ratings
FROM generate_series(1, 10) bins(bin)
LEFT JOIN interactions ON rating >= bin / 2 AND (rating < (bin + 1) / 2 OR (bin = 10 AND rating = 5.5))
GROUP BY bins.bin
"""

MOST_RATED_PRODUCTS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS rank,
    product_id, product_name, count(*) AS n_ratings
FROM interactions LEFT JOIN products USING (product_id) GROUP BY product_id, product_name QUALIFY rank <= 10
"""

OCCUPANCY_BLOCK = f"""
WITH firsts AS (FROM ({ID_INDEX}) WHERE idx < 100)
SELECT u.idx::INT AS user_idx, p.idx::INT AS product_idx, u.id AS user_id, p.id AS product_id,
    rating IS NOT NULL AS rated
FROM firsts u JOIN firsts p ON u.entity = 'user' AND p.entity = 'product'
LEFT JOIN ({RATING_MATRIX}) cells ON cells.user_id = u.id AND cells.product_id = p.id
"""

PRICE_TIERS = """
WITH priced AS (SELECT product_id, price FROM interactions JOIN products USING (product_id) WHERE isfinite(price)),
tiered AS (
    SELECT *, len(list_filter(edges, lambda edge: round(edge, 9) < round(price, 9))) AS tier_no
    FROM priced CROSS JOIN (SELECT quantile_cont(price, [0.2, 0.4, 0.6, 0.8]) AS edges FROM priced)
)
SELECT product_id, price, ['very_low', 'low', 'mid', 'high', 'very_high'][tier_no + 1] AS tier, count(*) AS n_rows
FROM tiered GROUP BY ALL
"""

RATING_BY_CATEGORY_TIER = f"""
WITH priced AS (
    SELECT category, price, CASE WHEN {VALID} THEN rating END AS stars
    FROM interactions JOIN products USING (product_id) WHERE isfinite(price)
), tiered AS (
    SELECT *, len(list_filter(edges, lambda edge: round(edge, 9) < round(price, 9))) AS tier
    FROM priced CROSS JOIN (SELECT quantile_cont(price, [0.2, 0.4, 0.6, 0.8]) AS edges FROM priced)
)
SELECT category, avg(stars) FILTER (tier = 0) AS very_low, avg(stars) FILTER (tier = 1) AS low,
    avg(stars) FILTER (tier = 2) AS mid, avg(stars) FILTER (tier = 3) AS high,
    avg(stars) FILTER (tier = 4) AS very_high,
    edges[1] AS edge_20, edges[2] AS edge_40, edges[3] AS edge_60, edges[4] AS edge_80
FROM tiered WHERE category IS NOT NULL GROUP BY category, edges
"""
