"""DuckDB reference queries for the purchase log jobs."""

from shelfrank.functions.text import CATEGORY_KEYWORDS
from shelfrank.plans.preparation_sql import rating_matrix_of
from shelfrank.plans.recommenders_sql import best_of, user_cf_scores

INVOICE_FILE_INGEST = r"""
WITH split AS (
    SELECT line_id, file_name, regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){8}') AS shaped,
        list_transform(
            regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        ) AS f
    FROM invoice_exports WHERE raw_line <> '' AND NOT starts_with(raw_line, 'InvoiceNo,')
), judged AS (
    SELECT line_id, file_name, f, CASE WHEN NOT shaped THEN 'bad_shape' WHEN NOT (
        regexp_full_match(f[4], '-?\d+(\.\d+)?') AND regexp_full_match(f[6], '-?\d+(\.\d+)?')
        AND regexp_full_match(f[7], '\d+(\.0)?')
        AND (f[7] IS NULL OR try_cast(split_part(f[7], '.', 1) AS BIGINT) IS NOT NULL)
        AND strftime(try_strptime(f[5], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM f[5]
    ) THEN 'bad_value' ELSE 'ok' END AS status FROM split
)
SELECT line_id, file_name, status, g[1] AS invoice_no, g[2] AS stock_code, g[3] AS description,
    g[4]::DOUBLE AS quantity,
    g[5]::TIMESTAMP AS invoice_ts, g[6]::DOUBLE AS unit_price, split_part(g[7], '.', 1)::BIGINT AS customer_id,
    g[8] AS country
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS g FROM judged)
"""

CLEAN_TRANSACTIONS = r"""
SELECT invoice_no, 'U' || customer_id AS user_id, 'P' || stock_code AS product_id,
    regexp_replace(description, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS description,
    quantity, invoice_ts, unit_price, country
FROM invoice_lines
WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND isfinite(quantity) AND quantity > 0
"""

PURCHASE_TOTALS = f"""
SELECT user_id, product_id, count(*) AS n_lines, sum(quantity) AS quantity,
    avg(unit_price) FILTER (isfinite(unit_price)) AS unit_price,
    first(description ORDER BY invoice_ts NULLS LAST, description) AS description,
    floor(epoch(min(invoice_ts)))::BIGINT AS first_bought_at
FROM ({CLEAN_TRANSACTIONS}) GROUP BY user_id, product_id
"""

_UNROUNDED_RATING = (
    "least(5, greatest(1, 5 * ln(1 + quantity) / ln(1 + max(quantity) OVER ())))"
)
_RATING = f"round_even(round(10 * {_UNROUNDED_RATING}, 9), 0) / 10"

INVOICE_RATINGS = f"""
SELECT user_id, product_id, n_lines, quantity, {_RATING} AS rating, first_bought_at AS rated_at FROM ({PURCHASE_TOTALS})
"""

LOG_TO_DATASET = (
    f"SELECT user_id, product_id, rating, rated_at FROM ({INVOICE_RATINGS})"
)

ACTIVE_CORE = f"""
WITH totals AS ({PURCHASE_TOTALS})
SELECT user_id, product_id, quantity, {_RATING} AS rating FROM totals
WHERE user_id IN (SELECT user_id FROM totals GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 500)
    AND product_id IN (SELECT product_id FROM totals GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 500)
"""


def _category_case_sql(column: str) -> str:
    # Unicode lowercases the dotted capital I to two characters, but DuckDB lowercases it to one.
    lower_expr = f"lower(replace({column}, chr(304), 'i' || chr(775)))"
    patterns = {
        name: "|".join(keywords) for name, keywords in CATEGORY_KEYWORDS.items()
    }
    clauses = (
        f"WHEN regexp_matches({lower_expr}, '{pattern}') THEN '{name}'"
        for name, pattern in patterns.items()
    )
    return f"CASE {' '.join(clauses)} ELSE 'Misc' END"


KEYWORD_CATEGORY = f"""
SELECT description, {_category_case_sql("description")} AS category, count(*) AS n_lines
FROM ({CLEAN_TRANSACTIONS}) GROUP BY description
"""

PRODUCT_DIMENSION = f"""
WITH grouped AS (
    SELECT product_id, first(description ORDER BY user_id) AS product_name, avg(unit_price) AS price,
        sum(round(10 * rating)) AS tenths, count(*) AS n
    FROM (SELECT *, {_RATING} AS rating FROM ({PURCHASE_TOTALS})) GROUP BY product_id
)
SELECT product_id, product_name, {_category_case_sql("product_name")} AS category, 'Generic' AS brand, price,
    round_even(tenths / n, 0) / 10 AS avg_rating,
    round_even(1000 * n / max(n) OVER (), 0) / 1000 AS popularity, '' AS tags
FROM grouped
"""

USER_DIMENSION = f"""
SELECT user_id, count(*) AS n_purchases,
    coalesce(avg(rating) FILTER (category = 'Home & Kitchen'), 0) AS pref_home_kitchen,
    coalesce(avg(rating) FILTER (category = 'Fashion'), 0) AS pref_fashion,
    coalesce(avg(rating) FILTER (category = 'Decor'), 0) AS pref_decor,
    coalesce(avg(rating) FILTER (category = 'Stationery'), 0) AS pref_stationery,
    coalesce(avg(rating) FILTER (category = 'Toys'), 0) AS pref_toys,
    coalesce(avg(rating) FILTER (category = 'Misc'), 0) AS pref_misc
FROM ({LOG_TO_DATASET}) JOIN ({PRODUCT_DIMENSION}) USING (product_id) GROUP BY user_id
"""

LOG_TO_RECOMMENDATIONS = f"""
WITH bought AS ({LOG_TO_DATASET})
SELECT user_id, rank, product_id, product_name, category, score
FROM ({best_of(user_cf_scores("bought", rating_matrix_of("bought")))}) JOIN ({PRODUCT_DIMENSION}) USING (product_id)
"""
