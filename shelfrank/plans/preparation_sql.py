"""DuckDB reference queries for the preparation jobs, run against views named after the input tables."""

VALID = "isfinite(rating) AND rating > 0"

ITEM_FEATURES = """
WITH numbers AS (
    SELECT product_id, 'price_norm' AS feature, price AS x FROM products WHERE isfinite(price)
    UNION ALL
    SELECT product_id, 'avg_rating_norm', avg_rating FROM products WHERE isfinite(avg_rating)
), entries AS (
    SELECT product_id, 'cat_' || category AS feature, 1.0::DOUBLE AS value FROM products
    UNION ALL
    SELECT product_id, 'brand_' || brand, 1.0 FROM products
    UNION ALL
    SELECT DISTINCT product_id, 'tag_' || tag, 1.0
    FROM (SELECT product_id, unnest(string_split(tags, '|')) AS tag FROM products) WHERE tag <> ''
    UNION ALL
    SELECT product_id, feature, (x - min(x) OVER own) / (max(x) OVER own - min(x) OVER own + 1e-9)
    FROM numbers WINDOW own AS (PARTITION BY feature)
)
SELECT * FROM entries WHERE feature IS NOT NULL AND value <> 0
"""

FEATURE_VOCABULARY = f"""
WITH counted AS (
    SELECT feature, count(product_id) AS n_products,
        CASE WHEN starts_with(feature, 'cat_') THEN 1 WHEN starts_with(feature, 'brand_') THEN 2
            WHEN starts_with(feature, 'tag_') THEN 3 WHEN feature = 'price_norm' THEN 4 ELSE 5 END AS section
    FROM (
        SELECT product_id, feature FROM ({ITEM_FEATURES})
        UNION ALL SELECT NULL, unnest(['price_norm', 'avg_rating_norm'])
    )
    GROUP BY feature
)
SELECT feature, ['category', 'brand', 'tag', 'numeric', 'numeric'][section] AS family,
    row_number() OVER (ORDER BY section, feature) - 1 AS feature_index, n_products,
    count(*) OVER (PARTITION BY least(section, 4)) AS family_size
FROM counted
"""


def rating_matrix_of(relation: str) -> str:
    """Build the rating matrix query for any relation with user_id, product_id and rating columns."""
    return f"""
    SELECT *, round(rating - user_mean, 9) AS centered FROM (
        SELECT *, avg(rating) OVER (PARTITION BY user_id) AS user_mean FROM (
            SELECT user_id, product_id, avg(rating) AS rating, count(*) AS n_rows FROM {relation} WHERE {VALID} GROUP BY ALL
        )
    )
    """


RATING_MATRIX = rating_matrix_of("interactions")

CATEGORY_PREFERENCES = f"""
SELECT user_id, category, count(*) AS n_rated, avg(rating) AS mean_rating
FROM ({RATING_MATRIX}) JOIN products USING (product_id) WHERE category IS NOT NULL GROUP BY ALL
"""

ID_INDEX = f"""
SELECT entity, id, row_number() OVER (PARTITION BY entity ORDER BY id) - 1 AS idx FROM (
    SELECT 'user' AS entity, user_id AS id FROM interactions WHERE {VALID}
    UNION
    SELECT 'product', product_id FROM interactions WHERE {VALID}
)
"""

SPLIT_SUMMARY = """
WITH users AS (
    SELECT count(*) AS n, CASE WHEN count(*) < 2 THEN 0 ELSE greatest(1, round(0.2 * count(*))) END AS held_out
    FROM interactions GROUP BY user_id
)
SELECT 'train' AS split, coalesce(sum(n - held_out), 0)::BIGINT AS n_rows, count(*) AS n_users FROM users
UNION ALL
SELECT 'test', coalesce(sum(held_out), 0)::BIGINT, count(*) FROM users WHERE held_out > 0
"""
