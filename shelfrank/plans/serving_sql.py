"""DuckDB reference queries for the serving jobs."""

from shelfrank.plans.preparation_sql import ITEM_FEATURES, VALID
from shelfrank.plans.similarity_sql import PRODUCT_SIZES

_PRODUCT_DETAIL_COLUMNS = "product_id, product_name, category, brand, price, avg_rating"

_RANKINGS = f"""
SELECT ranker, user_id,
    row_number() OVER (PARTITION BY ranker, user_id ORDER BY max(raw_score) DESC, product_id)::INT AS rank,
    product_id, max(raw_score) AS score
FROM candidate_scores ANTI JOIN blocked_products USING (user_id, product_id)
ANTI JOIN (FROM interactions WHERE {VALID}) USING (user_id, product_id)
WHERE isfinite(raw_score) GROUP BY ranker, user_id, product_id
"""

TOP_K_UNSEEN = f"SELECT * FROM ({_RANKINGS}) WHERE rank <= 10"

BLEND_SCORES = f"""
WITH scaled AS (
    SELECT user_id, product_id,
        coalesce((score - min(score) OVER own) / nullif(max(score) OVER own - min(score) OVER own, 0), 0) AS share
    FROM ({_RANKINGS}) WHERE rank <= 30 WINDOW own AS (PARTITION BY ranker, user_id)
), fused AS (
    SELECT user_id, product_id, round(sum(share) / (SELECT count(DISTINCT ranker) FROM candidate_scores), 9) AS score,
        count(*)::INT AS n_members
    FROM scaled GROUP BY user_id, product_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id)::INT AS rank,
    product_id, score, n_members
FROM fused QUALIFY rank <= 10
"""

ONBOARDING_PROFILES = f"""
WITH declared AS (
    SELECT form_id, product_id, count(*) OVER (PARTITION BY form_id) AS n
    FROM onboarding_forms JOIN products ON list_contains(declared_categories, category)
)
SELECT form_id, feature, sum(value) / max(n) AS value
FROM declared JOIN ({ITEM_FEATURES}) USING (product_id) GROUP BY form_id, feature
"""

ONBOARDING_RECOMMEND = f"""
WITH tastes AS ({ONBOARDING_PROFILES}),
taste_sizes AS (SELECT form_id, sum(value * value) AS taste_squares FROM tastes GROUP BY form_id), dots AS (
    SELECT form_id, product_id, sum(tastes.value * features.value) AS dot
    FROM tastes JOIN ({ITEM_FEATURES}) features USING (feature) GROUP BY ALL
), scored AS (
    SELECT form_id, product_id, coalesce(top_k, 10) AS k,
        CASE WHEN taste_squares IS NULL THEN 'popular' ELSE 'onboarding' END AS route,
        round(CASE WHEN route = 'onboarding' THEN coalesce(dot / sqrt(squares * taste_squares), 0)
            WHEN isfinite(popularity) THEN popularity END, 9) AS score,
        route = 'popular' OR coalesce(
            (coalesce(brand_pref, '') = '' OR brand = brand_pref)
            AND (coalesce(max_price, 0) = 0 OR (price <= max_price AND NOT isnan(max_price))), false
        ) AS passes
    FROM onboarding_forms CROSS JOIN products JOIN ({PRODUCT_SIZES}) USING (product_id)
    LEFT JOIN taste_sizes USING (form_id) LEFT JOIN dots USING (form_id, product_id)
), candidates AS (FROM scored QUALIFY passes OR NOT bool_or(passes) OVER (PARTITION BY form_id))
SELECT form_id, row_number() OVER (PARTITION BY form_id ORDER BY score DESC NULLS LAST, product_id)::INT AS rank,
    product_id, score, route
FROM candidates QUALIFY rank <= k
"""

WELCOME_LISTS = f"""
SELECT form_id, rank, route, {_PRODUCT_DETAIL_COLUMNS}, score FROM ({ONBOARDING_RECOMMEND}) JOIN products USING (product_id)
"""

ROUTE_REQUESTS = f"""
WITH keyed AS (
    SELECT request_id, user_id, categories, greatest(coalesce(top_k, 8), 0) AS k,
        CASE WHEN model_key IN ('cb', 'ucf', 'icf', 'svd', 'nmf', 'ncf') THEN model_key ELSE 'hybrid' END AS model_key
    FROM rec_requests
)
SELECT request_id, model_key, k, CASE
    WHEN user_id <> '' AND EXISTS (
        SELECT 1 FROM interactions WHERE interactions.user_id = keyed.user_id AND {VALID}
            AND (model_key <> 'cb' OR product_id IN (SELECT product_id FROM products))
    ) THEN 'personal'
    WHEN EXISTS (SELECT 1 FROM products WHERE list_contains(categories, category)) THEN 'onboarding'
    ELSE 'popular' END AS route
FROM keyed
"""

REQUEST_FILTERS = """
(coalesce(len(categories), 0) = 0 OR list_contains(categories, category))
AND (coalesce(len(preferred_brands), 0) = 0 OR list_contains(preferred_brands, brand))
AND (min_price IS NULL OR (price >= min_price AND NOT isnan(price)))
AND (max_price IS NULL OR (price <= max_price AND NOT isnan(max_price)))
"""

FILTER_RECOMMENDATIONS = f"""
WITH passing AS (
    SELECT request_id, ranker, rank AS place, coalesce(top_k, 8) AS k, {_PRODUCT_DETAIL_COLUMNS}, score
    FROM rec_requests JOIN ({_RANKINGS}) USING (user_id) JOIN products USING (product_id)
    WHERE rank <= 5::BIGINT * coalesce(top_k, 8) AND {REQUEST_FILTERS}
)
SELECT request_id, ranker, row_number() OVER (PARTITION BY request_id, ranker ORDER BY place)::INT AS rank,
    {_PRODUCT_DETAIL_COLUMNS}, score
FROM passing QUALIFY rank <= k
"""
