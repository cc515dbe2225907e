"""DuckDB reference queries for the similarity jobs, using brute-force pairwise comparison."""

from shelfrank.plans.preparation_sql import (
    FEATURE_VOCABULARY,
    ITEM_FEATURES,
    RATING_MATRIX,
)

PRODUCT_SIZES = f"""
SELECT product_id, count(value) AS size, coalesce(sum(value), 0) AS total, coalesce(sum(value * value), 0) AS squares
FROM products LEFT JOIN ({ITEM_FEATURES}) USING (product_id) GROUP BY product_id
"""

_PRODUCT_PAIRS = f"""
WITH features AS ({ITEM_FEATURES}), sizes AS ({PRODUCT_SIZES}), shared AS (
    SELECT a.product_id, b.product_id AS other_id, sum(a.value * b.value) AS dot, count(*) AS n
    FROM features a JOIN features b USING (feature) GROUP BY ALL
)
SELECT a.product_id, b.product_id AS other_id, coalesce(n, 0)::INT AS n_shared,
    round(coalesce(dot / sqrt(a.squares * b.squares), 0), 9) AS cosine,
    round(coalesce(n / (a.size + b.size - n), 0), 9) AS jaccard
FROM sizes a JOIN sizes b ON a.product_id <> b.product_id
LEFT JOIN shared ON shared.product_id = a.product_id AND shared.other_id = b.product_id
"""

COSINE_SIMILAR_PRODUCTS = f"""
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY cosine DESC, other_id)::INT AS rank,
    other_id, cosine AS score
FROM ({_PRODUCT_PAIRS}) QUALIFY rank <= 10
"""

JACCARD_SIMILAR_PRODUCTS = f"""
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY jaccard DESC, other_id)::INT AS rank,
    other_id, n_shared, jaccard AS score
FROM ({_PRODUCT_PAIRS}) QUALIFY rank <= 10
"""

# Aggregates for the five similarity metrics. Each input row holds one dimension of a vector pair as x and y.
_MEASURES = """
coalesce(sum(x * y) / nullif(sqrt(sum(x * x) * sum(y * y)), 0), 0) AS cosine,
count(*) FILTER (x > 0 AND y > 0) / greatest(count(*) FILTER (x > 0 OR y > 0), 1) AS jaccard,
CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN 0 ELSE corr(x, y) END AS pearson,
1 / (1 + sqrt(sum((x - y) * (x - y)))) AS euclidean,
count(*) FILTER (x = y) / count(*) AS hamming
"""
_UNPIVOT_MEASURES = (
    "UNPIVOT (raw FOR metric IN (cosine, jaccard, pearson, euclidean, hamming))"
)

SIMILARITY_JOIN = f"""
WITH entries AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, unnest(embedding)::DOUBLE AS value FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda v: isfinite(v))) = 64
), scores AS (
    SELECT vec_id, other_id, {_MEASURES}
    FROM (SELECT a.vec_id, b.vec_id AS other_id, a.value AS x, b.value AS y FROM entries a JOIN entries b USING (place))
    GROUP BY vec_id, other_id
)
SELECT metric, vec_id,
    row_number() OVER (PARTITION BY metric, vec_id ORDER BY round(raw, 9) DESC, other_id)::INT AS rank,
    other_id, round(raw, 9) AS score
FROM scores {_UNPIVOT_MEASURES} QUALIFY rank <= 10
"""

CATEGORY_ANCHORS = """
SELECT category, product_id, product_name FROM products WHERE category IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY category ORDER BY CASE WHEN isfinite(popularity) THEN popularity END DESC NULLS LAST, product_id
) = 1
"""

SIMILAR_ITEMS = f"""
WITH dense AS (
    SELECT product_id, feature, coalesce(value, 0) AS value
    FROM products CROSS JOIN ({FEATURE_VOCABULARY}) LEFT JOIN ({ITEM_FEATURES}) USING (product_id, feature)
), anchors AS (
    SELECT category, product_id AS anchor_id FROM ({CATEGORY_ANCHORS})
), scores AS (
    SELECT category, anchor_id, product_id, {_MEASURES} FROM (
        SELECT category, anchor_id, b.product_id, a.value AS x, b.value AS y
        FROM anchors JOIN dense a ON a.product_id = anchor_id
        JOIN dense b ON b.feature = a.feature AND b.product_id <> anchor_id
    ) GROUP BY category, anchor_id, product_id
)
SELECT category, metric,
    row_number() OVER (PARTITION BY category, metric ORDER BY round(raw, 9) DESC, product_id)::INT AS rank,
    anchor_id, product_id, product_name, round(raw, 9) AS score
FROM (FROM scores {_UNPIVOT_MEASURES}) JOIN (SELECT product_id, product_name FROM products) USING (product_id)
QUALIFY rank <= 10
"""


def user_neighbors_of(ratings_relation: str) -> str:
    """Build SQL that finds each user's 20 nearest neighbors in a relation with the rating matrix schema."""
    return f"""
    WITH deviations AS (SELECT user_id, product_id, rating - user_mean AS x FROM {ratings_relation}),
    lengths AS (SELECT user_id, sqrt(sum(x * x)) AS length FROM deviations GROUP BY user_id),
    dots AS (
        SELECT a.user_id, b.user_id AS neighbor_id, sum(a.x * b.x) AS dot
        FROM deviations a JOIN deviations b ON a.product_id = b.product_id AND a.user_id <> b.user_id GROUP BY ALL
    ), all_pairs AS (
        SELECT a.user_id, b.user_id AS neighbor_id, CASE WHEN least(a.length, b.length) < 1e-9 THEN 0
            ELSE round(coalesce(dot, 0) / (a.length * b.length), 9) END AS similarity
        FROM lengths a CROSS JOIN lengths b LEFT JOIN dots ON dots.user_id = a.user_id AND dots.neighbor_id = b.user_id
    )
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, neighbor_id)::INT AS rank,
        neighbor_id, similarity
    FROM all_pairs QUALIFY rank <= 20 AND similarity <> 0
    """


USER_NEIGHBORS = user_neighbors_of(f"({RATING_MATRIX})")

ITEM_SIMILARITY = f"""
WITH scaled AS (
    SELECT user_id, product_id, rating / sqrt(sum(rating * rating) OVER (PARTITION BY product_id)) AS x
    FROM ({RATING_MATRIX})
)
SELECT a.product_id, b.product_id AS neighbor_id, sum(a.x * b.x) AS cosine, count(*) AS n_common
FROM scaled a JOIN scaled b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY ALL
"""

ITEM_NEIGHBORS = f"""
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY round(cosine, 9) DESC, neighbor_id)::INT AS rank,
    neighbor_id, round(cosine, 9) AS similarity, n_common
FROM ({ITEM_SIMILARITY}) QUALIFY rank <= 20
"""

PEARSON_SIMILAR_USERS = f"""
WITH cells AS ({RATING_MATRIX}), width AS (SELECT count(DISTINCT product_id) AS d FROM cells), moments AS (
    SELECT user_id, d, sum(rating) AS total, CASE WHEN count(*) < d OR min(rating) < max(rating)
        THEN sqrt(sum(rating * rating) - sum(rating) * sum(rating) / d) END AS spread
    FROM cells CROSS JOIN width GROUP BY user_id, d
), dots AS (
    SELECT a.user_id, b.user_id AS other_id, sum(a.rating * b.rating) AS dot
    FROM cells a JOIN cells b USING (product_id) GROUP BY ALL
), scores AS (
    SELECT a.user_id, b.user_id AS other_id,
        round(coalesce((coalesce(dot, 0) - a.total * b.total / a.d) / (a.spread * b.spread), 0), 9) AS score
    FROM moments a JOIN moments b ON a.user_id <> b.user_id
    LEFT JOIN dots ON dots.user_id = a.user_id AND dots.other_id = b.user_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, other_id)::INT AS rank, other_id, score
FROM scores QUALIFY rank <= 10
"""
