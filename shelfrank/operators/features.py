"""Sparse product feature vectors: category, brand and tag indicators, plus min-max scaled price and rating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline_outer,
    lit,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from shelfrank.functions.numeric import EPSILON, dot, finite_or_null, min_max_scale
from shelfrank.operators.ordering import with_position
from shelfrank.operators.relational import skew_safe_join

# Feature name prefix for each family of indicator features, in vocabulary order.
PREFIXES = {"category": "cat_", "brand": "brand_", "tag": "tag_"}

# Source column for each scaled numeric feature, in vocabulary order.
NUMERIC_FEATURES = {"price_norm": "price", "avg_rating_norm": "avg_rating"}


def _entry(feature: Column, value: Column) -> Column:
    return struct(feature.alias("feature"), value.alias("value"))


def indicator_name(family: str, level: Column | str) -> Column:
    """Return the feature name for a category, brand or tag, or null if ``level`` is null."""
    return concat(lit(PREFIXES[family]), level)


def one_hot_features() -> Column:
    """Return one-hot entries for a product's category and brand."""
    return array(
        *(
            _entry(indicator_name(family, family), lit(1.0))
            for family in ("category", "brand")
        )
    )


def tag_features() -> Column:
    """Return one entry per distinct, non-empty tag in the pipe-delimited ``tags`` column."""
    tags = array_remove(split(coalesce("tags", lit("")), r"\|"), "")
    return transform(
        sort_array(array_distinct(tags)),
        lambda tag: _entry(indicator_name("tag", tag), lit(1.0)),
    )


def minmax_features(products: DataFrame) -> Column:
    """Min-max scale price and rating. The ranges of the catalog's finite values are collected once."""
    values = {
        feature: finite_or_null(column) for feature, column in NUMERIC_FEATURES.items()
    }
    ranges = products.agg(
        *(array(F.min(value), F.max(value)) for value in values.values())
    ).first()
    return array(
        *(
            _entry(
                lit(feature),
                min_max_scale(value, lit(low or 0.0), lit(high or 0.0), EPSILON),
            )
            for (feature, value), (low, high) in zip(values.items(), ranges)
        )
    )


def with_feature_vectors(
    products: DataFrame, scaled_by: DataFrame | None = None
) -> DataFrame:
    """Add ``features``, an array of the product's non-zero (feature, value) entries, and its L2 norm, ``length``.

    Numeric features are scaled using the ranges in the ``scaled_by`` catalog, which defaults to ``products``.
    """
    numeric = minmax_features(products if scaled_by is None else scaled_by)
    entries = concat(one_hot_features(), tag_features(), numeric)
    nonzero_entries = F.filter(
        entries, lambda entry: entry["feature"].isNotNull() & (entry["value"] != 0)
    )
    norm = sqrt(dot("features.value", "features.value"))
    return products.withColumn("features", nonzero_entries).withColumn("length", norm)


def item_features(products: DataFrame) -> DataFrame:
    """Return the feature vectors in long format: (product_id, feature, value)."""
    entries = with_feature_vectors(products).select(
        "product_id", inline_outer("features")
    )
    return entries.filter(col("feature").isNotNull())


def feature_vocabulary(features: DataFrame) -> DataFrame:
    """Return every feature with its family, index and product count. Numeric features are always included."""
    numeric = features.sparkSession.range(1).select(
        explode(lit(list(NUMERIC_FEATURES))).alias("feature")
    )
    name = col("feature")
    family = coalesce(
        *(when(name.startswith(prefix), key) for key, prefix in PREFIXES.items()),
        lit("numeric"),
    )
    ordered_prefixes = [*PREFIXES.values(), *NUMERIC_FEATURES]
    sort_key = coalesce(
        *(
            when(name.startswith(prefix), index)
            for index, prefix in enumerate(ordered_prefixes)
        )
    )
    feature_counts = (
        features.unionByName(numeric, allowMissingColumns=True)
        .groupBy("feature")
        .agg(count("product_id").alias("n_products"))
        .withColumn("family", family)
    )
    indexed = with_position(feature_counts, [sort_key, "feature"])
    family_sizes = indexed.groupBy("family").agg(count("*").alias("family_size"))
    return skew_safe_join(indexed, family_sizes, "family").select(
        "feature",
        "family",
        col("position").alias("feature_index"),
        "n_products",
        "family_size",
    )
