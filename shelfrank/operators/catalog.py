"""Catalog feature vectors and top-k similarity search over them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    lit,
    size,
    sqrt,
    struct,
    when,
)

from shelfrank.kernels import attributes
from shelfrank.kernels.selection import Scorer
from shelfrank.operators.asks import TopKRequests
from shelfrank.operators.features import with_feature_vectors
from shelfrank.operators.relational import skew_safe_join
from shelfrank.operators.tile_search import Cells, TileSearch, cut_into_cells
from shelfrank.operators.tiles import type_of
from shelfrank.session import (
    TaskSizes,
    lasting_tables,
    materialize,
    materialize_and_measure,
)

# Similarity metrics that support pruning, each mapped to its scorer and upper-bound function.
_PRUNABLE_METRICS = {
    "cosine": (attributes.feature_cosine, attributes.cosine_ceiling),
    "jaccard": (attributes.feature_jaccard, attributes.jaccard_ceiling),
}
ATTRIBUTE_METRICS = tuple(_PRUNABLE_METRICS)


@dataclass(frozen=True)
class Profiles:
    """Sparse vectors in long format, since a vector may span the whole vocabulary and not fit in one row.

    ``entries`` holds (vector_id, feature, value). ``sizes`` holds each vector's L2 norm (``length``) and
    feature count (``size``). ``widest`` is the maximum feature count.
    """

    entries: DataFrame
    sizes: DataFrame
    widest: int

    @classmethod
    def of(cls, entries: DataFrame) -> Profiles:
        """Materialize (vector_id, feature, value) rows. A row with a null feature represents an empty vector."""
        entries = materialize(entries)
        norm = coalesce(sqrt(F.sum(col("value") * col("value"))), lit(0.0))
        sizes = entries.groupBy("vector_id").agg(
            norm.alias("length"), count("feature").alias("size")
        )
        sizes, stats = materialize_and_measure(sizes, widest=F.max("size"))
        return cls(entries.filter(col("feature").isNotNull()), sizes, stats.widest)


def _attribute_cells(ceiling: Scorer, targets: DataFrame, cell_size: int) -> Cells:
    """Partition the targets into cells, sorting by features to co-locate categories, brands and tag sets.

    Each cell's summary holds the maximum and mean of every feature over its products' unit vectors.
    """
    members = cut_into_cells(targets, ["features"], cell_size)
    normalized_value = col("value") / col("length")
    feature_stats = (
        members.select("cell", "length", inline("features"))
        .groupBy("cell", "feature")
        .agg(
            F.max(normalized_value).alias("value"),
            F.sum(normalized_value).alias("total"),
        )
    )
    cell_stats = members.groupBy("cell").agg(
        *(F.min(column).alias(column) for column in ("target_id", "shelf", "price")),
        F.min(size("features")).alias("min_size"),
        F.max(size("features")).alias("max_size"),
        count("*").alias("n_members"),
    )
    entry = struct("feature", "value", (col("total") / col("n_members")).alias("mean"))
    features = collect_list(when(col("feature").isNotNull(), entry)).alias("features")
    summaries = (
        cell_stats.join(feature_stats, "cell", "left")
        .groupBy(*cell_stats.columns)
        .agg(features)
    )
    return Cells(members, materialize(summaries), ceiling, attributes.cell_affinity)


@dataclass(frozen=True)
class Catalog:
    """Products with their ``features`` and L2 norm (``length``), materialized for repeated searches."""

    vectors: DataFrame
    n_products: int

    @classmethod
    def of(cls, products: DataFrame | Catalog) -> Catalog:
        if isinstance(products, Catalog):
            return products
        # A catalog is small on disk but expensive to process per row, so repartition before building features.
        vectors = with_feature_vectors(
            products.drop("product_name").repartition("product_id"), scaled_by=products
        )
        materialized, stats = materialize_and_measure(
            vectors.drop("tags"), n_products=count("*")
        )
        return cls(materialized, stats.n_products)

    @cached_property
    def _targets(self) -> DataFrame:
        shelf = concat_ws("/", "category", "brand").alias("shelf")
        return self.vectors.select(
            col("product_id").alias("target_id"), "features", "length", shelf, "price"
        )

    @cached_property
    def _cells(self) -> Callable[[Scorer, DataFrame, int], Cells]:
        """Return a memoized cell builder. Cells are a sorted copy of the catalog, so all searches share them."""
        return cache(lasting_tables()(_attribute_cells))

    def search(self, asks: TopKRequests, metric: str) -> TileSearch:
        """Build a search for requests that have sparse ``features`` along with their ``length`` and ``size``."""
        scorer, upper_bound = _PRUNABLE_METRICS[metric]
        return TileSearch(
            asks,
            self._targets,
            self.n_products,
            {metric: scorer},
            index=partial(self._cells, upper_bound),
        )

    def search_by_profile(
        self, asks: TopKRequests, profiles: Profiles, metric: str
    ) -> TileSearch:
        """Build a search that looks up profiles by ``vector_id``. Only very wide profiles stay in long format."""
        narrow_entries = profiles.entries
        wide_entries = None
        max_features = TaskSizes.of(self.vectors.sparkSession).long_row
        if profiles.widest > max_features:
            wide = profiles.sizes.filter(col("size") > max_features)
            narrow_entries, wide_entries = (
                skew_safe_join(profiles.entries, wide, "vector_id", how)
                for how in ("left_anti", "left_semi")
            )
        requested = narrow_entries.join(asks.rows, "vector_id", "left_semi")
        feature_arrays = requested.groupBy("vector_id").agg(
            collect_list(struct("feature", "value")).alias("features")
        )
        queries = skew_safe_join(
            asks.rows,
            profiles.sizes.join(feature_arrays, "vector_id", "left"),
            "vector_id",
        )
        return replace(
            self.search(replace(asks, rows=queries), metric), entries=wide_entries
        )

    def search_by_shared_profile(
        self, asks: TopKRequests, profiles: Profiles, metric: str
    ) -> TileSearch:
        """Like ``search_by_profile``, but send each shared profile once per tile instead of once per request.

        This needs extra joins, which are not worthwhile if one copy per request still fits in a single tile.
        """
        if (
            asks.n_queries * profiles.widest
            <= TaskSizes.of(self.vectors.sparkSession).tile_entries
        ):
            return self.search_by_profile(asks, profiles, metric)
        null_features = lit(None).cast(type_of(self.vectors, "features"))
        queries = skew_safe_join(asks.rows, profiles.sizes, "vector_id").withColumn(
            "features", null_features
        )
        return replace(
            self.search(replace(asks, rows=queries), metric), entries=profiles.entries
        )
