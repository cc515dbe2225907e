"""Hierarchical k-means for any number of vectors, with centers fitted on bounded samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from shelfrank.functions.hashing import DEFAULT_SEED, hash_bucket, uniform
from shelfrank.kernels.arrays import to_numpy
from shelfrank.kernels.codes import PointExtractor
from shelfrank.operators.relational import skew_safe_join
from shelfrank.operators.tiles import apply_per_tile, count_chunks
from shelfrank.session import materialize

# Maximum sample size for fitting one set of centers. Every vector is then assigned, so searches can stay exact.
CENTER_SAMPLE = 20_000

# Maximum branching factor. If more clusters are needed, each one is split again at the next level.
_CLUSTERS_PER_LEVEL = 1_024
_K_MEANS_ITERATIONS = 5


def sample_farthest_points(points: np.ndarray, n: int) -> list[int]:
    """Return the indices of ``n`` points, each the farthest from the origin and the points already selected."""
    min_sq_distances = (points**2).sum(axis=1)
    indices = []
    for _ in range(n):
        indices.append(int(min_sq_distances.argmax()))
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - points[indices[-1]]) ** 2).sum(axis=1)
        )
    return indices


def _nearest_centers(centers: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.argmax(2 * points @ centers.T - (centers**2).sum(axis=1), axis=1)


def _k_means(points: np.ndarray, n: int) -> np.ndarray:
    centers = points[
        sample_farthest_points(points.round(6), min(n, _CLUSTERS_PER_LEVEL))
    ]
    for _ in range(_K_MEANS_ITERATIONS):
        labels = _nearest_centers(centers, points)
        for label in np.unique(labels):
            centers[label] = points[labels == label].mean(axis=0)
    return centers


def _subdivide_clusters(
    clustered: DataFrame, n_rows: int, cluster_size: int, as_points: PointExtractor
) -> DataFrame:
    """Split each cluster using its own centers, which stay on the executors. A cluster may span many tasks."""

    def fit_centers(sample: pa.Table) -> pa.Table:
        n_subclusters = count_chunks(sample["count"][0].as_py(), cluster_size)
        centers = _k_means(
            as_points(sample.sort_by("draw")[:CENTER_SAMPLE]), n_subclusters
        )
        return pa.table(
            {
                "cluster": sample["cluster"][:1],
                "centers": [centers.astype(float).tobytes()],
            }
        )

    def assign_subclusters(rows: pa.Table, fitted: pa.Table) -> Iterator[dict]:
        if len(rows):
            points = as_points(rows)
            cluster_ids = to_numpy(rows["cluster"]) * _CLUSTERS_PER_LEVEL
            for centers in fitted["centers"].to_pylist():
                cluster_ids += _nearest_centers(
                    np.frombuffer(centers).reshape(-1, points.shape[1]), points
                )
            yield dict(zip(rows.column_names, rows.columns)) | {"cluster": cluster_ids}

    sizes = materialize(clustered.groupBy("cluster").count())
    sizes = sizes.withColumn("n_tiles", ceil(col("count") / CENTER_SAMPLE))
    with_sizes = skew_safe_join(clustered, sizes, "cluster")
    samples = with_sizes.filter(col("draw") * col("count") < CENTER_SAMPLE).groupBy(
        "cluster"
    )
    fitted = samples.applyInArrow(fit_centers, "cluster bigint, centers binary").join(
        sizes, "cluster"
    )
    salted_inputs = {
        "rows": with_sizes.select(
            *clustered.columns, hash_bucket(col("n_tiles"), "target_id").alias("part")
        ),
        "fitted": fitted.withColumn("part", explode(expr("sequence(0, n_tiles - 1)"))),
    }
    tiled_inputs = {
        name: df.withColumn("tile", xxhash64("cluster", "part")).drop("part")
        for name, df in salted_inputs.items()
    }
    schema = ", ".join(map(" ".join, clustered.dtypes))
    return materialize(
        apply_per_tile(
            assign_subclusters,
            schema,
            count_chunks(n_rows, CENTER_SAMPLE),
            **tiled_inputs,
        )
    )


def with_clusters(
    rows: DataFrame, n_rows: int, cluster_size: int, as_points: PointExtractor
) -> DataFrame:
    """Add a ``cluster`` to rows that have a target_id and materialize them. Clusters average ``cluster_size`` rows."""
    n_clusters = count_chunks(n_rows, cluster_size)
    if n_clusters == 1:
        return materialize(rows.withColumn("cluster", lit(0).cast("bigint")))
    with_sample_key = rows.withColumn(
        "draw", uniform(DEFAULT_SEED, "cells", "target_id")
    )
    sample = (
        with_sample_key.filter(col("draw") * n_rows < CENTER_SAMPLE)
        .orderBy("draw")
        .limit(CENTER_SAMPLE)
        .toArrow()
    )
    centers = _k_means(as_points(sample), n_clusters)

    @arrow_udf("bigint")
    def assign_cluster(batch: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centers(centers, as_points(pa.Table.from_struct_array(batch)))
        )

    clustered = materialize(
        with_sample_key.withColumn("cluster", assign_cluster(struct(*rows.columns)))
    )
    while (n_clusters := count_chunks(n_clusters, _CLUSTERS_PER_LEVEL)) > 1:
        clustered = _subdivide_clusters(clustered, n_rows, cluster_size, as_points)
    return clustered.drop("draw")
