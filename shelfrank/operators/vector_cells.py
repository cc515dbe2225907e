"""Partition dense vectors into cells of near neighbours, with an upper bound on the scores within each cell."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor

from shelfrank.functions.numeric import dot
from shelfrank.kernels import measures
from shelfrank.kernels.arrays import lists_to_matrix
from shelfrank.kernels.measures import (
    BOUND_MARGIN,
    MEASURE_TRANSFORMS,
    Measure,
    dense_points,
    unit,
)
from shelfrank.kernels.selection import Scoring
from shelfrank.operators.clustering import sample_farthest_points, with_clusters
from shelfrank.operators.ordering import with_group_position
from shelfrank.operators.tile_search import Cells, cut_into_cells
from shelfrank.operators.tiles import count_chunks, type_of
from shelfrank.session import materialize

# A query ranks each cell by its maximum score over this many members, chosen by farthest-point sampling.
_REPRESENTATIVES_PER_CELL = 16

# Every query is scored against the largest-norm vectors. Their count is this factor times sqrt(number of vectors).
_LEADERS_PER_ROOT = 32

RowMap = Callable[[np.ndarray], np.ndarray]


def summarize_cells(
    members: DataFrame, summary_fn: Callable[[np.ndarray], dict], columns: Sequence[str]
) -> DataFrame:
    """Return one row per cell with its minimum ``target_id`` and the arrays ``summary_fn`` computes from its vectors."""

    def summarize(cell: pa.Table) -> pa.Table:
        cell = cell.take(pc.sort_indices(cell["target_id"]))
        arrays = {
            name: [values.ravel()]
            for name, values in summary_fn(lists_to_matrix(cell["vector"])).items()
        }
        return pa.table(
            {"cell": cell["cell"][:1], "target_id": cell["target_id"][:1], **arrays}
        )

    fields = [
        "cell bigint",
        f"target_id {type_of(members, 'target_id')}",
        *(f"{name} array<double>" for name in columns),
    ]
    grouped = members.select("cell", "target_id", "vector").groupBy("cell")
    return materialize(grouped.applyInArrow(summarize, ", ".join(fields)))


def _shape(place: RowMap, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Compute a cell's bounding box, bounding sphere and representative vectors."""
    points = place(vectors)
    center = points.mean(axis=0)
    radius = np.linalg.norm(points - center, axis=1).max(keepdims=True)
    sample = vectors[sample_farthest_points(points, _REPRESENTATIVES_PER_CELL)]
    return {
        "low": points.min(axis=0),
        "high": points.max(axis=0),
        "center": center,
        "radius": radius,
        "envoys": sample,
    }


def _dot_bound(
    points: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    center: np.ndarray,
    radius: np.ndarray,
):
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    box_bound = np.maximum(points, 0) @ high.T + np.minimum(points, 0) @ low.T
    margin = BOUND_MARGIN * norms * (np.linalg.norm(center, axis=1) + radius.T)
    return np.minimum(box_bound, points @ center.T + norms * radius.T) + margin


def _euclidean_bound(
    points: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    center: np.ndarray,
    radius: np.ndarray,
):
    squared_norm_sums = (1 - BOUND_MARGIN) * np.add.outer(
        (points**2).sum(axis=1), (center**2).sum(axis=1)
    )
    distances = np.sqrt(np.maximum(squared_norm_sums - 2 * points @ center.T, 0))
    return 1 / (1 + np.maximum(distances - radius.T, 0)) + BOUND_MARGIN


def _jaccard_bound(
    points: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    center: np.ndarray,
    radius: np.ndarray,
):
    """Bound Jaccard similarity from above: intersect with elements in any member, and union with those in all members."""
    min_union_size = points.sum(axis=1, keepdims=True) + (1 - points) @ low.T
    return points @ high.T / np.maximum(min_union_size, 1) + BOUND_MARGIN


def _upper_bound_scorer(
    place: RowMap,
    bound: Callable[..., np.ndarray],
    queries: pa.Table,
    cells: pa.Table,
    _: None,
) -> Scoring:
    points = place(lists_to_matrix(queries["vector"]))
    cell_stats = [
        lists_to_matrix(cells[name]) for name in ("low", "high", "center", "radius")
    ]
    return Scoring(lambda chunk: bound(points[chunk], *cell_stats))


def _representative_scorer(
    measure: Measure, queries: pa.Table, cells: pa.Table, _: None
) -> Scoring:
    vectors = lists_to_matrix(queries["vector"])
    score_fn = measure(
        lists_to_matrix(cells["envoys"]).reshape(-1, vectors.shape[1]), 0
    )
    return Scoring(
        lambda chunk: score_fn(vectors[chunk])
        .reshape(len(chunk), len(cells), _REPRESENTATIVES_PER_CELL)
        .max(axis=2)
    )


@dataclass(frozen=True)
class Geometry:
    """A measure and its upper bound. ``place`` transforms vectors for ``bound``; clustering also applies ``flatten``."""

    measure: Measure
    bound: Callable[..., np.ndarray]
    place: RowMap = np.asarray
    flatten: RowMap = np.asarray

    def cells(self, targets: DataFrame, cell_size: int) -> Cells:
        """Cluster (target_id, vector) rows and split each cluster into cells by descending norm."""
        place, flatten = self.place, self.flatten
        clustered = with_clusters(
            targets,
            targets.count(),
            cell_size,
            lambda rows: flatten(place(dense_points(rows))),
        )
        clustered = clustered.withColumn("squares", F.round(dot("vector", "vector"), 9))
        ranked = with_group_position(
            clustered, ["cluster"], [desc("squares"), "target_id"]
        )
        n_clusters = clustered.agg(F.max("cluster") + 1).scalar()
        cell_id = floor(col("position") / cell_size) * n_clusters + col("cluster")
        return self.summarized(
            materialize(ranked.select("target_id", "vector", cell_id.alias("cell")))
        )

    def summarized(self, members: DataFrame) -> Cells:
        """Build ``Cells``, including summaries and scorers, from (target_id, vector, cell) rows."""
        summaries = summarize_cells(
            members,
            partial(_shape, self.place),
            ["low", "high", "center", "radius", "envoys"],
        )
        return Cells(
            members,
            summaries,
            partial(_upper_bound_scorer, self.place, self.bound),
            partial(_representative_scorer, self.measure),
        )


GEOMETRIES = {
    "dot": Geometry(measures.dot_product, _dot_bound, flatten=unit),
    "cosine": Geometry(measures.cosine, _dot_bound, MEASURE_TRANSFORMS["cosine"]),
    "pearson": Geometry(measures.pearson, _dot_bound, MEASURE_TRANSFORMS["pearson"]),
    "euclidean": Geometry(measures.euclidean, _euclidean_bound),
    "jaccard": Geometry(
        measures.jaccard, _jaccard_bound, MEASURE_TRANSFORMS["jaccard"]
    ),
}


def cells_by_length(targets: DataFrame, cell_size: int) -> Cells:
    """Build cells by descending norm, for inner product search when norms vary widely (Teflioudi et al., 2015).

    A product's latent factors grow with its ratings. Clustering by direction would put large-norm vectors in every
    cluster, so none could be pruned. Scoring them first gives top-k thresholds that small-norm vectors cannot reach.
    """
    with_norms = targets.withColumn("squares", F.round(dot("vector", "vector"), 9))
    members = cut_into_cells(with_norms, [desc("squares")], cell_size).drop("squares")
    cells = GEOMETRIES["dot"].summarized(members)
    n_leading = count_chunks(
        _LEADERS_PER_ROOT * math.isqrt(cells.n_cells * cell_size), cell_size
    )
    return replace(cells, n_leading=min(n_leading, count_chunks(cells.n_cells, 8)))
