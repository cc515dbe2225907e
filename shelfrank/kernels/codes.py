"""Approximate nearest neighbor search over int8-quantized vectors, clustered into groups of cells."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.kernels.arrays import batch_indices, index_of, to_numpy
from shelfrank.kernels.measures import safe_reciprocal
from shelfrank.kernels.selection import (
    top_k_per_row,
    kth_best_lower_bound,
    round_scores,
)
from shelfrank.kernels.sparse import SparseRows, expand_ranges

CELL_SIZE = 128
GROUP_SIZE = 8_192

# Each query searches this many groups, plus one for every cell it probes.
_MIN_GROUPS = 4

_SPLIT_ITERATIONS = 4
_SCORES_AT_ONCE = 8_000_000

# Maps a table's rows to dense vectors whose query-target dot products approximate the ranking by exact score.
PointExtractor = Callable[[pa.Table], np.ndarray]

# Computes exact scores for (query, target) pairs of row indices into two tables.
PairScorer = Callable[[pa.Table, pa.Table, np.ndarray, np.ndarray], np.ndarray]


def _bisecting_k_means(
    points: np.ndarray, rows: np.ndarray, size: int
) -> list[np.ndarray]:
    """Split rows with 2-means until no cluster exceeds ``size``. Each side of a split gets at least 1/8 of the rows."""
    if len(rows) <= size:
        return [rows]
    centered = points[rows] - points[rows].mean(axis=0)
    centroids = centered[np.einsum("ij,ij->i", centered, centered).argmax()] * np.array(
        [[-1], [1]]
    )
    for _ in range(_SPLIT_ITERATIONS):
        direction = centroids[1] - centroids[0]
        margins = centered @ direction - centroids.mean(axis=0) @ direction
        split_index = np.clip(
            np.count_nonzero(margins < 0),
            len(rows) // 8 + 1,
            len(rows) - len(rows) // 8 - 1,
        )
        clusters = np.split(np.argsort(margins, kind="stable"), [split_index])
        centroids = np.array([centered[cluster].mean(axis=0) for cluster in clusters])
    return [
        leaf
        for cluster in clusters
        for leaf in _bisecting_k_means(points, rows[cluster], size)
    ]


def _shape(points: np.ndarray) -> np.ndarray:
    """Return the points' centroid and per-dimension radius (maximum absolute deviation)."""
    centroid = points.mean(axis=0)
    return np.stack([centroid, np.abs(points - centroid).max(axis=0)])


def _estimate_best_scores(queries: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """Estimate each query's best score per cell or group as its maximum over the ellipsoid given by ``shapes``."""
    return queries @ shapes[:, 0].T + np.sqrt(queries**2 @ shapes[:, 1].T ** 2)


def encode_groups(as_points: PointExtractor, targets: pa.Table) -> Iterator[dict]:
    """Yield one row per group of similar targets, quantizing each target relative to its cell's centroid and radius."""
    targets = targets.sort_by("target_id")
    points = as_points(targets).astype(np.float32)
    for group in _bisecting_k_means(points, np.arange(len(points)), GROUP_SIZE):
        cells = _bisecting_k_means(points, group, CELL_SIZE)
        members = np.concatenate(cells)
        sizes = [len(cell) for cell in cells]
        shapes = np.array([_shape(points[rows]) for rows in (group, *cells)])
        centroids, radii = np.repeat(shapes[1:], sizes, axis=0).swapaxes(0, 1)
        codes = np.rint(
            127 * (points[members] - centroids) * safe_reciprocal(radii)
        ).astype(np.int8)
        ids = pa.ListArray.from_arrays(
            [0, len(members)], targets["target_id"].take(members).combine_chunks()
        )
        yield {
            "ids": ids,
            "sizes": [sizes],
            "shapes": [shapes.tobytes()],
            "codes": [codes.tobytes()],
        }


class QuantizedTargets:
    """Search index over the quantized target groups in one tile."""

    def __init__(self, groups: pa.Table):
        groups = groups.take(pc.sort_indices(pc.list_element(groups["ids"], 0)))
        self.ids = pc.list_flatten(groups["ids"])
        self._sizes = to_numpy(pc.list_flatten(groups["sizes"]))
        self._starts, (self._cell_of, self._place_of) = np.cumsum(
            self._sizes
        ) - self._sizes, expand_ranges(self._sizes)
        self._codes = np.frombuffer(
            b"".join(groups["codes"].to_pylist()), np.int8
        ).reshape(len(self.ids), -1)
        layout = -1, 2, self._codes.shape[1]
        shapes = [
            np.frombuffer(buffer, np.float32).reshape(layout)
            for buffer in groups["shapes"].to_pylist()
        ]
        self._groups = np.array([group[0] for group in shapes])
        self._cells = np.concatenate([group[1:] for group in shapes])
        self._first_cells = np.cumsum([0, *(len(group) - 1 for group in shapes)])

    def likely_cells(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's top ``depth`` cells by estimated score, from its top-ranked groups."""
        group_ranks = np.argsort(
            np.argsort(-_estimate_best_scores(queries, self._groups))
        )
        cell_scores = np.full((len(queries), len(self._cells)), -np.inf)
        for group, (start, end) in enumerate(pairwise(self._first_cells)):
            query_rows = np.flatnonzero(group_ranks[:, group] < _MIN_GROUPS + depth)
            cell_scores[query_rows, start:end] = _estimate_best_scores(
                queries[query_rows], self._cells[start:end]
            )
        return np.argpartition(-cell_scores, min(depth, len(self._cells)) - 1)[
            :, :depth
        ]

    def _estimates(self, queries: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return approximate scores indexed by (query, probed cell, offset in cell), padded with ``-inf``."""
        scores = np.full((cells.size, CELL_SIZE), -np.inf, np.float32)
        probe_order = np.argsort(cells, axis=None)
        for probes in np.split(
            probe_order, np.flatnonzero(np.diff(cells.flat[probe_order])) + 1
        ):
            cell = cells.flat[probes[0]]
            (centroid, radius), start, size = (
                self._cells[cell],
                self._starts[cell],
                self._sizes[cell],
            )
            decoded = self._codes[start : start + size] * (radius / 127) + centroid
            scores[probes, :size] = queries[probes // cells.shape[1]] @ decoded.T
        return scores.reshape(*cells.shape, CELL_SIZE)

    def shortlists(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        n_candidates: np.ndarray,
        hidden: SparseRows,
        depth: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield top (query, target) candidates for ``rows``. Queries with too few are retried with more cells."""
        batch_size = _SCORES_AT_ONCE // max(
            min(depth, len(self._cells)) * CELL_SIZE, len(self._cells)
        )
        for indices in batch_indices(len(rows), max(batch_size, 1)):
            batch = rows[indices]
            k = n_candidates[rows[indices]]
            cells = self.likely_cells(points[batch], depth)
            scores = self._estimates(points[batch].astype(np.float32), cells)
            query_rows, excluded, _ = hidden.gather(batch)
            matches, probes = np.nonzero(
                cells[query_rows] == self._cell_of[excluded, None]
            )
            scores[query_rows[matches], probes, self._place_of[excluded[matches]]] = (
                -np.inf
            )
            flat_scores = scores.reshape(len(batch), -1)
            thresholds = np.maximum(
                kth_best_lower_bound(flat_scores, k), np.finfo(np.float32).min
            )
            query_rows, probes, offsets = np.unravel_index(
                np.flatnonzero(flat_scores >= thresholds[:, None]), scores.shape
            )
            targets = self._starts[cells[query_rows, probes]] + offsets
            top_k, _ = top_k_per_row(
                query_rows, targets, scores[query_rows, probes, offsets], k
            )
            needs_retry = (np.bincount(query_rows[top_k], minlength=len(batch)) < k) & (
                depth < len(self._cells)
            )
            top_k = top_k[~needs_retry[query_rows[top_k]]]
            yield batch[query_rows[top_k]], targets[top_k]
            if needs_retry.any():
                yield from self.shortlists(
                    points, batch[needs_retry], n_candidates, hidden, 4 * depth
                )


def shortlist_tile(
    as_points: PointExtractor,
    depths: Sequence[int],
    queries: pa.Table,
    groups: pa.Table,
    hidden: pa.Table | None = None,
) -> Iterator[dict]:
    """Yield up to ``2 * k`` candidates per query and depth, oversampling to compensate for approximation error."""
    if not len(queries) or not len(groups):
        return
    index = QuantizedTargets(groups)
    points = as_points(queries)
    query_ids = queries["query_id"].combine_chunks()
    excluded_pairs = np.empty((2, 0), np.int64)
    if hidden is not None:
        excluded_pairs = index_of(hidden["query_id"], query_ids), index_of(
            hidden["hidden_id"], index.ids
        )
    exclusions = SparseRows(len(queries), *excluded_pairs)
    n_candidates = 2 * to_numpy(queries["k"]).astype(np.int64)
    for depth in depths:
        for query_rows, targets in index.shortlists(
            points, np.arange(len(queries)), n_candidates, exclusions, depth
        ):
            pairs = {
                "query_id": query_ids.take(query_rows),
                "target_id": index.ids.take(targets),
            }
            yield pairs | {"depth": np.full(len(query_rows), depth)}


def rescore_tile(
    pair_scores: PairScorer, queries: pa.Table, targets: pa.Table, pairs: pa.Table
) -> Iterator[dict]:
    """Rerank candidates by exact score and keep the top ``k`` per query and depth."""
    if not len(pairs):
        return
    targets = targets.sort_by("target_id")
    depths = np.unique(to_numpy(pairs["depth"]), return_inverse=True)[1]
    rows = index_of(pairs["query_id"], queries["query_id"])
    columns = index_of(pairs["target_id"], targets["target_id"])
    group_keys = rows * (depths.max() + 1) + depths
    k = to_numpy(queries["k"]).astype(np.int64)
    order = np.argsort(group_keys)
    scores = round_scores(pair_scores(queries, targets, rows[order], columns[order]))
    top_k, ranks = top_k_per_row(
        group_keys[order], columns[order], scores, np.repeat(k, depths.max() + 1)
    )
    top_pairs = dict(zip(pairs.column_names, pairs.take(order[top_k]).columns))
    yield top_pairs | {
        "k": k[rows[order[top_k]]],
        "score": scores[top_k],
        "rank": ranks,
    }


def in_one_pass(
    shortlist: Callable, rescore: Callable, targets: pa.Table, **parts: pa.Table
) -> Iterator[dict]:
    """Generate and rerank candidates in one pass, for a tile that has both full-precision and quantized vectors."""
    if candidates := [pa.table(batch) for batch in shortlist(**parts)]:
        yield from rescore(parts["queries"], targets, pa.concat_tables(candidates))
