"""Local join for one tile: compares the vectors that share a hub in the neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.kernels.arrays import lists_to_matrix, batch_indices, index_of, to_numpy
from shelfrank.kernels.measures import MEASURE_TRANSFORMS
from shelfrank.kernels.selection import (
    ROUNDING_MARGIN,
    top_k_per_row,
    kth_best_lower_bound,
    round_scores,
)

_CANDIDATE_BATCH_SIZE = 500_000
_SCORES_AT_ONCE = 200_000
_PAIR_BATCH_SIZE = 4_096
_THRESHOLD_MARGIN = 1e-7

# In hubs larger than this multiple of the graph width, each vector emits only its approximate top candidates.
_LARGE_HUB = 8


class LocalJoin:
    """Local join for one tile and measure. ``bars`` holds each vector's threshold: its last neighbour's score."""

    def __init__(self, measure: str, vectors: np.ndarray, bars: np.ndarray, width: int):
        self._measure = measure
        self._points = MEASURE_TRANSFORMS[measure](vectors)
        self._squares = (self._points**2).sum(axis=1)
        self._bars = bars - _THRESHOLD_MARGIN
        self._widths = np.full(len(vectors), width)

    def _scores(
        self, dots: np.ndarray, query_sq_norms: np.ndarray, target_sq_norms: np.ndarray
    ) -> np.ndarray:
        """Compute similarity scores from the pairs' dot products and squared norms."""
        if self._measure == "euclidean":
            return 1 / (
                1 + np.sqrt(np.maximum(query_sq_norms + target_sq_norms - 2 * dots, 0))
            )
        return (
            dots / np.maximum(query_sq_norms + target_sq_norms - dots, 1)
            if self._measure == "jaccard"
            else dots
        )

    def _proposals(
        self, members: np.ndarray, n_new: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs, each encoded as a single integer, and their scores.

        The hub's first ``n_new`` members are compared with all members; the remaining pairs were compared earlier.
        """
        points = self._points[members]
        sq_norms = self._squares[members]
        if self._measure == "euclidean":
            # Center on a nearby point to avoid precision loss in the expanded distance formula.
            points = points - points[0]
            sq_norms = np.einsum("ij,ij->i", points, points)
        for batch in batch_indices(n_new, max(1, _SCORES_AT_ONCE // len(members))):
            scores = self._scores(
                points[batch] @ points.T, sq_norms[batch, None], sq_norms
            )
            thresholds = self._bars[members[batch]]
            if len(batch) and len(members) > _LARGE_HUB * self._widths[0]:
                thresholds = np.maximum(
                    thresholds,
                    kth_best_lower_bound(scores, self._widths[: len(batch)])
                    - ROUNDING_MARGIN,
                )
            yield self._reaching(members[batch], members, scores, thresholds)
            yield self._reaching(
                members[n_new:],
                members[batch],
                scores[:, n_new:].T,
                self._bars[members[n_new:]],
            )

    def _reaching(
        self,
        query_idx: np.ndarray,
        target_idx: np.ndarray,
        scores: np.ndarray,
        bars: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        rows, columns = np.divmod(
            np.flatnonzero(scores >= bars[:, None]), len(target_idx)
        )
        return (
            query_idx[rows] * len(self._points) + target_idx[columns],
            scores[rows, columns],
        )

    def _thinned(
        self, candidates: list[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate candidates and keep each vector's top k. A full list raises its threshold for later hubs."""
        pairs, scores = map(np.concatenate, zip(*candidates))
        pairs, first_idx = np.unique(pairs, return_index=True)
        (query_idx, target_idx), scores = np.divmod(
            pairs, len(self._points)
        ), round_scores(scores[first_idx])
        top_idx, ranks = top_k_per_row(query_idx, target_idx, scores, self._widths)
        kth_idx = top_idx[ranks == self._widths[0]]
        self._bars[query_idx[kth_idx]] = scores[kth_idx] - _THRESHOLD_MARGIN
        return pairs[top_idx], scores[top_idx]

    def best(
        self, hubs: np.ndarray, members: np.ndarray, fresh: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (query index, target index, exact score) for each vector's top candidates.

        Candidates must share a hub with the vector and meet its score threshold.
        """
        entries, inverse_idx = np.unique(
            hubs * len(self._points) + members, return_inverse=True
        )
        (hubs, members), fresh = (
            np.divmod(entries, len(self._points)),
            np.bincount(inverse_idx, fresh) > 0,
        )
        starts = np.flatnonzero(np.diff(hubs, prepend=-1))
        groups = zip(
            np.split(members[np.lexsort((~fresh, hubs))], starts[1:]),
            np.add.reduceat(fresh, starts),
        )
        candidates, n_buffered = [], 0
        for group in groups:
            for candidate_batch in self._proposals(*group):
                candidates.append(candidate_batch)
                n_buffered += len(candidate_batch[0])
                if n_buffered > max(_CANDIDATE_BATCH_SIZE, len(candidates[0][0])):
                    candidates = [self._thinned(candidates)]
                    n_buffered = 0
        query_idx, target_idx = np.divmod(
            self._thinned(candidates)[0], len(self._points)
        )
        batches = batch_indices(len(query_idx), _PAIR_BATCH_SIZE)
        return (
            query_idx,
            target_idx,
            np.concatenate(
                [
                    self._true_scores(query_idx[batch], target_idx[batch])
                    for batch in batches
                ]
            ),
        )

    def _true_scores(self, query_idx: np.ndarray, target_idx: np.ndarray) -> np.ndarray:
        queries = self._points[query_idx]
        targets = self._points[target_idx]
        if self._measure == "euclidean":
            return round_scores(1 / (1 + np.linalg.norm(queries - targets, axis=1)))
        return round_scores(
            self._scores(
                np.einsum("ij,ij->i", queries, targets),
                self._squares[query_idx],
                self._squares[target_idx],
            )
        )


def join_tile(
    width: int, members: pa.Table, vectors: pa.Table, bars: pa.Table
) -> Iterator[dict]:
    """Yield candidate edges from a tile's hubs for each measure, with at most ``width`` edges per vector."""
    vectors = vectors.sort_by("query_id")
    ids = vectors["query_id"].combine_chunks()
    matrix = lists_to_matrix(vectors["vector"])
    for measure in members["measure"].unique().to_pylist():
        member_rows, threshold_rows = (
            table.filter(pc.equal(table["measure"], measure))
            for table in (members, bars)
        )
        thresholds = np.full(len(ids), -np.inf)
        thresholds[index_of(threshold_rows["query_id"], ids)] = to_numpy(
            threshold_rows["score"]
        )
        memberships = (
            index_of(member_rows["hub"], member_rows["hub"]),
            index_of(member_rows["member"], ids),
            to_numpy(member_rows["fresh"]),
        )
        query_idx, target_idx, scores = LocalJoin(
            measure, matrix, thresholds, width
        ).best(*memberships)
        measure_names = pa.repeat(measure, len(scores))
        yield {
            "measure": measure_names,
            "query_id": ids.take(query_idx),
            "target_id": ids.take(target_idx),
            "score": scores,
        }
