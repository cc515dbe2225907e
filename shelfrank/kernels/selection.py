"""Top-k selection within a tile, so that each task emits only the best targets per query.

Targets are indexed in id order, and ties go to the lower index. Rounding matches ``functions.numeric.round_score``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfrank.kernels.arrays import batch_indices, index_of, to_numpy
from shelfrank.kernels.sparse import SparseRows, expand_ranges

_SCORES_AT_ONCE = 400_000
_MIN_QUERY_BATCH_SIZE = 32
_MAX_QUERY_BATCH_SIZE = 512
_REFINE_FACTOR = 4

# Scores within this margin may be equal after rounding.
ROUNDING_MARGIN = 2e-9

# The top-k candidates of a score block, as (row, column, rounded exact score).
_Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]

# Computes the exact scores of (query, column) pairs.
Refine = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Scoring:
    """Scoring functions for one tile.

    ``block`` scores the given queries against all targets, one column per target; a score of -inf excludes the pair.
    ``order`` maps each column to its target index, for scorers that reorder targets. If ``refine`` is set, ``block``
    only needs to return upper bounds.
    """

    block: Callable[[np.ndarray], np.ndarray]
    order: np.ndarray | None = None
    refine: Refine | None = None


# Takes a tile's queries, its targets and, for queries too wide for one row, their entries.
Scorer = Callable[[pa.Table, pa.Table, pa.Table | None], Scoring]


def round_scores(scores: np.ndarray) -> np.ndarray:
    return np.rint(scores * 1e9) / 1e9 + 0.0


def _top_k_mask(targets: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the scores above the k-th best, plus up to k ties with the lowest target indices."""
    threshold = np.partition(scores, -k)[-k]
    mask = scores > threshold
    tied = np.flatnonzero(scores == threshold)
    mask[tied if len(tied) <= k else tied[np.argpartition(targets[tied], k)[:k]]] = True
    return mask


def top_k_per_row(
    rows: np.ndarray, targets: np.ndarray, scores: np.ndarray, k: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each row's top ``k`` candidates. Candidates must be grouped by row."""
    sizes = np.bincount(rows, minlength=len(k))
    ends = np.cumsum(sizes)
    mask = np.ones(len(rows), dtype=bool)
    for row in np.flatnonzero(sizes > 2 * k + 64):
        row_slice = slice(ends[row] - sizes[row], ends[row])
        mask[row_slice] = _top_k_mask(targets[row_slice], scores[row_slice], k[row])
    candidates = np.flatnonzero(mask)
    candidates = candidates[
        np.lexsort((targets[candidates], -scores[candidates], rows[candidates]))
    ]
    candidate_rows, ranks = expand_ranges(np.bincount(rows[candidates]), 1)
    in_top_k = ranks <= k[candidate_rows]
    return candidates[in_top_k], ranks[in_top_k]


def kth_best_lower_bound(scores: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Return each row's k-th largest column-group maximum, a tight lower bound that is far cheaper than a full sort."""
    n_rows, n_columns = scores.shape
    n_groups = min(n_columns, max(256, 8 * int(k.max())))
    group_maxima = np.sort(
        scores[:, : n_columns - n_columns % n_groups]
        .reshape(n_rows, -1, n_groups)
        .max(axis=1)
    )
    return group_maxima[np.arange(n_rows), n_groups - np.minimum(k, n_groups)]


def _reaching(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return scores >= (thresholds - ROUNDING_MARGIN)[:, None]


def _places(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _select_by_score(
    scores: np.ndarray, targets: np.ndarray, k: np.ndarray, min_scores: np.ndarray
) -> _Candidates:
    is_candidate = _reaching(
        scores, np.maximum(kth_best_lower_bound(scores, k), min_scores)
    )
    # Ties at the threshold can span most of a row, so prune them in place.
    max_extra_candidates = len(targets) // 8
    if np.count_nonzero(is_candidate) > max_extra_candidates + 2 * k.sum():
        for row in np.flatnonzero(
            np.count_nonzero(is_candidate, axis=1) > max_extra_candidates + 2 * k
        ):
            is_candidate[row] &= _top_k_mask(targets, round_scores(scores[row]), k[row])
    rows, columns = _places(is_candidate)
    return rows, columns, round_scores(scores[rows, columns])


def select_by_bound(
    bounds: np.ndarray,
    batch: np.ndarray,
    refine: Refine,
    k: np.ndarray,
    min_scores: np.ndarray,
) -> _Candidates:
    """Return the top-k candidates in a block of upper bounds, with their exact scores. Modifies ``bounds`` in place."""

    def refine_candidates(thresholds: np.ndarray) -> _Candidates:
        rows, columns = _places(_reaching(bounds, np.maximum(thresholds, min_scores)))
        return rows, columns, round_scores(refine(batch[rows], columns))

    # Refine the highest bounds first: their exact scores set the pruning threshold for the remaining pairs.
    rows, columns, scores = refine_candidates(
        kth_best_lower_bound(bounds, _REFINE_FACTOR * k)
    )
    top_k, ranks = top_k_per_row(rows, columns, scores, k)
    kth_best = top_k[ranks == k[rows[top_k]]]
    thresholds = min_scores.copy()
    thresholds[rows[kth_best]] = scores[kth_best]
    bounds[rows, columns] = -np.inf
    rows, columns, scores = map(
        np.append, (rows, columns, scores), refine_candidates(thresholds)
    )
    row_order = np.argsort(rows, kind="stable")
    return rows[row_order], columns[row_order], scores[row_order]


def get_min_scores(queries: pa.Table) -> np.ndarray:
    """Return each query's minimum score (``floor``), defaulting to the lowest finite float."""
    defaults = np.full(len(queries), np.finfo(float).min)
    return (
        np.fmax(to_numpy(queries["floor"]), defaults)
        if "floor" in queries.column_names
        else defaults
    )


def rank_scored_tile(
    scorers: Mapping[str, Scorer],
    queries: pa.Table,
    targets: pa.Table,
    entries: pa.Table | None = None,
    hidden: pa.Table | None = None,
) -> Iterator[dict]:
    """Yield each query's top ``k`` targets per scorer, excluding ``hidden`` pairs and scores below its ``floor``."""
    if not len(queries) or not len(targets):
        return
    targets = targets.sort_by("target_id")
    query_ids = queries["query_id"].combine_chunks()
    target_ids = targets["target_id"].combine_chunks()
    k = to_numpy(queries["k"]).astype(np.int64)
    min_scores = get_min_scores(queries)
    if hidden is not None:
        hidden_indices = index_of(hidden["query_id"], query_ids), index_of(
            hidden["target_id"], target_ids
        )
        hidden_matrix = SparseRows(len(queries), *hidden_indices)
    batch_size = np.clip(
        _SCORES_AT_ONCE // len(targets), _MIN_QUERY_BATCH_SIZE, _MAX_QUERY_BATCH_SIZE
    )

    for measure, scorer in scorers.items():
        scoring = scorer(queries, targets, entries)
        column_to_target = (
            np.arange(len(targets)) if scoring.order is None else scoring.order
        )
        target_to_column = np.argsort(column_to_target)
        for batch in batch_indices(len(queries), batch_size):
            scores = scoring.block(batch)
            if hidden is not None:
                rows, hidden_targets, _ = hidden_matrix.gather(batch)
                scores[rows, target_to_column[hidden_targets]] = -np.inf
            if scoring.refine:
                rows, columns, values = select_by_bound(
                    scores, batch, scoring.refine, k[batch], min_scores[batch]
                )
            else:
                rows, columns, values = _select_by_score(
                    scores, column_to_target, k[batch], min_scores[batch]
                )
            top_k, ranks = top_k_per_row(
                rows, column_to_target[columns], values, k[batch]
            )
            meets_min_score = values[top_k] >= min_scores[batch[rows[top_k]]]
            top_k = top_k[meets_min_score]
            ranks = ranks[meets_min_score]
            query_indices = batch[rows[top_k]]
            yield {
                "measure": pa.repeat(measure, len(top_k)),
                "query_id": query_ids.take(query_indices),
                "k": k[query_indices],
                "target_id": target_ids.take(column_to_target[columns[top_k]]),
                "score": values[top_k],
                "rank": ranks,
            }
