"""The five similarity measures and the dot product, computed between the queries and targets of one tile."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shelfrank.kernels.arrays import lists_to_matrix, batch_indices
from shelfrank.kernels.selection import Scoring
from shelfrank.kernels.sparse import expand_ranges

# Added to upper bounds so that floating-point error never pushes a bound below the exact score.
BOUND_MARGIN = 1e-12

_COMPARISONS_PER_LOOKUP = 8
_PAIR_BATCH_SIZE = 4_096

# Scores a query matrix against a fixed set of preprocessed targets.
Comparison = Callable[[np.ndarray], np.ndarray]

# Builds a Comparison from a target matrix and the number of omitted dimensions in which all vectors are 0.
Measure = Callable[[np.ndarray, int], Comparison]


def safe_reciprocal(values: np.ndarray) -> np.ndarray:
    """Return 1 / value for positive values and 0 otherwise."""
    return np.divide(1.0, values, out=np.zeros(values.shape), where=values > 0)


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    return vectors * safe_reciprocal(np.linalg.norm(vectors, axis=1, keepdims=True))


def dot_product(targets: np.ndarray, zeros: int) -> Comparison:
    columns = np.ascontiguousarray(targets.T)
    return lambda queries: queries @ columns


def cosine(targets: np.ndarray, zeros: int) -> Comparison:
    dot = dot_product(unit(targets), zeros)
    return lambda queries: dot(unit(queries))


def to_jaccard(
    intersection_sizes: np.ndarray, query_sizes: np.ndarray, target_sizes: np.ndarray
) -> np.ndarray:
    """Convert intersection sizes to Jaccard similarities in place."""
    # An empty set always scores 0, so clamping its size to 1 avoids division by zero without changing any score.
    for row, size in zip(intersection_sizes, np.maximum(query_sizes, 1.0)):
        row /= size + target_sizes - row
    return intersection_sizes


def jaccard(targets: np.ndarray, zeros: int) -> Comparison:
    binary_targets = (targets > 0).astype(float)
    count_shared = dot_product(binary_targets, zeros)
    target_sizes = binary_targets.sum(axis=1)
    return lambda queries: to_jaccard(
        count_shared((queries > 0).astype(float)),
        (queries > 0).sum(axis=1),
        target_sizes,
    )


def center_rows(vectors: np.ndarray, zeros: int = 0) -> np.ndarray:
    """Mean-center each row and append one column that represents the ``zeros`` omitted dimensions."""
    mean = vectors.sum(axis=1, keepdims=True) / (vectors.shape[1] + zeros)
    has_variance = (vectors != (0 if zeros else vectors[:, :1])).any(
        axis=1, keepdims=True
    )
    return np.hstack([vectors - mean, -mean * np.sqrt(zeros)]) * has_variance


def pearson(targets: np.ndarray, zeros: int) -> Comparison:
    compare = cosine(center_rows(targets, zeros), 0)
    return lambda queries: compare(center_rows(queries, zeros))


def euclidean(targets: np.ndarray, zeros: int) -> Comparison:
    dot = dot_product(
        np.column_stack([targets, (targets**2).sum(axis=1), np.ones(len(targets))]),
        zeros,
    )

    def compare(queries: np.ndarray) -> np.ndarray:
        sq_norms = (queries**2).sum(axis=1)
        scores = dot(np.column_stack([-2 * queries, np.ones(len(queries)), sq_norms]))
        for row, query, sq_norm in zip(scores, queries, sq_norms):
            # The expanded formula loses precision near 0, so recompute small squared distances directly.
            near_idx = np.flatnonzero(row < 2e-4 * sq_norm)
            row[near_idx] = ((targets[near_idx] - query) ** 2).sum(axis=1)
            np.reciprocal(1 + np.sqrt(row), out=row)
        return scores

    return compare


def hamming(targets: np.ndarray, zeros: int) -> Comparison:
    """Build a Hamming similarity function. High-cardinality dimensions use binary search instead of a full scan."""
    columns = np.ascontiguousarray(targets.T)
    order = np.argsort(columns)
    sorted_columns = np.take_along_axis(columns, order, axis=1)
    is_low_cardinality = (np.diff(sorted_columns) == 0).sum(
        axis=1
    ) * _COMPARISONS_PER_LOOKUP > len(targets)

    def compare(queries: np.ndarray) -> np.ndarray:
        match_counts = np.zeros(
            (len(queries), len(targets)), dtype=np.min_scalar_type(len(columns))
        )
        for dimension, values in enumerate(queries.T):
            if is_low_cardinality[dimension]:
                match_counts += (values[:, None] == columns[dimension]).view(np.uint8)
            else:
                starts, ends = (
                    sorted_columns[dimension].searchsorted(values, side)
                    for side in ("left", "right")
                )
                rows, positions = expand_ranges(ends - starts, starts)
                match_counts[rows, order[dimension, positions]] += 1
        return (match_counts + float(zeros)) / max(len(columns) + zeros, 1)

    return compare


MEASURES: dict[str, Measure] = {
    measure.__name__: measure
    for measure in (cosine, jaccard, pearson, euclidean, hamming)
}

# Vector transforms for the measures that can be computed from dot products and norms.
MEASURE_TRANSFORMS = {
    "cosine": unit,
    "pearson": lambda vectors: unit(center_rows(vectors)),
    "euclidean": np.asarray,
    "jaccard": lambda vectors: (vectors > 0).astype(float),
}


def dense_scorer(
    measure: Measure, queries: pa.Table, targets: pa.Table, entries: None
) -> Scoring:
    """Build a scorer that applies a measure to the ``vector`` columns of the queries and targets."""
    vectors = lists_to_matrix(queries["vector"])
    compare = measure(lists_to_matrix(targets["vector"]), 0)
    return Scoring(lambda chunk: compare(vectors[chunk]))


def dense_points(rows: pa.Table) -> np.ndarray:
    return lists_to_matrix(rows["vector"])


def pair_dots(
    queries: pa.Table, targets: pa.Table, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the dot product of the query and target ``vector`` for each (row, column) pair."""
    query_vectors = dense_points(queries)
    target_vectors = dense_points(targets)
    batches = batch_indices(len(rows), _PAIR_BATCH_SIZE)
    return np.concatenate(
        [
            np.einsum(
                "ij,ij->i", query_vectors[rows[batch]], target_vectors[columns[batch]]
            )
            for batch in batches
        ]
    )
