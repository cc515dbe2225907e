"""Compare per-tile kernels with dense brute-force implementations on many small random inputs."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from shelfrank.kernels import attributes
from shelfrank.kernels.linear import descend, orthonormalizer
from shelfrank.kernels.measures import MEASURES
from shelfrank.kernels.postings import rank_posting_tile
from shelfrank.kernels.selection import Scoring, rank_scored_tile
from shelfrank.kernels.sparse import SparseRows
from tests.support import assert_same_rows, get_top_k_unseen

_TIED_VALUES = st.sampled_from(
    [0.0, 0.0, 0.5, 0.5 + 3e-10, 0.5 - 3e-10, 0.5 + 2e-9, -1.0, 7.0]
)
_RANDOM = st.integers(0, 2**32).map(np.random.default_rng)


def batches_to_rows(batches) -> list[tuple]:
    tables = (
        pa.table(batch).select(["query_id", "rank", "target_id", "score"])
        for batch in batches
    )
    return [tuple(row.values()) for table in tables for row in table.to_pylist()]


def to_coo_table(matrix: np.ndarray, row_key: str, column_key: str) -> pa.Table:
    rows, columns = np.nonzero(matrix)
    return pa.table(
        {
            row_key: rows,
            column_key: columns,
            "weight": matrix[rows, columns].astype(float),
        }
    )


def packed(matrix: np.ndarray, *fields: str) -> pa.Array:
    list_type = pa.list_(pa.struct(zip(fields, [pa.int64(), pa.float64()])))
    return pa.array(
        [[(column, row[column]) for column in np.flatnonzero(row)] for row in matrix],
        list_type,
    )


def to_packed_table(matrix: np.ndarray) -> pa.Table:
    return pa.table(
        {"key": range(len(matrix)), "entries": packed(matrix, "id", "weight")}
    )


def sparse(random, values, *shape: int) -> np.ndarray:
    return random.choice(values, shape) * (
        random.random(shape) < random.choice([0.0, 0.05, 0.3, 1.0])
    )


@given(
    arrays(
        float, array_shapes(min_dims=2, max_dims=2, max_side=9), elements=_TIED_VALUES
    )
)
def test_sparse_multiplication_matches_dense(matrix):
    rows, columns = np.nonzero(matrix)
    sparse_matrix = SparseRows(
        len(matrix), rows[::-1], columns[::-1], matrix[rows, columns][::-1]
    )
    np.testing.assert_allclose(
        sparse_matrix.times(matrix.T), matrix @ matrix.T, atol=1e-12
    )
    np.testing.assert_array_equal(
        sparse_matrix.dense(np.arange(len(matrix)), matrix.shape[1]), matrix
    )


@settings(deadline=None)
@given(
    arrays(
        float,
        st.tuples(st.integers(1, 4), st.integers(1, 600)),
        elements=_TIED_VALUES | st.just(-np.inf),
    ),
    st.integers(1, 12),
)
def test_tile_top_k_matches_full_sort(scores, k):
    n_queries, n_targets = scores.shape
    queries = pa.table(
        {
            "query_id": range(n_queries),
            "k": [k] * n_queries,
            "floor": pa.nulls(n_queries, pa.float64()),
        }
    )
    scorers = {"given": lambda *_: Scoring(lambda chunk: scores[chunk])}
    actual = rank_scored_tile(
        scorers, queries, pa.table({"target_id": range(n_targets)})
    )
    assert batches_to_rows(actual) == get_top_k_unseen(
        range(n_queries), range(n_targets), scores, np.isinf(scores), k
    )


@settings(deadline=None)
@given(_RANDOM, st.integers(1, 600), st.integers(1, 12))
def test_top_k_is_exact_with_loose_bounds_and_permuted_columns(random, n_targets, k):
    scores = random.integers(0, 30, (5, n_targets)) / 4
    excluded = sparse(random, [True], 5, n_targets)
    order = random.permutation(n_targets)
    bounds = (scores + sparse(random, [0.1, 3.0], 5, n_targets))[:, order]
    scoring = Scoring(
        lambda chunk: bounds[chunk],
        order,
        lambda rows, columns: scores[rows, order[columns]],
    )
    queries = pa.table({"query_id": range(5), "k": [k] * 5})
    targets = pa.table({"target_id": range(n_targets)})
    excluded_pairs = to_coo_table(excluded, "query_id", "target_id")
    actual = rank_scored_tile(
        {"bounded": lambda *_: scoring}, queries, targets, hidden=excluded_pairs
    )
    assert batches_to_rows(actual) == get_top_k_unseen(
        range(5), range(n_targets), scores, excluded, k
    )


@settings(deadline=None, max_examples=400)
@given(
    _RANDOM,
    st.sampled_from(["dot", "mean", "linked mean"]),
    st.booleans(),
    st.booleans(),
    st.integers(1, 9),
)
def test_posting_tile_scores_match_matrix_product(random, mode, fill, with_tails, k):
    n_targets = random.integers(1, 150)
    averaged = mode != "dot"
    sample = partial(
        sparse, random, [0.5, 1.0, 2.0] if averaged else [-1.0, -0.5, 0.5, 1.0]
    )
    queries = sample(7, 6)
    heads = sample(6, n_targets)
    excluded = sample(7, n_targets) != 0
    tails = sample(6, n_targets) * (heads == 0) * with_tails
    links = sample(6, 6) if mode == "linked mean" else np.eye(6)
    scores = queries @ links @ (heads + tails)
    if averaged:
        scores /= np.maximum((queries != 0) @ links @ (heads + tails), 1e-9)
    ineligible = (
        excluded if fill else excluded | ~((queries != 0) @ (links != 0) @ (heads != 0))
    )
    expected = get_top_k_unseen(range(7), range(n_targets), scores, ineligible, k)
    cutoffs = {
        query: score for query, rank, _, score in expected if rank == k and query % 2
    }
    actual = rank_posting_tile(
        averaged,
        asks=pa.table(
            {
                "query_id": range(7),
                "k": [k] * 7,
                "floor": pa.array(map(cutoffs.get, range(7)), pa.float64()),
            }
        ),
        queries=to_coo_table(queries, "query_id", "key"),
        postings=to_packed_table(heads),
        hidden=to_coo_table(excluded, "query_id", "target_id"),
        fillers=pa.table({"target_id": range(n_targets)}) if fill else None,
        tails=to_packed_table(tails),
        links=to_packed_table(links) if mode == "linked mean" else None,
    )
    assert_same_rows(batches_to_rows(actual), expected)


@pytest.mark.parametrize("zeros", [0, 3])
def test_similarity_metrics_match_definitions(zeros):
    random = np.random.default_rng(zeros)
    targets = np.hstack([random.normal(size=(60, 4)), random.integers(-1, 2, (60, 3))])
    targets[:3] = np.zeros(7), np.full(7, 0.1), targets[3]
    queries = np.vstack([targets[:6], targets[6:9] + [1e-9, 0, 0, 0, 0, 0, 0]])

    def compute_reference_scores(x, y):
        x = np.pad(x, (0, zeros))
        y = np.pad(y, (0, zeros))
        return {
            "cosine": (
                x @ y / np.linalg.norm(x) / np.linalg.norm(y)
                if x.any() and y.any()
                else 0
            ),
            "jaccard": np.sum((x > 0) & (y > 0)) / max(np.sum((x > 0) | (y > 0)), 1),
            "pearson": np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else 0,
            "euclidean": 1 / (1 + np.linalg.norm(x - y)),
            "hamming": np.mean(x == y),
        }

    expected = [compute_reference_scores(x, y) for x in queries for y in targets]
    for name, metric in MEASURES.items():
        scores = metric(targets, zeros)(queries).ravel()
        np.testing.assert_allclose(
            scores, [pair[name] for pair in expected], rtol=0, atol=1e-12
        )


@pytest.mark.parametrize(
    "n_features", [12, 900], ids=["few common features", "many rare features"]
)
def test_attribute_scores_match_dense_formulas(n_features):
    random = np.random.default_rng(n_features)
    x = random.random((9, n_features)) * (
        random.random((9, n_features)) < np.linspace(0, 0.8, 9)[:, None]
    )
    y = random.random((1_200, n_features)) * (
        random.random((1_200, n_features)) < 3 / n_features
    )

    def make_feature_table(vectors: np.ndarray) -> pa.Table:
        stats = {
            "length": np.linalg.norm(vectors, axis=1),
            "size": np.count_nonzero(vectors, axis=1),
        }
        group_ids = random.integers(0, 5, len(vectors))
        return pa.table(
            {
                "features": packed(vectors, "feature", "value"),
                "shelf": group_ids,
                **stats,
            }
        )

    queries = make_feature_table(x)
    targets = make_feature_table(y)
    n_shared = np.sign(x) @ np.sign(y).T
    expected = {
        attributes.feature_cosine: x
        @ y.T
        / np.maximum(np.outer(queries["length"], targets["length"]), 1e-99),
        attributes.feature_jaccard: n_shared
        / np.maximum(np.add.outer(queries["size"], targets["size"]) - n_shared, 1),
    }
    for scorer, scores in expected.items():
        scoring = scorer(queries, targets, None)
        np.testing.assert_allclose(
            scoring.block(np.arange(9)), scores[:, scoring.order], atol=1e-12
        )


def test_orthonormalizer_drops_dependent_columns_regardless_of_scale():
    vectors = np.random.default_rng(0).normal(size=(50, 4)) * [1e6, 1, 1e-6, 1]
    vectors = np.column_stack(
        [vectors, vectors[:, 1] - 2 * vectors[:, 3], np.zeros(50)]
    )
    basis = vectors @ orthonormalizer(vectors.T @ vectors)
    np.testing.assert_allclose(basis.T @ basis, np.eye(4), atol=1e-9)


def test_coordinate_descent_meets_the_optimality_conditions():
    random = np.random.default_rng(0)
    fixed = random.random((40, 5)) * (random.random((40, 5)) < 0.3)
    matrix = random.normal(0.3, 1, (30, 40))
    solution = descend(fixed.T @ fixed, 20, np.ones((30, 5)), matrix @ fixed)
    gradient = (solution @ fixed.T - matrix) @ fixed
    assert (
        solution.min() == 0
        and gradient.min() > -1e-6
        and np.abs(gradient[solution > 0]).max() < 1e-6
    )
