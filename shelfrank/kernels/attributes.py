"""Per-tile similarity scoring on sparse product attributes, with upper bounds for pruning whole cells."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.kernels.arrays import (
    batch_indices,
    index_of,
    to_numpy,
    sorted_ids,
    explode_structs,
)
from shelfrank.kernels.measures import (
    BOUND_MARGIN,
    Comparison,
    Measure,
    safe_reciprocal,
    to_jaccard,
)
from shelfrank.kernels.selection import Scoring
from shelfrank.kernels.sparse import SparseRows

_TARGETS_PER_BATCH = 512

# Densify a batch of targets if that takes at most this many matrix elements per sparse entry.
_CELLS_PER_ENTRY = 16

# Number of hash buckets for features without a dedicated dimension.
_SHARED_DIMENSIONS = 64


def _make_batch_dot(targets: SparseRows, batch: np.ndarray) -> Comparison:
    active_cols, submatrix = targets.narrowed(batch)
    if len(batch) * len(active_cols) > _CELLS_PER_ENTRY * len(submatrix.values):
        return lambda vectors: submatrix.times(vectors[:, active_cols].T).T
    dense_targets = submatrix.dense(np.arange(len(batch)), len(active_cols)).T.copy()
    return lambda vectors: vectors[:, active_cols] @ dense_targets


class _AttributeTile:
    """Sparse query and target vectors, restricted to the features present in the tile's targets.

    A query's entries come from its ``features`` column or, for oversized vectors, from ``entries`` keyed by vector_id.
    A query may specify a ``required`` feature and a ``max_price``; targets that fail either filter are excluded.
    Targets are sorted by ``shelf`` so that each batch uses few features and can be multiplied as a dense block.
    """

    def __init__(self, queries: pa.Table, targets: pa.Table, entries: pa.Table | None):
        self._order = to_numpy(pc.sort_indices(targets["shelf"])).astype(np.int64)
        self._queries, self.targets = queries, targets.take(self._order)
        self._owners, self._held = explode_structs(self.targets["features"])
        self._features = sorted_ids(self._held["feature"])
        self._columns = index_of(self._held["feature"], self._features)
        rows, exploded = explode_structs(queries["features"])
        self._row_of = np.arange(len(queries))
        if entries is not None:
            self._row_of = index_of(queries["vector_id"], queries["vector_id"])
            rows = np.concatenate(
                [rows, index_of(entries["vector_id"], queries["vector_id"])]
            )
            exploded = pa.concat_tables(
                [exploded, entries.select(exploded.column_names)],
                promote_options="default",
            )
        self._own = SparseRows(
            len(queries),
            rows,
            index_of(exploded["feature"], self._features),
            to_numpy(exploded["value"]),
        )

    def target_sizes(self) -> np.ndarray:
        return np.bincount(self._owners, minlength=len(self.targets)).astype(float)

    def dot_with(
        self, field: str | None, scale: np.ndarray | None = None
    ) -> Comparison:
        """Return a function for query-target dot products, with target values from ``field``, or 1 if it is None."""
        values = to_numpy(self._held[field]) if field else None
        if scale is not None:
            values = values * scale[self._owners]
        targets = SparseRows(len(self.targets), self._owners, self._columns, values)
        dot_fns = [
            _make_batch_dot(targets, batch)
            for batch in batch_indices(len(self.targets), _TARGETS_PER_BATCH)
        ]
        return lambda vectors: np.hstack([dot_fn(vectors) for dot_fn in dot_fns])

    def scoring(
        self, score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> Scoring:
        """Wrap ``score_fn(query_indices, query_vectors)`` in a ``Scoring`` that applies each query's filters."""

        def score_unfiltered(batch: np.ndarray) -> np.ndarray:
            return score_fn(
                batch, self._own.dense(self._row_of[batch], len(self._features))
            )

        if "required" not in self._queries.column_names:
            return Scoring(score_unfiltered, self._order)
        # Feature indices are 1-based here, reserving row 0 for features that no target has.
        required = index_of(self._queries["required"], self._features) + 1
        inverted_index = SparseRows(
            len(self._features) + 1, self._columns + 1, self._owners
        )
        unrestricted = to_numpy(self._queries["required"].is_null())
        max_prices = to_numpy(self._queries["max_price"])
        prices = to_numpy(self.targets["price"])

        def score_filtered(batch: np.ndarray) -> np.ndarray:
            allowed = np.repeat(unrestricted[batch, None], len(prices), axis=1)
            allowed[inverted_index.gather(required[batch])[:2]] = True
            allowed &= np.isnan(max_prices[batch, None]) | (
                prices <= max_prices[batch, None]
            )
            return np.where(allowed, score_unfiltered(batch), -np.inf)

        return Scoring(score_filtered, self._order)


def feature_cosine(
    queries: pa.Table, targets: pa.Table, entries: pa.Table | None
) -> Scoring:
    tile = _AttributeTile(queries, targets, entries)
    dot = tile.dot_with(
        "value", scale=safe_reciprocal(to_numpy(tile.targets["length"]))
    )
    scale = safe_reciprocal(to_numpy(queries["length"]))
    return tile.scoring(lambda batch, vectors: dot(vectors * scale[batch, None]))


def feature_jaccard(
    queries: pa.Table, targets: pa.Table, entries: pa.Table | None
) -> Scoring:
    tile = _AttributeTile(queries, targets, entries)
    count_shared = tile.dot_with(None)
    query_sizes = to_numpy(queries["size"])
    target_sizes = tile.target_sizes()
    return tile.scoring(
        lambda batch, vectors: to_jaccard(
            count_shared(np.sign(vectors)), query_sizes[batch], target_sizes
        )
    )


def cell_affinity(
    queries: pa.Table, cells: pa.Table, entries: pa.Table | None
) -> Scoring:
    """Score cells by mean cosine similarity to their products, a heuristic for locating the best matches."""
    tile = _AttributeTile(queries, cells, entries)
    dot = tile.dot_with("mean")
    scale = safe_reciprocal(to_numpy(queries["length"]))
    return tile.scoring(lambda batch, vectors: dot(vectors * scale[batch, None]))


def cosine_ceiling(
    queries: pa.Table, cells: pa.Table, entries: pa.Table | None
) -> Scoring:
    """Upper-bound a cell's cosines by the dot product with its maxima and by the query's norm over its features."""
    tile = _AttributeTile(queries, cells, entries)
    dot_max = tile.dot_with("value")
    sum_present = tile.dot_with(None)
    scale = safe_reciprocal(to_numpy(queries["length"]))

    def compute_upper_bound(batch: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        normalized = vectors * scale[batch, None]
        return (
            np.minimum(dot_max(normalized), np.sqrt(sum_present(normalized**2)))
            + BOUND_MARGIN
        )

    return tile.scoring(compute_upper_bound)


def jaccard_ceiling(
    queries: pa.Table, cells: pa.Table, entries: pa.Table | None
) -> Scoring:
    """Upper-bound Jaccard similarity using the largest intersection and smallest union possible in each cell."""
    tile = _AttributeTile(queries, cells, entries)
    count_present = tile.dot_with(None)
    query_sizes = to_numpy(queries["size"])
    min_sizes = to_numpy(tile.targets["min_size"])
    max_sizes = to_numpy(tile.targets["max_size"])

    def compute_upper_bound(batch: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        intersection = np.minimum(count_present(np.sign(vectors)), max_sizes)
        return intersection / np.maximum(
            query_sizes[batch, None] + np.maximum(min_sizes - intersection, 0), 1
        )

    return tile.scoring(compute_upper_bound)


def sparse_scorer(
    measure: Measure,
    n_features: int,
    queries: pa.Table,
    targets: pa.Table,
    entries: None,
) -> Scoring:
    """Apply any measure to the query and target ``features`` arrays, densifying one batch of targets at a time."""
    (query_rows, query_entries), (target_rows, target_entries) = explode_structs(
        queries["features"]
    ), explode_structs(targets["features"])
    combined = pa.concat_tables(
        [query_entries, target_entries], promote_options="default"
    )
    rows = np.concatenate([query_rows, len(queries) + target_rows])
    columns = index_of(combined["feature"], combined["feature"])
    vectors = SparseRows(
        len(queries) + len(targets), rows, columns, to_numpy(combined["value"])
    )

    def score_batch(query_batch: np.ndarray, target_batch: np.ndarray) -> np.ndarray:
        active_cols, submatrix = vectors.narrowed(
            np.concatenate([query_batch, len(queries) + target_batch])
        )
        query_vectors, target_vectors = np.split(
            submatrix.dense(
                np.arange(len(query_batch) + len(target_batch)), len(active_cols)
            ),
            [len(query_batch)],
        )
        return measure(target_vectors, n_features - len(active_cols))(query_vectors)

    target_batches = batch_indices(len(targets), _TARGETS_PER_BATCH // 2)
    return Scoring(
        lambda query_batch: np.hstack(
            [score_batch(query_batch, batch) for batch in target_batches]
        )
    )


def sketched_points(common: Sequence[str], rows: pa.Table) -> np.ndarray:
    """Densify normalized ``features``, with one dimension per ``common`` feature and signed hashing for the rest."""
    row_indices, entries = explode_structs(rows["features"])
    vocab = pa.concat_arrays(
        [pa.array(common, pa.string()), entries["feature"].unique()]
    ).unique()
    hashes = np.array(
        [zlib.crc32(name.encode()) for name in vocab[len(common) :].to_pylist()],
        np.int64,
    )
    dimensions = np.append(
        np.arange(len(common)), len(common) + hashes // 2 % _SHARED_DIMENSIONS
    )
    signs = np.append(np.ones(len(common)), 1 - 2 * (hashes % 2))
    vocab_indices = index_of(entries["feature"], vocab)
    points = np.zeros((len(rows), len(common) + _SHARED_DIMENSIONS))
    np.add.at(
        points.ravel(),
        row_indices * points.shape[1] + dimensions[vocab_indices],
        signs[vocab_indices] * to_numpy(entries["value"]),
    )
    return points * safe_reciprocal(to_numpy(rows["length"]))[:, None]


def pair_cosines(
    queries: pa.Table, targets: pa.Table, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute cosine similarity per (query, target) index pair by looking up the target's ``features`` in the query."""
    (query_rows, query_entries), (target_rows, target_entries) = explode_structs(
        queries["features"]
    ), explode_structs(targets["features"])
    vocab = query_entries["feature"].unique()
    target_vectors = SparseRows(
        len(targets),
        target_rows,
        index_of(target_entries["feature"], vocab),
        to_numpy(target_entries["value"]),
    )
    pairs, features, target_values = target_vectors.gather(columns)
    keys = (
        query_rows * len(vocab) + index_of(query_entries["feature"], vocab),
        rows[pairs] * len(vocab) + features,
    )
    query_values = np.append(to_numpy(query_entries["value"]), 0)[
        index_of(pa.array(keys[1]), pa.array(keys[0]))
    ]
    norm_products = (
        to_numpy(queries["length"])[rows] * to_numpy(targets["length"])[columns]
    )
    return np.bincount(
        pairs, query_values * target_values, len(rows)
    ) * safe_reciprocal(norm_products)
