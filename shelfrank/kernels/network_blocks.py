"""Exact top-k search for the neural model, pruned with upper bounds shared by blocks of similar users.

For a user block and a cell of similar products, a linear function bounds the MLP branch and the GMF vector norms
bound the GMF branch. A tile's products are processed in tiers, highest estimated rating first, and each tier raises the
users' score thresholds (their current k-th best scores). The thresholds prune whole cells for the block, then
individual products, and only the remaining candidates are paired with the users.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfrank.kernels.arrays import lists_to_matrix, batch_indices, index_of, to_numpy
from shelfrank.kernels.measures import safe_reciprocal
from shelfrank.kernels.network import Layers, forward, to_rating
from shelfrank.kernels.network_search import linear_upper_bound
from shelfrank.kernels.selection import (
    ROUNDING_MARGIN,
    Scoring,
    top_k_per_row,
    select_by_bound,
    get_min_scores,
)
from shelfrank.kernels.sparse import SparseRows, expand_ranges

_USERS_PER_BLOCK = 48
_FIRST_TIER_SIZE = 256
_TIER_GROWTH = 8
_N_PRINCIPAL_COMPONENTS = 6
_PAIR_BATCH_SIZE = 512
_RATING_SCALE = to_rating(1.0) - to_rating(0.0)


class EmbeddingTerms(NamedTuple):
    """Precomputed rating terms for users or products: first-layer contributions, GMF vectors and GMF norms."""

    terms: np.ndarray
    gmf: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_users(cls, layers: Layers, vectors: np.ndarray) -> EmbeddingTerms:
        n_factors = vectors.shape[1] // 2
        gmf = _RATING_SCALE * vectors[:, :n_factors] * layers[-1][0, :n_factors]
        return cls(
            vectors[:, n_factors:] @ layers[0][:, :n_factors].T + layers[0][:, -1],
            gmf,
            np.linalg.norm(gmf, axis=1),
        )

    @classmethod
    def of_products(cls, layers: Layers, vectors: np.ndarray) -> EmbeddingTerms:
        gmf, mlp = np.hsplit(vectors, 2)
        return cls(
            mlp @ layers[0][:, gmf.shape[1] : -1].T, gmf, np.linalg.norm(gmf, axis=1)
        )

    def take(self, rows: np.ndarray) -> EmbeddingTerms:
        return EmbeddingTerms(*(values[rows] for values in self))

    def alike_groups(
        self, max_size: int, extra_feature: np.ndarray
    ) -> list[np.ndarray]:
        """Partition the rows into groups of at most ``max_size`` by repeated median splits.

        Each split uses the highest-variance dimension among the terms' principal components and ``extra_feature``.
        """
        centered = self.terms - self.terms.mean(axis=0)
        components = np.linalg.eigh(centered.T @ centered).eigenvectors[
            :, -_N_PRINCIPAL_COMPONENTS:
        ]
        points = np.column_stack([centered @ components, extra_feature])
        groups = []
        pending_groups = [np.arange(len(extra_feature))]
        while pending_groups:
            rows = pending_groups.pop()
            if len(rows) <= max_size:
                groups.append(rows)
            else:
                pending_groups += np.array_split(
                    rows[np.argsort(points[rows, points[rows].var(axis=0).argmax()])], 2
                )
        return groups


def _mlp_upper_bounds(
    layers: Layers, block: EmbeddingTerms, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Bound the MLP branch, on the rating scale, by constant + slope . terms for product terms in each bounding box.

    Returns each box's slope, each user's constant for each box, and the maximum of slope . terms within each box.
    """
    remaining_layers = [*layers[1:-1], layers[-1][:, block.gmf.shape[1] :]]
    slopes, offsets = linear_upper_bound(
        remaining_layers, block.terms.min(axis=0) + low, block.terms.max(axis=0) + high
    )
    constants = to_rating(block.terms @ slopes.T + offsets)
    slopes = _RATING_SCALE * slopes
    return slopes, constants, np.maximum(slopes * low, slopes * high).sum(axis=1)


def estimate_product_ratings(
    layers: Layers, users: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each product's predicted rating for the mean user and its maximum GMF contribution for a typical user."""
    batches = batch_indices(len(products), _PAIR_BATCH_SIZE)
    mean_user = users.mean(axis=0)
    outputs = np.concatenate(
        [
            forward(layers, np.tile(mean_user, (len(batch), 1)), products[batch])[0]
            for batch in batches
        ]
    )
    gmf_norms = np.linalg.norm(np.hsplit(products, 2)[0], axis=1)
    return (
        to_rating(outputs),
        EmbeddingTerms.of_users(layers, users).lengths.mean() * gmf_norms,
    )


class _Tier:
    """A subset of a tile's products, partitioned into cells of similar products."""

    def __init__(
        self,
        layers: Layers,
        products: EmbeddingTerms,
        members: np.ndarray,
        gmf_bounds: np.ndarray,
    ):
        cells = products.take(members).alike_groups(
            4 * math.isqrt(len(members)), gmf_bounds[members]
        )
        self._layers = layers
        self._members = members[np.concatenate(cells)]
        self._sizes = np.array([len(cell) for cell in cells])
        self._starts, self._parts = np.cumsum(self._sizes) - self._sizes, products.take(
            self._members
        )
        self._box = [
            agg.reduceat(self._parts.terms, self._starts)
            for agg in (np.minimum, np.maximum)
        ]
        self._extents = [
            agg.reduceat(self._parts.lengths, self._starts)
            for agg in (np.minimum, np.maximum)
        ]
        min_norms, max_norms = (
            np.repeat(norms, self._sizes) for norms in self._extents
        )
        self._along = (self._parts.lengths - min_norms) * safe_reciprocal(
            max_norms - min_norms
        )

    def contenders(
        self, block: EmbeddingTerms, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the products that may meet any user's threshold, with rating upper bounds per user and product."""
        slopes, constants, max_linear_terms = _mlp_upper_bounds(
            self._layers, block, *self._box
        )
        slack = constants - thresholds[:, None] + ROUNDING_MARGIN
        min_norm_slack, max_norm_slack = (
            (slack + np.outer(block.lengths, norms)).max(axis=0)
            for norms in self._extents
        )
        cells, positions = expand_ranges(
            self._sizes * (max_norm_slack + max_linear_terms >= 0), self._starts
        )
        linear_terms = np.einsum(
            "ij,ij->i", self._parts.terms[positions], slopes[cells]
        )
        # The block's maximum slack is convex in the product norm, so interpolating linearly between the cell's
        # minimum and maximum norms gives an upper bound.
        is_candidate = (
            min_norm_slack[cells]
            + (max_norm_slack - min_norm_slack)[cells] * self._along[positions]
            + linear_terms
            >= 0
        )
        cells = cells[is_candidate]
        positions = positions[is_candidate]
        return (
            self._members[positions],
            constants[:, cells]
            + linear_terms[is_candidate]
            + block.gmf @ self._parts.gmf[positions].T,
        )


def rank_network_tile(
    layers: Layers, queries: pa.Table, targets: pa.Table, hidden: pa.Table | None = None
) -> Iterator[dict]:
    """Yield each user's top ``k`` products by predicted rating, excluding hidden pairs and ratings below ``floor``."""
    if not len(queries) or not len(targets):
        return
    targets = targets.sort_by("target_id")
    users = lists_to_matrix(queries["vector"])
    products = lists_to_matrix(targets["vector"])
    k = to_numpy(queries["k"])
    user_terms = EmbeddingTerms.of_users(layers, users)
    product_terms = EmbeddingTerms.of_products(layers, products)
    min_scores = get_min_scores(queries)
    base_ratings, gmf_bounds = estimate_product_ratings(layers, users, products)
    tier_members = np.split(
        np.argsort(-base_ratings - gmf_bounds),
        _FIRST_TIER_SIZE * _TIER_GROWTH ** np.arange(8),
    )
    tiers = [
        _Tier(layers, product_terms, members, gmf_bounds)
        for members in tier_members
        if len(members)
    ]
    if hidden is not None:
        excluded_pairs = index_of(hidden["query_id"], queries["query_id"]), index_of(
            hidden["target_id"], targets["target_id"]
        )
        exclusions = SparseRows(len(queries), *excluded_pairs)
        product_to_column = np.empty(len(targets), np.int64)

    def rank_block(block: np.ndarray) -> tuple[np.ndarray, ...]:
        def predict_ratings(user_idx: np.ndarray, columns: np.ndarray) -> np.ndarray:
            batches = batch_indices(len(user_idx), _PAIR_BATCH_SIZE)
            selected_idx = candidate_idx[columns]
            outputs = [
                forward(layers, users[user_idx[batch]], products[selected_idx[batch]])[
                    0
                ]
                for batch in batches
            ]
            return to_rating(np.concatenate(outputs))

        block_terms = user_terms.take(block)
        thresholds = min_scores[block]
        block_k = k[block].astype(np.int64)
        rows = product_idx = scores = ranks = np.empty(0, np.int64)
        for tier in tiers:
            candidate_idx, bounds = tier.contenders(block_terms, thresholds)
            if not len(candidate_idx):
                continue
            if hidden is not None:
                block_rows, excluded_idx, _ = exclusions.gather(block)
                product_to_column[excluded_idx], product_to_column[candidate_idx] = (
                    -1,
                    np.arange(len(candidate_idx)),
                )
                is_candidate = product_to_column[excluded_idx] >= 0
                bounds[
                    block_rows[is_candidate],
                    product_to_column[excluded_idx[is_candidate]],
                ] = -np.inf
            block_rows, columns, tier_scores = select_by_bound(
                bounds, block, predict_ratings, block_k, thresholds
            )
            merged = [
                np.append(*pair)
                for pair in (
                    (rows, block_rows),
                    (product_idx, candidate_idx[columns]),
                    (scores, tier_scores),
                )
            ]
            row_order = np.argsort(merged[0], kind="stable")
            top_idx, ranks = top_k_per_row(
                *(column[row_order] for column in merged), block_k
            )
            rows, product_idx, scores = (
                column[row_order[top_idx]] for column in merged
            )
            np.maximum.at(
                thresholds, rows[ranks == block_k[rows]], scores[ranks == block_k[rows]]
            )
        return tuple(
            column[scores >= thresholds[rows]]
            for column in (block[rows], product_idx, scores, ranks)
        )

    block_results = map(
        rank_block, user_terms.alike_groups(_USERS_PER_BLOCK, np.log(k))
    )
    user_idx, product_idx, scores, ranks = map(np.concatenate, zip(*block_results))
    yield {
        "measure": pa.repeat("network", len(user_idx)),
        "query_id": queries["query_id"].take(user_idx),
        "k": k[user_idx],
        "target_id": targets["target_id"].take(product_idx),
        "score": scores,
        "rank": ranks,
    }


def cell_shape(layers: Layers, products: np.ndarray) -> dict[str, np.ndarray]:
    """Return the bounding box and maximum GMF norm of a cell's products, as required by ``cell_ceilings``."""
    terms, _, gmf_norms = EmbeddingTerms.of_products(layers, products)
    return {
        "low": terms.min(axis=0),
        "high": terms.max(axis=0),
        "longest": gmf_norms.max(keepdims=True),
    }


def cell_ceilings(
    layers: Layers, queries: pa.Table, cells: pa.Table, _: None
) -> Scoring:
    """Compute an upper bound on each user's predicted ratings for the products in each cell."""
    user_terms = EmbeddingTerms.of_users(layers, lists_to_matrix(queries["vector"]))
    low, high, max_norms = (
        lists_to_matrix(cells[name]) for name in ("low", "high", "longest")
    )
    upper_bounds = np.outer(user_terms.lengths, max_norms) + ROUNDING_MARGIN
    for block in user_terms.alike_groups(_USERS_PER_BLOCK, np.zeros(len(queries))):
        _, constants, max_linear_terms = _mlp_upper_bounds(
            layers, user_terms.take(block), low, high
        )
        upper_bounds[block] += constants + max_linear_terms
    return Scoring(lambda chunk: upper_bounds[chunk])
