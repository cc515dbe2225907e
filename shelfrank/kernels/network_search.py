"""Top-k search within a tile that uses upper bounds to skip the neural network for most pairs.

Within a group of similar products, the MLP branch is nearly linear for a given user. Relaxing each ReLU to two parallel
lines (Weng et al., 2018) gives a linear upper bound for the group. Combined with the GMF branch, this costs one dot
product per pair, and the network runs only on pairs whose bound is at least the user's k-th best exact score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from shelfrank.kernels.arrays import lists_to_matrix, batch_indices
from shelfrank.kernels.network import Layers, forward, to_rating
from shelfrank.kernels.selection import Scoring

_PAIR_BATCH_SIZE = 512


def linear_upper_bound(
    layers: Layers, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a slope and offset per row such that slope . z + offset >= the output for all z in [low, high].

    z is the input to the first ReLU, which is followed by ``layers`` with a ReLU between consecutive layers.
    """
    intervals = [(low, high)]
    for layer in layers[:-1]:
        low = np.maximum(low, 0)
        high = np.maximum(high, 0)
        midpoint = (low + high) / 2 @ layer[:, :-1].T + layer[:, -1]
        radius = (high - low) / 2 @ np.abs(layer[:, :-1]).T
        low, high = midpoint - radius, midpoint + radius
        intervals.append((low, high))
    slope = np.ones((len(low), 1))
    offset = np.zeros(len(low))
    for layer, (low, high) in zip(reversed(layers), reversed(intervals)):
        slope, offset = slope @ layer[:, :-1], offset + slope @ layer[:, -1]
        # On [low, high], max(z, 0) lies between relu_slope * z and relu_slope * (z + negative_part).
        positive_part = np.maximum(high, 0)
        negative_part = np.maximum(-low, 0)
        relu_slope = positive_part / np.maximum(
            positive_part + negative_part, np.finfo(float).tiny
        )
        slope = slope * relu_slope
        offset += (np.maximum(slope, 0) * negative_part).sum(axis=1)
    return slope, offset


def _argsort_by_principal_component(points: np.ndarray) -> np.ndarray:
    centered = points - points.mean(axis=0)
    return np.argsort(
        centered @ np.linalg.eigh(centered.T @ centered).eigenvectors[:, -1]
    )


def network_scorer(
    layers: Layers, queries: pa.Table, targets: pa.Table, entries: None
) -> Scoring:
    """Build a scorer that computes rating upper bounds for all pairs and refines them with a forward pass."""
    users = lists_to_matrix(queries["vector"])
    products = lists_to_matrix(targets["vector"])
    n_factors = users.shape[1] // 2
    first_layer, *middle_layers, head = layers
    user_terms = (
        users[:, n_factors:] @ first_layer[:, :n_factors].T + first_layer[:, -1]
    )
    product_terms = products[:, n_factors:] @ first_layer[:, n_factors:-1].T
    order = _argsort_by_principal_component(product_terms)
    groups = np.array_split(order, 1 + math.isqrt(len(order)) // 4)
    lows, highs = (
        np.array([agg(product_terms[group], axis=0) for group in groups])
        for agg in (np.min, np.max)
    )
    columns = [
        np.column_stack(
            [product_terms[group], products[group, :n_factors], np.ones(len(group))]
        ).T
        for group in groups
    ]
    rating_scale = to_rating(1.0) - to_rating(0.0)

    def compute_upper_bounds(chunk: np.ndarray) -> np.ndarray:
        chunk_terms = np.tile(user_terms[chunk], (len(groups), 1))
        low, high = (
            chunk_terms + np.repeat(bounds, len(chunk), axis=0)
            for bounds in (lows, highs)
        )
        slope, offset = linear_upper_bound(
            [*middle_layers, head[:, n_factors:]], low, high
        )
        gmf = np.tile(users[chunk, :n_factors] * head[0, :n_factors], (len(groups), 1))
        constant = to_rating(offset + (slope * chunk_terms).sum(axis=1))
        rows = np.column_stack([rating_scale * slope, rating_scale * gmf, constant])
        return np.hstack(
            [
                coefficients @ features
                for coefficients, features in zip(np.split(rows, len(groups)), columns)
            ]
        )

    def predict_ratings(rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        batches = batch_indices(len(rows), _PAIR_BATCH_SIZE)
        outputs = [
            forward(layers, users[rows[batch]], products[order[positions[batch]]])[0]
            for batch in batches
        ]
        return to_rating(np.concatenate(outputs))

    return Scoring(compute_upper_bounds, order, predict_ratings)
