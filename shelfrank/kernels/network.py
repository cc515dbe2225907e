"""Neural rating network (He et al., 2017): forward pass, backward pass and per-shard training.

Each id's vector is its GMF embedding followed by its MLP embedding. A layer is a matrix with one row per
unit: the input weights followed by the bias. The last layer is the linear head.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfrank.kernels.arrays import batch_indices
from shelfrank.kernels.shard import PRODUCT, SUMMARY, USER, Shard, normal_by_id

Layers = Sequence[np.ndarray]

_EMBEDDING_INIT_STD = 0.01
_ADAM_BETAS = (0.9, 0.999)
_ADAM_EPSILON = 1e-8

# Initial predictions are this many stars below the mean rating. With a much larger offset, short runs end before
# converging to the mean. With no offset, the loss of a short run would show only dropout noise.
_INIT_MEAN_OFFSET = 0.5


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters."""

    n_factors: int = 32
    hidden: tuple[int, ...] = (64, 32, 16)
    epochs: int = 10
    batch_size: int = 256
    learning_rate: float = 1e-3
    dropout: float = 0.2
    shard_rows: int = (
        131_072  # maximum rows a task trains on before weights are averaged across tasks
    )
    seed: int = 42

    @property
    def shapes(self) -> list[tuple[int, int]]:
        input_sizes = [
            2 * self.n_factors,
            *self.hidden[:-1],
            self.n_factors + self.hidden[-1],
        ]
        return [
            (units, n_inputs + 1)
            for units, n_inputs in zip([*self.hidden, 1], input_sizes)
        ]

    def layers(self, flat_weights: np.ndarray) -> list[np.ndarray]:
        """Return the layers as views into a flat weight array."""
        ends = np.cumsum([units * width for units, width in self.shapes])
        return [
            weights.reshape(shape)
            for weights, shape in zip(np.split(flat_weights, ends), self.shapes)
        ]


def to_target(rating: np.ndarray | float) -> np.ndarray | float:
    return (rating - 1) / 4


def to_rating(output: np.ndarray | float) -> np.ndarray | float:
    return 1 + 4 * output


def _init_adam_state(weights: np.ndarray) -> np.ndarray:
    """Stack the weights with Adam's zero-initialized first and second moments."""
    return np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])


def initial_embeddings(
    settings: NetworkSettings, placeholders: np.ndarray, ids: pa.Array
) -> np.ndarray:
    return _EMBEDDING_INIT_STD * normal_by_id(
        ids, 2 * settings.n_factors, settings.seed, "embedding"
    )


def init_layers(settings: NetworkSettings, mean_rating: float) -> np.ndarray:
    """Initialize the layer state with uniform random weights and a head bias that predicts near the mean rating."""
    rng = np.random.default_rng(settings.seed)
    layer_weights = [
        rng.uniform(-1, 1, units * width) / np.sqrt(width - 1)
        for units, width in settings.shapes
    ]
    flat_weights = np.concatenate(layer_weights)
    zero_input = np.zeros((1, 2 * settings.n_factors))
    flat_weights[-1] += (
        to_target(mean_rating - _INIT_MEAN_OFFSET)
        - forward(settings.layers(flat_weights), zero_input, zero_input)[0][0]
    )
    return _init_adam_state(flat_weights)


def forward(
    layers: Layers,
    users: np.ndarray,
    products: np.ndarray,
    dropout_masks: Layers | None = None,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run the forward pass on paired user and product vectors, returning the outputs and each layer's input."""
    n_factors = users.shape[1] // 2
    inputs = [np.hstack([users[:, n_factors:], products[:, n_factors:]])]
    for i, layer in enumerate(layers[:-1]):
        activations = np.maximum(inputs[-1] @ layer[:, :-1].T + layer[:, -1], 0)
        inputs.append(
            activations if dropout_masks is None else activations * dropout_masks[i]
        )
    inputs[-1] = np.hstack([users[:, :n_factors] * products[:, :n_factors], inputs[-1]])
    return inputs[-1] @ layers[-1][0, :-1] + layers[-1][0, -1], inputs


def compute_gradients(
    layers: Layers,
    users: np.ndarray,
    products: np.ndarray,
    targets: np.ndarray,
    dropout_masks: Layers,
) -> tuple[float, np.ndarray, dict[str, np.ndarray]]:
    """Return a batch's sum of squared errors and the MSE gradients for the flattened layers and per-row embeddings."""
    n_factors = users.shape[1] // 2
    outputs, inputs = forward(layers, users, products, dropout_masks)
    errors = outputs - targets
    grad = 2 * errors[:, None] / len(errors)
    layer_grads = []
    gmf_grad = grad * layers[-1][:, :n_factors]
    for i in reversed(range(len(layers))):
        layer_grads.insert(
            0, np.column_stack([grad.T @ inputs[i], grad.sum(axis=0)]).ravel()
        )
        mlp_start = n_factors if i == len(layers) - 1 else 0
        grad = grad @ layers[i][:, mlp_start:-1]
        if i:
            grad *= dropout_masks[i - 1] * (inputs[i][:, mlp_start:] > 0)
    embedding_grads = {
        USER: np.hstack([gmf_grad * products[:, :n_factors], grad[:, :n_factors]]),
        PRODUCT: np.hstack([gmf_grad * users[:, :n_factors], grad[:, n_factors:]]),
    }
    return float(errors @ errors), np.concatenate(layer_grads), embedding_grads


def _adam_step(
    state: np.ndarray, gradient: np.ndarray, step: int, learning_rate: float
) -> np.ndarray:
    weights, first_moment, second_moment = state
    beta1, beta2 = _ADAM_BETAS
    first_moment += (1 - beta1) * (gradient - first_moment)
    second_moment += (1 - beta2) * (gradient * gradient - second_moment)
    weights -= (
        learning_rate
        / (1 - beta1**step)
        * first_moment
        / (np.sqrt(second_moment / (1 - beta2**step)) + _ADAM_EPSILON)
    )
    return state


def _sum_gradients_by_id(
    ids: np.ndarray, row_grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's unique ids and their summed gradients. Most ids occur once, so only duplicates are added."""
    unique_ids, first_idx, inverse_idx = np.unique(
        ids, return_index=True, return_inverse=True
    )
    summed_grads = row_grads[first_idx]
    duplicate_idx = np.flatnonzero(first_idx[inverse_idx] != np.arange(len(ids)))
    np.add.at(summed_grads, inverse_idx[duplicate_idx], row_grads[duplicate_idx])
    return unique_ids, summed_grads


def train_shard(
    settings: NetworkSettings, epoch: int, layer_state: np.ndarray, shard: Shard
) -> dict[str, np.ndarray]:
    """Train for one epoch on shuffled mini-batches. Summing the results across shards gives the mean embeddings.

    An embedding is updated only by batches that contain it, and its Adam moments are local to the shard and epoch.
    The summary contains the row count, the sum of squared errors, and the layer state weighted by the row count.
    """
    rng = np.random.default_rng([settings.seed, epoch, shard.number])
    state = {side: _init_adam_state(shard.vectors(side)) for side in (USER, PRODUCT)}
    layer_state = layer_state.copy()
    targets = to_target(shard.ratings)
    layers = settings.layers(layer_state[0])
    shuffled_idx = rng.permutation(len(targets))
    batches = [
        shuffled_idx[idx] for idx in batch_indices(len(targets), settings.batch_size)
    ]
    keep_prob = 1 - settings.dropout
    squared_error = 0.0

    for step, batch in enumerate(batches, start=(epoch - 1) * len(batches) + 1):
        rows = {side: shard.positions[side][batch] for side in state}
        dropout_masks = [
            (rng.random((len(batch), units), np.float32) < keep_prob) / keep_prob
            for units in settings.hidden
        ]
        users, products = (state[side][0, rows[side]] for side in (USER, PRODUCT))
        batch_error, layer_grads, embedding_grads = compute_gradients(
            layers, users, products, targets[batch], dropout_masks
        )
        squared_error += batch_error
        _adam_step(layer_state, layer_grads, step, settings.learning_rate)
        for side, row_grads in embedding_grads.items():
            unique_ids, summed_grads = _sum_gradients_by_id(rows[side], row_grads)
            state[side][:, unique_ids] = _adam_step(
                state[side].take(unique_ids, axis=1),
                summed_grads,
                step,
                settings.learning_rate,
            )

    weighted_embeddings = {
        side: side_state[0] / shard.n_holders(side)[:, None]
        for side, side_state in state.items()
    }
    weighted_layers = len(targets) * layer_state.ravel()
    return weighted_embeddings | {
        SUMMARY: np.concatenate([[len(targets), squared_error], weighted_layers])
    }


def output_moments(
    layers: Layers, center: float, shard: Shard
) -> dict[str, np.ndarray]:
    """Compute the Gram matrix of (1, output - center, target - center) over a shard's rows, without dropout."""
    outputs, _ = forward(
        layers,
        *(shard.vectors(side)[shard.positions[side]] for side in (USER, PRODUCT)),
    )
    columns = np.stack(
        [np.ones(len(outputs)), outputs - center, to_target(shard.ratings) - center]
    )
    return {SUMMARY: columns @ columns.T}


def calibrate_head(layers: Layers, center: float, moments: np.ndarray) -> Layers:
    """Return the layers with the head's scale and bias refitted by least squares from all rows' ``output_moments``.

    Training with dropout introduces a small error that would dominate when ratings have very low variance.
    After calibration the network outperforms the mean baseline. The scale is never increased, to avoid overfitting.
    """
    means = moments[0, 1:] / moments[0, 0]
    (variance, covariance), _ = moments[1:, 1:] / moments[0, 0] - np.outer(means, means)
    scale = np.clip(covariance / variance, -1, 1) if variance > 0 else 1.0
    head = scale * layers[-1]
    head[0, -1] += center + means[1] - scale * (center + means[0])
    return [*layers[:-1], head]
