"""Small dense solvers that operate on a Gram matrix, whose size depends only on the rank."""

from __future__ import annotations

import numpy as np

_RANK_TOLERANCE = 1e-12


def orthonormalizer(gram: np.ndarray) -> np.ndarray:
    """Return T such that X T has orthonormal columns, given X' X. Linearly dependent columns are dropped.

    Gram-Schmidt is insensitive to column scales, which can differ widely when one factor dominates.
    """
    basis = np.zeros((len(gram), 0))
    for i, column in enumerate(np.eye(len(gram))):
        for _ in range(2):
            column = column - basis @ (basis.T @ (gram @ column))
        squared_norm = column @ gram @ column
        if squared_norm > _RANK_TOLERANCE * gram[i, i]:
            basis = np.column_stack([basis, column / np.sqrt(squared_norm)])
    return basis


def descend(
    gram: np.ndarray, n_sweeps: int, factors: np.ndarray, products: np.ndarray
) -> np.ndarray:
    """Run coordinate descent on each row w >= 0 to reduce the error between w H' and m, given H' H and m H.

    Each sweep sets every coordinate in turn to its optimal value (HALS; Cichocki and Phan, 2009).
    """
    factors = factors.T.copy()
    for _ in range(n_sweeps):
        for j in np.flatnonzero(np.diag(gram) > 0):
            factors[j] = np.maximum(
                factors[j] + (products[:, j] - gram[j] @ factors) / gram[j, j], 0
            )
    return factors.T
