"""Truncated singular value decomposition (SVD) of the rating matrix."""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, posexplode, try_divide, var_pop

from shelfrank.functions.numeric import clip
from shelfrank.kernels.linear import orthonormalizer
from shelfrank.kernels.shard import PRODUCT, USER, normal_by_id
from shelfrank.models.factors import FactorJobs, FactorModel, ShortFitWarning
from shelfrank.operators.bands import Bands, Blocks
from shelfrank.operators.shards import ShardedRatings
from shelfrank.session import CheckpointTracker

# Extra dimensions iterated beyond the rank, to speed up convergence of the leading components.
_OVERSAMPLING = 30
_MOST_PASSES = 30

# Maximum allowed worst-case gap to the best possible fit, as a fraction of that fit.
_TOLERANCE = 0.03


class Subspace(NamedTuple):
    """Product vectors that span the dominant subspace of the rating matrix."""

    vectors: Blocks
    gram: np.ndarray
    best_fit: (
        float  # upper estimate of the sum of the top ``rank`` squared singular values
    )
    converged: bool


def compute_dominant_subspace(
    bands: Bands,
    rank: int,
    seed: int,
    tolerance: float = _TOLERANCE,
    most_passes: int | None = None,
) -> Subspace:
    """Run randomised subspace iteration (Halko et al., 2011) on M' M.

    Shifting by half the smallest eigenvalue in the subspace damps all smaller ones faster (Feng et al., 2024). In the
    worst case, a flat spectrum, the remaining error after t passes decays as 1 / t. The iteration stops once the latest
    improvement shows that even this worst-case error is within ``tolerance``.
    """
    width = min(rank + _OVERSAMPLING, bands.shape.n_users, bands.shape.n_products)
    with CheckpointTracker() as checkpoints:
        products = bands.sketch(
            lambda ids: normal_by_id(ids, width, seed, "sketch"), width
        ).stored()
        gram, energy, shift = products.gram(), 0.0, 0.0
        for n_passes in count(1):
            with checkpoints.superseded():
                products = bands.round_trip(
                    products, orthonormalizer(gram), shift
                ).stored()
            gram, prev_energy = products.gram(), energy
            eigenvalues = np.sqrt(np.linalg.eigvalsh(gram).clip(0)) + shift
            energy, shift = eigenvalues[-rank:].sum(), eigenvalues[0] / 2
            # The energy describes this pass's input vectors, so it lags the stored vectors by one pass.
            energy_gap = max(energy - prev_energy, 0) * (n_passes - 1)
            converged = (
                n_passes > 1
                and energy_gap * n_passes / (n_passes + 1) <= tolerance * energy
            )
            if converged or n_passes == (most_passes or _MOST_PASSES):
                return Subspace(products, gram, energy + energy_gap, converged)


@dataclass(frozen=True, eq=False)
class SVD(FactorModel):
    """Truncated singular value decomposition with orthonormal product factors V and user factors M V."""

    name = "SVD"
    default_rank = 50

    @staticmethod
    def _factorize(shards: ShardedRatings, rank: int, seed: int) -> FactorJobs:
        bands = Bands.by_user(shards)
        subspace_vectors, gram, _, converged = compute_dominant_subspace(
            bands, rank, seed
        )
        if not converged:
            warnings.warn(
                f"The decomposition was still improving after {_MOST_PASSES} passes.",
                ShortFitWarning,
            )
        transform = orthonormalizer(gram)
        n_padding = max(0, rank - transform.shape[1])

        def to_basis(vectors: np.ndarray, ids: pa.Array) -> np.ndarray:
            # Pad the basis with random directions if the matrix rank is below the requested rank.
            return np.hstack(
                [vectors @ transform, normal_by_id(ids, n_padding, seed, "spare")]
            )

        basis = bands.mapped(subspace_vectors, to_basis).stored()
        users = bands.to_users(basis, transform.shape[1] + n_padding).stored()
        # Derive the leading components within the basis from the two small Gram matrices (Rayleigh-Ritz).
        whitening = orthonormalizer(basis.gram())
        eigenvectors = np.linalg.eigh(
            whitening.T @ users.gram() @ whitening
        ).eigenvectors[:, ::-1][:, :rank]
        signs = np.sign(
            eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(rank)]
        )
        rotation = whitening @ eigenvectors * signs

        def rotate(vectors: np.ndarray, ids: pa.Array) -> np.ndarray:
            return vectors @ rotation

        return {
            "user_factors": lambda: bands.factor_table(users, USER, rotate),
            "product_factors": lambda: bands.factor_table(basis, PRODUCT, rotate),
        }

    def explained_variance(self) -> DataFrame:
        """Return one row comparing user factor variance with the matrix's total column variance, including zeros."""
        n_users = self.ratings.shape.n_users
        n_raters = F.count("*")
        scaled_var = (
            var_pop("rating") + avg("rating") ** 2 * (n_users - n_raters) / n_users
        )
        product_var_df = self.ratings.cells.groupBy("product_id").agg(
            (scaled_var * n_raters / n_users).alias("variance")
        )
        entries_df = self.user_factors.select(
            posexplode("factors").alias("factor_no", "value")
        )
        factor_var_df = entries_df.groupBy("factor_no").agg(
            var_pop("value").alias("variance")
        )
        explained_df = factor_var_df.selectExpr(
            "int(count(*)) AS n_factors", "sum(variance) AS explained_variance"
        )
        ratio = clip(try_divide("explained_variance", "total_variance"), 0.0, 1.0)
        return (
            explained_df.filter(col("n_factors") > 0)
            .withColumn(
                "total_variance", product_var_df.agg(F.sum("variance")).scalar()
            )
            .select(
                "n_factors",
                "total_variance",
                "explained_variance",
                ratio.alias("ratio"),
            )
        )
