"""Non-negative matrix factorisation (NMF) of the rating matrix."""

from __future__ import annotations

import logging
import warnings
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    posexplode,
    size,
    sqrt,
    try_divide,
)

from shelfrank.functions.numeric import dot
from shelfrank.kernels.linear import descend
from shelfrank.kernels.measures import safe_reciprocal
from shelfrank.kernels.shard import PRODUCT, USER
from shelfrank.models.factors import FactorJobs, FactorModel, ShortFitWarning
from shelfrank.models.svd import Subspace, compute_dominant_subspace
from shelfrank.operators.bands import Bands
from shelfrank.operators.relational import skew_safe_join, union_tables
from shelfrank.operators.shards import ShardedRatings, ShardedVectors
from shelfrank.session import CheckpointTracker, run_concurrently

_MOST_ITERATIONS = 300

# A fit must reach this fraction of the best unconstrained factorisation's gain before it can stop early.
_LEAST_SHARE = 0.85

# Past that threshold, stop when the projected improvement is below this fraction of the current gain.
_TOLERANCE = 0.005

# A pass over the ratings costs far more than a coordinate descent sweep, so the fast fit runs several sweeps per pass
# (Gillis and Glineur, 2012).
_QUICK_SWEEPS = 10

# Convergence criteria for the singular vectors that initialise the fallback fit.
_STRICT_TOLERANCE = 1e-9
_MAX_STRICT_PASSES = 300

# Initial factor values below this threshold are treated as zero.
_NEGLIGIBLE = 1e-6

_log = logging.getLogger(__name__)


class _FitResult(NamedTuple):
    gain: float  # the matrix's sum of squares minus the residual sum of squares
    users: ShardedVectors
    products: ShardedVectors


def _has_levelled_off(values: list[float], tolerance: float) -> bool:
    """Return whether an increasing series has converged, assuming its increments keep decaying at the latest rate.

    The last increment alone is not enough: on data without low-rank structure, increments are small but persistent.
    """
    if len(values) < 3:
        return False
    prev_delta, delta = np.diff(values[-3:])
    threshold = tolerance * values[-1]
    return delta <= threshold / 100 or (
        delta <= threshold and delta * delta <= threshold * (prev_delta - delta)
    )


def _split_by_sign(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.hstack([vectors, -vectors]), 0)


def _start(
    bands: Bands, subspace: Subspace, rank: int
) -> tuple[ShardedVectors, ShardedVectors]:
    """Initialise the user and product factors with NNDSVDa (Boutsidis and Gallopoulos, 2008).

    Each pair of singular vectors contributes its positive or negative parts, whichever have the larger product of
    norms. Zeros are replaced with the mean of the full matrix.
    """
    eigenvalues, eigenvectors = (
        np.flip(values, -1)[..., :rank] for values in np.linalg.eigh(subspace.gram)
    )
    transform = eigenvectors * safe_reciprocal(
        np.sqrt(eigenvalues * (eigenvalues > 1e-15 * eigenvalues[0]))
    )
    transform = np.pad(transform, ((0, 0), (0, rank - len(eigenvalues))))
    products = bands.mapped(
        subspace.vectors, lambda vectors, _: _split_by_sign(vectors @ transform)
    ).stored()
    users = bands.to_users(
        products,
        2 * rank,
        lambda sums, _: _split_by_sign(sums[:, :rank] - sums[:, rank:]),
    ).stored()
    stats_jobs = {
        USER: users.gram,
        PRODUCT: products.gram,
        "total": bands.shards.rating_sum,
    }
    *grams, rating_sum = run_concurrently(users.rows.sparkSession, stats_jobs).values()
    norms = [np.sqrt(np.diag(gram)) for gram in grams]
    weights = norms[0] * norms[1]
    selected_columns = np.arange(rank) + rank * (weights[rank:] > weights[:rank])
    mean = rating_sum / (bands.shape.n_users * bands.shape.n_products)

    def init_factors(
        side_norms: np.ndarray, split_vectors: np.ndarray, ids: pa.Array
    ) -> np.ndarray:
        factors = (split_vectors * np.sqrt(weights) * safe_reciprocal(side_norms))[
            :, selected_columns
        ]
        return np.where(factors < _NEGLIGIBLE, mean, factors)

    df = union_tables(
        bands.by_id(side, partial(init_factors, norm))
        for side, norm in zip((users, products), norms)
    )
    initial_factors = bands.shards.placed(df).stored()
    return (
        initial_factors.of_side(USER),
        bands.shards.total(initial_factors.of_side(PRODUCT)).stored(),
    )


def _run_alternating_updates(
    bands: Bands, subspace: Subspace, rank: int, n_sweeps: int, least_gain: float
) -> _FitResult:
    """Alternate user and product updates, stopping early once the gain has reached ``least_gain`` and converged."""
    with CheckpointTracker() as checkpoints:
        users, products = _start(bands, subspace, rank)
        shards, product_gram, gains = bands.shards, products.gram(), [0.0]
        for _ in range(_MOST_ITERATIONS):
            with checkpoints.superseded():
                users, user_gram, sums = shards.revise_users(
                    users, products, partial(descend, product_gram, n_sweeps)
                )
                products = shards.revise(
                    products, sums, partial(descend, user_gram, n_sweeps)
                ).stored()
            product_gram, cross_gram = products.grams()
            gains.append(2 * np.trace(cross_gram) - np.sum(user_gram * product_gram))
            if gains[-1] >= least_gain and _has_levelled_off(gains, _TOLERANCE):
                break
    _log.info(
        "%d iterations of %d sweeps gained %g", len(gains) - 1, n_sweeps, gains[-1]
    )
    return _FitResult(gains[-1], users, products)


@dataclass(frozen=True, eq=False)
class NMF(FactorModel):
    """Non-negative matrix factorisation by coordinate descent over all cells, with NNDSVDa initialisation.

    A fast fit from approximate singular vectors is enough for most datasets. If it converges below the target gain, a
    fallback fit restarts from high-precision singular vectors, with one sweep per iteration. Ratings without low-rank
    structure may not allow a good fit. The fallback then runs to the iteration limit and emits a ``ShortFitWarning``.
    """

    name = "NMF"
    default_rank = 15

    @staticmethod
    def _factorize(shards: ShardedRatings, rank: int, seed: int) -> FactorJobs:
        bands = Bands.by_user(shards)
        subspace = compute_dominant_subspace(bands, rank, seed)
        fit = _run_alternating_updates(
            bands, subspace, rank, _QUICK_SWEEPS, least_gain=0.0
        )
        if fit.gain < _LEAST_SHARE * subspace.best_fit:
            subspace = compute_dominant_subspace(
                bands, rank, seed, _STRICT_TOLERANCE, _MAX_STRICT_PASSES
            )
        min_gain = _LEAST_SHARE * subspace.best_fit
        if fit.gain < min_gain:
            fit = max(
                fit,
                _run_alternating_updates(bands, subspace, rank, 1, min_gain),
                key=lambda result: result.gain,
            )
        if fit.gain < min_gain:
            summary = f"{fit.gain / subspace.best_fit:.1%} of the best possible fit, short of {_LEAST_SHARE:.0%}"
            warnings.warn(
                f"After {_MOST_ITERATIONS} iterations the factors reach {summary}.",
                ShortFitWarning,
            )
        return {
            "user_factors": lambda: shards.factor_table(fit.users, USER),
            "product_factors": lambda: shards.factor_table(fit.products, PRODUCT),
        }

    def reconstruction_error(self) -> DataFrame:
        """Return one row with the Frobenius error. Unrated cells are accounted for via the two Gram matrices."""

        def compute_gram(factors_df: DataFrame, output_col: str) -> DataFrame:
            entries_df = factors_df.select(
                "factors", posexplode("factors").alias("i", "a")
            ).filter(col("a") != 0)
            terms_df = entries_df.select(
                "i", "a", posexplode("factors").alias("j", "b")
            )
            return terms_df.groupBy("i", "j").agg(
                F.sum(col("a") * col("b")).alias(output_col)
            )

        grams_df = compute_gram(self.user_factors, USER).join(
            compute_gram(self.product_factors, PRODUCT), ["i", "j"]
        )
        fitted_squares = coalesce(
            grams_df.agg(F.sum(col(USER) * col(PRODUCT))).scalar(), lit(0.0)
        )
        rated_df = skew_safe_join(
            self.ratings.cells, self.user_factors.toDF("user_id", USER), "user_id"
        )
        sums_df = skew_safe_join(
            rated_df, self.product_factors.toDF("product_id", PRODUCT), "product_id"
        ).agg(
            F.max(size(USER)).alias("n_factors"),
            F.sum(col("rating") * col("rating")).alias("squares"),
            F.sum(col("rating") * dot(USER, PRODUCT)).alias("agreement"),
        )
        error = sqrt(
            greatest(col("squares") - 2 * col("agreement") + fitted_squares, lit(0.0))
        )
        return (
            sums_df.filter(col("n_factors").isNotNull())
            .select(
                "n_factors", sqrt("squares").alias("matrix_norm"), error.alias("error")
            )
            .withColumn("relative_error", try_divide("error", "matrix_norm"))
        )
