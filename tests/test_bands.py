"""Test rating matrix multiplication with shards grouped into bands and vectors packed into blocks."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length
from pyspark.sql.classic.dataframe import DataFrame

from shelfrank import SVD, Ratings
from shelfrank.kernels.shard import PRODUCT, USER
from shelfrank.models import svd
from shelfrank.operators.bands import Bands
from shelfrank.operators.relational import small_table
from shelfrank.operators.shards import ShardedRatings
from tests.support import settings


def make_ratings(spark, matrix: np.ndarray) -> Ratings:
    rows = [(int(u), int(p), float(matrix[u, p])) for u, p in zip(*np.nonzero(matrix))]
    return Ratings.of(
        small_table(spark, rows, "user_id long, product_id long, rating double")
    )


def record_shuffle_sizes(monkeypatch) -> list[int]:
    """Record the number of values in each shuffle of packed vectors to tiles."""
    shuffle_sizes = []
    original_repartition = DataFrame.repartitionById

    def repartition_spy(df, *args):
        if size_exprs := [
            F.sum(length(name)) for name, dtype in df.dtypes if dtype == "binary"
        ]:
            shuffle_sizes.append(
                sum(size or 0 for size in df.agg(*size_exprs).first()) // 8
            )
        return original_repartition(df, *args)

    monkeypatch.setattr(DataFrame, "repartitionById", repartition_spy)
    return shuffle_sizes


@pytest.mark.parametrize("long_history", [False, True])
def test_block_multiplication_matches_dense_multiplication(
    spark, scalable_plans, long_history
):
    rng = np.random.default_rng(0)
    matrix = rng.uniform(1, 5, (90, 40)) * (np.add.outer(range(90), range(40)) % 7 == 0)
    matrix[0] += long_history
    initial_vectors = rng.normal(size=(90, 7))
    transform = rng.normal(size=(7, 5))
    with settings(spark, {"spark.shelfrank.tile_entries": 200}):
        bands = Bands.by_user(ShardedRatings.by_user(make_ratings(spark, matrix), 100))
    assert bands.n_bands == 3 and bands.shards.splits_users == long_history
    sketch = bands.sketch(
        lambda ids: initial_vectors[[int(id.split()[1]) for id in ids.to_pylist()]], 7
    ).stored()
    products = bands.round_trip(sketch, transform, shift=2.5).stored()
    expected = (
        (matrix.T @ matrix - 2.5 * np.eye(40)) @ matrix.T @ initial_vectors @ transform
    )
    for side, blocks, dense in (
        (PRODUCT, products, expected),
        (USER, bands.to_users(products, 5), matrix @ expected),
    ):
        actual = [
            factors for _, factors in sorted(bands.factor_table(blocks, side).collect())
        ]
        np.testing.assert_allclose(actual, dense, rtol=1e-9)


@pytest.mark.filterwarnings("ignore::shelfrank.models.factors.ShortFitWarning")
def test_svd_shuffles_far_fewer_vectors_than_ratings(spark, monkeypatch):
    ratings = make_ratings(
        spark, 4.0 * (np.random.default_rng(0).random((400, 300)).argsort() < 10)
    )
    monkeypatch.setattr(svd, "_MOST_PASSES", 1)
    shuffle_sizes = record_shuffle_sizes(monkeypatch)
    with settings(spark, {"spark.shelfrank.shard_ratings": 400}):
        SVD.fit(ratings)
    assert max(shuffle_sizes) < 0.25 * 80 * ratings.shape.n_cells
