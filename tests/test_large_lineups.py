"""Check that models large enough to saturate the cluster run sequentially to limit peak shuffle disk usage."""

import threading

import pytest

from shelfrank import SVD, NeuralCF, Ratings
from shelfrank.models import fit_models
from tests.support import settings


@pytest.mark.parametrize(("shard_ratings", "side_by_side"), [(5, False), (100, True)])
def test_only_small_fits_run_concurrently(
    spark, monkeypatch, shard_ratings, side_by_side
):
    barrier = threading.Barrier(2, timeout=3)

    def detect_concurrent_fit(*_, **options) -> list[bool]:
        try:
            barrier.wait()
        except threading.BrokenBarrierError:
            return [False]
        return [True]

    for model in (SVD, NeuralCF):
        monkeypatch.setattr(model, "fit", detect_concurrent_fit)
    ratings = Ratings.of(
        spark.range(60).selectExpr(
            "id % 11 AS user_id", "id % 7 AS product_id", "4D AS rating"
        )
    )
    with settings(spark, {"spark.shelfrank.shard_ratings": shard_ratings}):
        assert fit_models(ratings, keys=["svd", "ncf"]) == {
            "svd": [side_by_side],
            "ncf": [side_by_side],
        }
