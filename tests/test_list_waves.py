"""Large recommendation outputs are joined to product features in batches, and model checkpoints are released."""

import pytest

from shelfrank import ContentModel, ItemCF
from shelfrank.models.lineup import recommend_all
from shelfrank.session import (
    CheckpointTracker,
    lasting_tables,
    materialize,
    materialize_and_cleanup,
    run_concurrently,
)
from tests.support import assert_same_rows, settings
from tests.test_working_tables import Checkpoints


@pytest.fixture(scope="module")
def products(spark):
    return spark.range(30).selectExpr(
        "string(id) AS product_id",
        "'made up' AS product_name",
        "string(id % 4) AS category",
        "string(id % 3) AS brand",
        "string(id % 5) AS tags",
        "1D + id AS price",
        "1D + id % 5 AS avg_rating",
        "1D AS popularity",
    )


def test_cleanup_removes_intermediate_checkpoints_and_keeps_persistent_ones(
    spark, monkeypatch
):
    checkpoints = Checkpoints(monkeypatch)

    def make_checkpoint(column_name):
        return materialize(spark.range(3).toDF(column_name))

    def build():
        with lasting_tables():
            run_concurrently(spark, {"cached": lambda: make_checkpoint("cached")})
        with CheckpointTracker():
            return run_concurrently(spark, {"job": lambda: make_checkpoint("spent")})[
                "job"
            ].toDF("result")

    assert materialize_and_cleanup(build).count() == 3
    assert checkpoints.on_disk() == [["cached"], ["result"]]


def test_models_are_reusable_after_search_checkpoint_cleanup(spark, products):
    ratings = spark.range(90).selectExpr(
        "id % 11 AS user_id", "string(id % 23) AS product_id", "1D + id % 5 AS rating"
    )
    models = {"cb": ContentModel.fit(ratings, products), "icf": ItemCF.fit(ratings)}
    with settings(
        spark, {"spark.shelfrank.tile_targets": 20, "spark.shelfrank.unpruned_pairs": 1}
    ):
        first, second = (recommend_all(models, ratings, 3) for _ in range(2))
    for name in models:
        assert_same_rows(first[name], second[name])
