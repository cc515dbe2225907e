"""Model fitting deletes checkpoints as soon as they are no longer needed, without waiting for garbage collection."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from shelfrank import NMF, SVD, NeuralCF, Ratings
from shelfrank.models import nmf, svd
from shelfrank.operators.bands import Bands
from shelfrank.operators.shards import ShardedRatings
from shelfrank.session import CheckpointTracker, materialize, run_concurrently
from tests.test_bands import make_ratings


@pytest.fixture(scope="module")
def ratings(spark) -> Ratings:
    rng = np.random.default_rng(0)
    return make_ratings(
        spark, rng.uniform(1, 5, (50, 45)) * (rng.random((50, 45)) < 0.2)
    )


class Checkpoints:
    """Records every checkpointed DataFrame, keeping a reference so garbage collection cannot clean up its files."""

    def __init__(self, monkeypatch):
        self._made = []
        self.counts = []
        original_checkpoint = DataFrame.checkpoint

        def spy_checkpoint(df):
            checkpointed_df = original_checkpoint(df)
            checkpoint_dir = urlparse(
                checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
            ).path
            self._made.append((checkpointed_df, Path(checkpoint_dir)))
            self.counts.append(len(self.on_disk()))
            return checkpointed_df

        monkeypatch.setattr(DataFrame, "checkpoint", spy_checkpoint)

    def on_disk(self) -> list[list[str]]:
        return sorted(
            df.columns for df, checkpoint_dir in self._made if checkpoint_dir.exists()
        )


def test_tracker_deletes_only_superseded_checkpoints_in_its_scope(spark, monkeypatch):
    checkpoints = Checkpoints(monkeypatch)

    def create_checkpoint(column_name):
        return materialize(spark.range(3).toDF(column_name))

    create_checkpoint("before")
    with CheckpointTracker() as tracker:
        run_concurrently(spark, {"other": lambda: create_checkpoint("other_thread")})
        with CheckpointTracker():
            intermediate_df = create_checkpoint("spent")
        with tracker.superseded():
            result = materialize(intermediate_df.toDF("result"))
    assert checkpoints.on_disk() == [["before"], ["other_thread"], ["result"]]
    assert sorted(result.collect()) == [(0,), (1,), (2,)]


def test_subspace_iteration_keeps_at_most_two_checkpoints(ratings, monkeypatch):
    bands = Bands.by_user(ShardedRatings.by_user(ratings, 1_000))
    checkpoints = Checkpoints(monkeypatch)
    svd.compute_dominant_subspace(bands, 2, seed=0, tolerance=-1, most_passes=3)
    assert checkpoints.counts == [1, 2, 2, 2]


def test_ncf_checkpoint_count_is_stable_across_epochs(ratings, monkeypatch):
    checkpoints = Checkpoints(monkeypatch)
    NeuralCF.fit(ratings, epochs=3)
    first, second, third = checkpoints.counts[-5:-2]
    assert first == second == third


def test_ncf_fit_keeps_only_embedding_checkpoints(ratings, monkeypatch):
    checkpoints = Checkpoints(monkeypatch)
    model = NeuralCF.fit(ratings, epochs=1)
    assert checkpoints.on_disk() == [["product_id", "factors"], ["user_id", "factors"]]
    assert model.predict(ratings.cells).filter("known").count() == ratings.shape.n_cells


def test_svd_fit_keeps_only_factor_checkpoints(ratings, monkeypatch):
    checkpoints = Checkpoints(monkeypatch)
    model = SVD.fit(ratings, n_factors=20)
    assert checkpoints.on_disk() == [["product_id", "factors"], ["user_id", "factors"]]
    assert model.predict(ratings.cells).filter("known").count() == ratings.shape.n_cells


@pytest.mark.filterwarnings("ignore::shelfrank.models.factors.ShortFitWarning")
def test_nmf_checkpoint_count_is_stable_across_iterations(ratings, monkeypatch):
    monkeypatch.setattr(nmf, "_MOST_ITERATIONS", 3)
    monkeypatch.setattr(nmf, "_LEAST_SHARE", 0)
    monkeypatch.setattr(nmf, "_has_levelled_off", lambda *_: False)
    checkpoints = Checkpoints(monkeypatch)
    NMF.fit(ratings, n_factors=15)
    assert checkpoints.counts[-6:-4] == checkpoints.counts[-4:-2]
