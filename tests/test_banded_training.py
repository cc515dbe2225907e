"""Test that strata in the same task share one copy of each embedding without changing training results."""

import numpy as np

from shelfrank import NeuralCF
from shelfrank.operators import strata
from tests.test_bands import make_ratings, record_shuffle_sizes


def test_banding_shuffles_fewer_embeddings_without_changing_results(spark, monkeypatch):
    rng = np.random.default_rng(0)
    ratings = make_ratings(
        spark, rng.uniform(1, 5, (120, 120)) * (rng.random((120, 120)) < 0.2)
    )
    # The dense layers are part of the same shuffles, so keep their size negligible.
    options = {"epochs": 2, "shard_rows": 100, "hidden": (2,)}
    with monkeypatch.context() as patch:
        patch.setattr(strata, "_MOST_STRATA_PER_BAND", 1, raising=False)
        unbanded = NeuralCF.fit(ratings, **options)
    strata_df = strata.with_strata(ratings, strata.cheapest_grid(ratings, 100), 100)
    unbanded_size = 64 * sum(
        strata_df.select(key, "tile").distinct().count()
        for key in ("user_id", "product_id")
    )
    shuffle_sizes = record_shuffle_sizes(monkeypatch)
    banded = NeuralCF.fit(ratings, **options)
    assert max(shuffle_sizes) < 0.7 * unbanded_size
    np.testing.assert_allclose(banded.losses, unbanded.losses, rtol=1e-9)
    tables = (
        sorted(model.tables()["ncf_weights"].collect()) for model in (banded, unbanded)
    )
    np.testing.assert_allclose(
        *(np.concatenate([row.weights for row in table]) for table in tables), atol=1e-9
    )
