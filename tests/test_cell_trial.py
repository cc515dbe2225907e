"""Test that a similarity join builds cells only for metrics where a trial run shows that they prune pairs."""

import numpy as np
import pytest

from shelfrank.operators import similarity
from shelfrank.operators.relational import small_table
from tests.support import assert_same_rows, record_cell_visits, settings


@pytest.mark.parametrize("clustered", [False, True])
def test_cell_search_is_used_only_for_clustered_vectors(
    spark, monkeypatch, scalable_plans, clustered
):
    rng = np.random.default_rng(0)
    n = 600
    metrics = ["cosine", "euclidean"]
    vectors = clustered * rng.normal(size=(10, 64))[np.arange(n) % 10] + rng.normal(
        0, 0.1, (n, 64)
    )
    df = small_table(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<double>"
    )
    expected = similarity.similarity_join(df, metrics=metrics).collect()
    passes = record_cell_visits(monkeypatch)
    monkeypatch.setattr(similarity, "_TRIAL_VECTORS", 300, raising=False)
    with settings(
        spark,
        {"spark.shelfrank.unpruned_pairs": 1_000, "spark.shelfrank.tile_targets": 250},
    ):
        assert_same_rows(similarity.similarity_join(df, metrics=metrics), expected)
    assert bool(passes) == clustered
