"""Check that a large k-NN graph reaches its target recall with a few large hubs per vector, even on unclustered data."""

import numpy as np

from shelfrank.kernels import local_join
from shelfrank.kernels.measures import MEASURES
from shelfrank.operators import neighbor_graph
from shelfrank.operators.relational import small_table
from shelfrank.operators.similarity import approx_similarity_join
from tests.support import settings
from tests.test_searches import assert_approximates_exact_join


def test_unclustered_vectors_are_assigned_to_few_hubs(
    spark, monkeypatch, scalable_plans
):
    n = 1_500
    metrics = ["jaccard", "euclidean"]
    member_counts = []
    refine_graph = neighbor_graph._refined
    vectors = np.random.default_rng(0).normal(size=(n, 64))
    vectors_df = small_table(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<double>"
    )

    def spy_refine_graph(graph, members, *sizes):
        member_counts.append(members.count())
        assert sum(member_counts) < 30 * n * len(metrics)
        return refine_graph(graph, members, *sizes)

    monkeypatch.setattr(neighbor_graph, "_refined", spy_refine_graph)
    with settings(spark, {"spark.shelfrank.tile_queries": 1_000}):
        actual = approx_similarity_join(vectors_df, metrics).collect()
    assert member_counts
    assert_approximates_exact_join(actual, vectors_df, metrics)


def test_batched_scoring_of_large_hub_preserves_top_k(monkeypatch):
    n, k, n_new = 300, 5, 200
    monkeypatch.setattr(local_join, "_SCORES_AT_ONCE", 7 * n)
    vectors = np.random.default_rng(0).normal(size=(n, 16))
    members = np.arange(n)
    for metric in ("cosine", "jaccard", "pearson", "euclidean"):
        join = local_join.LocalJoin(metric, vectors, np.full(n, -np.inf), k)
        query_ids, neighbor_ids, _ = join.best(
            np.zeros(n, int), members, members < n_new
        )
        scores = MEASURES[metric](vectors, 0)(vectors).round(9)
        scores[n_new:, n_new:] = -np.inf
        assert np.array_equal(query_ids, np.repeat(members, k))
        assert np.array_equal(
            neighbor_ids.reshape(n, k), np.argsort(-scores, kind="stable")[:, :k]
        )
