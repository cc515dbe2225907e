"""Verify model comparison reports by recomputing them from the stored splits, recommendations and predictions."""

import math
from collections import defaultdict
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from shelfrank import ModelSettings, StoredModels, TableStore, read_table
from shelfrank.plans import evaluation_sql, study
from shelfrank.plans.preparation_sql import ITEM_FEATURES
from shelfrank.plans.recommenders_sql import best_of
from tests.support import assert_same_rows, run_sql


def stored(store: TableStore, name: str) -> str:
    return f"read_parquet('{store.location(name).removeprefix('file:')}/*.parquet')"


@pytest.fixture(scope="module")
def tuned(spark, odd_dir):
    """Return the output store, the tuned model report and the report from its initial tuning step."""
    store = TableStore(spark)
    tuning_reports = []
    original_tune_models = study.tune_models
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            study,
            "tune_models",
            lambda *args: tuning_reports.append(original_tune_models(*args)),
        )
        return (
            store,
            study.tuned_model_report(spark, odd_dir, store.root),
            *tuning_reports,
        )


@pytest.mark.parametrize(
    "grid",
    ['{"depth": [1]}', '{"svd_rank": [0]}', '{"weights": [[1, 2]]}', '{"epochs": 3}'],
)
def test_invalid_grid_is_rejected_before_reading_input(spark, grid):
    with pytest.raises(ValueError):
        study.tune_models(spark, "nowhere", grid=grid)


class ReferenceEvaluator:
    """Reference implementation that computes report metrics locally, one recommendation list at a time."""

    def __init__(self, data_dir: str):
        self.catalog = {
            product: {}
            for (product,) in run_sql(data_dir, "SELECT product_id FROM products")[1]
        }
        for product, feature, value in run_sql(data_dir, ITEM_FEATURES)[1]:
            self.catalog[product][feature] = value
        self.shares = dict(run_sql(data_dir, evaluation_sql.ITEM_SHARE)[1])
        self.relevant = defaultdict(set)
        _, events = run_sql(
            data_dir,
            f"SELECT user_id, product_id, rating FROM ({evaluation_sql.DISTINCT_EVENTS})",
        )
        for user, product, rating in events:
            if rating >= 4:
                self.relevant[user].add(product)
        self.test = [event for event in events if event[0] in self.relevant]

    def cosine(self, left_id: str, right_id: str) -> float:
        left_features = self.catalog[left_id]
        right_features = self.catalog[right_id]
        dot = sum(
            value * right_features.get(feature, 0)
            for feature, value in left_features.items()
        )
        return dot and dot / math.hypot(*left_features.values()) / math.hypot(
            *right_features.values()
        )

    def quality(self, recs_by_user: dict, k: int) -> list[float]:
        def compute_user_metrics(user):
            hits = [
                rank
                for rank, product in enumerate(recs_by_user.get(user, ()), 1)
                if product in self.relevant[user]
            ]
            n_relevant = len(self.relevant[user])
            ideal_dcg = sum(
                1 / math.log2(rank + 2) for rank in range(min(n_relevant, k))
            )
            average_precision = sum(
                n_hits / rank for n_hits, rank in enumerate(hits, 1)
            ) / min(n_relevant, k)
            dcg = sum(1 / math.log2(rank + 1) for rank in hits)
            return (
                len(hits) / k,
                len(hits) / n_relevant,
                average_precision,
                dcg / ideal_dcg,
            )

        return np.mean(
            [compute_user_metrics(user) for user in self.relevant], axis=0
        ).tolist()

    def bias(self, recs_by_user: dict) -> list[float]:
        recommended = [product for recs in recs_by_user.values() for product in recs]
        pairs_per_user = (
            list(combinations([item for item in recs if item in self.catalog], 2))
            for recs in recs_by_user.values()
        )
        return [
            len(self.catalog.keys() & recommended) / len(self.catalog),
            fmean(
                -math.log2(self.shares.get(product, 1e-9) + 1e-9)
                for product in recommended
            ),
            fmean(
                1 - fmean(self.cosine(*pair) for pair in pairs)
                for pairs in pairs_per_user
                if pairs
            ),
        ]

    def reranked(
        self, candidates: list[tuple[str, float]], diversity_weight: float
    ) -> list[str]:
        scores = {
            product: score for product, score in candidates if product in self.catalog
        }
        selected = []
        min_score = min(scores.values(), default=0)
        max_score = max(scores.values(), default=0)

        def compute_mmr_score(product):
            relevance = (
                (scores[product] - min_score) / (max_score - min_score)
                if max_score > min_score
                else 0
            )
            mean_similarity = fmean(
                [self.cosine(product, item) for item in selected] or [0]
            )
            return round(
                (1 - diversity_weight) * relevance - diversity_weight * mean_similarity,
                9,
            )

        while len(selected) < min(10, len(scores)):
            selected.append(
                max(
                    (product for product in scores if product not in selected),
                    key=compute_mmr_score,
                )
            )
        return selected


def group_recommendations(df, *group_cols: str) -> dict:
    grouped_recs = defaultdict(lambda: defaultdict(list))
    for *group_key, user, _, product in sorted(
        df.select(*group_cols, "user_id", "rank", "product_id").collect()
    ):
        grouped_recs[tuple(group_key)][user].append(product)
    return grouped_recs


def test_tuned_report_matches_stored_models_recommendations_and_predictions(
    spark, odd_dir, tuned
):
    (store, report, tuning_report), evaluator = tuned, ReferenceEvaluator(odd_dir)
    grouped_recs = group_recommendations(
        store.read("tuned_lists"), "model", "k", "exclude_seen"
    )
    best_settings = dict(
        tuning_report.filter("best").select("model", "setting").collect()
    )
    predictions = {
        row[:3]: row.prediction for row in store.read("tuned_predictions").collect()
    }
    expected = []
    for (model, k, exclude_seen), recs in grouped_recs.items():
        errors = [
            abs(predictions[model, user, product] - rating)
            for user, product, rating in evaluator.test
        ]
        metrics = (
            *evaluator.quality(recs, k),
            math.sqrt(fmean(np.square(errors))),
            fmean(errors),
            *evaluator.bias(recs),
        )
        expected.append(
            (
                model,
                k,
                exclude_seen,
                best_settings[model],
                *metrics,
                len(evaluator.relevant),
            )
        )
    assert len(expected) == 24
    assert_same_rows(report, expected)
    assert [dtype for _, dtype in report.dtypes] == [
        "string",
        "int",
        "boolean",
        "string",
        *["double"] * 9,
        "bigint",
    ]

    stored_models = StoredModels(store)
    users = store.read("tuned_predictions")
    assert stored_models.settings == ModelSettings.given(spark, store.root)
    models = stored_models.load(["cb", "hybrid"])
    for key, k, exclude_seen in (("cb", 5, False), ("hybrid", 20, True)):
        assert (
            group_recommendations(models[key].recommend(users, k, exclude_seen))[()]
            == grouped_recs[models[key].name, k, exclude_seen]
        )
