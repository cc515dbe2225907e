"""Fit and run multiple models concurrently. A model that is also a hybrid member is computed only once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfrank.functions.hashing import DEFAULT_SEED
from shelfrank.models.base import Recommender, max_k_per_user
from shelfrank.models.content import ContentModel
from shelfrank.models.hybrid import Hybrid
from shelfrank.models.neighborhood import ItemCF, UserCF
from shelfrank.models.neural import NeuralCF
from shelfrank.models.nmf import NMF
from shelfrank.models.settings import ModelSettings
from shelfrank.models.svd import SVD
from shelfrank.operators.ranking import blend_depth
from shelfrank.operators.ratings import Ratings
from shelfrank.operators.relational import (
    skew_safe_join,
    union_tables,
    union_with_label,
)
from shelfrank.session import materialize, materialize_and_cleanup, run_concurrently

# Model registry. Requests and jobs select a model by its key.
MODELS: dict[str, type[Recommender]] = {
    "cb": ContentModel,
    "ucf": UserCF,
    "icf": ItemCF,
    "svd": SVD,
    "nmf": NMF,
    "ncf": NeuralCF,
    "hybrid": Hybrid,
}
_HYBRID_MEMBERS = {"content": "cb", "svd": "svd", "ncf": "ncf"}


def base_model_keys(keys: Iterable[str]) -> list[str]:
    """Validate the keys and return the distinct base model keys, expanding the hybrid into its members."""
    if unknown := set(keys) - set(MODELS):
        raise ValueError(
            f"Unknown model in {sorted(unknown)}; choose from {list(MODELS)}."
        )
    return sorted(
        {*keys, *(_HYBRID_MEMBERS.values() if "hybrid" in keys else ())} - {"hybrid"}
    )


def build_default_hybrid(
    base_models: Mapping[str, Recommender], settings: ModelSettings
) -> Hybrid:
    """Build a hybrid from the content, SVD and neural CF models in ``base_models``."""
    return Hybrid(
        {name: base_models[key] for name, key in _HYBRID_MEMBERS.items()},
        settings.weights,
    )


def fit_models(
    interactions: DataFrame | Ratings,
    products: DataFrame | None = None,
    keys: Sequence[str] = tuple(MODELS),
    seed: int = DEFAULT_SEED,
    settings: ModelSettings = ModelSettings(),
) -> dict[str, Recommender]:
    """Fit the models with the given keys on the same data. The hybrid reuses the fitted base models."""
    fit_fns = {
        key: partial(MODELS[key].fit, **settings.options(key, seed))
        for key in base_model_keys(keys)
    }
    if len(fit_fns) <= 1:
        return {key: fit(interactions, products) for key, fit in fit_fns.items()}
    ratings = Ratings.of(interactions)
    jobs = {key: partial(fit, ratings, products) for key, fit in fit_fns.items()}
    base_models = run_concurrently(
        ratings.cells.sparkSession, jobs, ratings.fills_cluster
    )
    return {
        key: base_models.get(key) or build_default_hybrid(base_models, settings)
        for key in keys
    }


def _base_models(model: Recommender) -> list[Recommender]:
    """Return a hybrid's members, or the model itself if it is not a hybrid."""
    return list(model.members.values()) if isinstance(model, Hybrid) else [model]


def _union_member_results(
    hybrid: Hybrid, results: Mapping[Recommender, DataFrame]
) -> DataFrame:
    return union_with_label(
        {name: results[member] for name, member in hybrid.members.items()}, "member"
    )


def _rank_once(
    models: Mapping[str, Recommender],
    requests: Mapping[str, DataFrame],
    blocked: DataFrame | None,
    exclude_seen: bool,
) -> dict[str, DataFrame]:
    """Run each base model once. Hybrids get a ranking per (user_id, k); others get one per user covering every k."""
    base_requests: dict[Recommender, list[DataFrame]] = defaultdict(list)
    for name, model in models.items():
        depth = blend_depth(col("k")) if isinstance(model, Hybrid) else col("k")
        for base in _base_models(model):
            base_requests[base].append(
                requests[name].select("user_id", depth.alias("k"))
            )
    if not base_requests:
        return {}

    def compute_rankings(base: Recommender) -> DataFrame:
        return materialize_and_cleanup(
            partial(
                base.recommend,
                union_tables(base_requests[base]),
                col("k"),
                exclude_seen,
                blocked,
            )
        )

    spark = next(iter(requests.values())).sparkSession
    sequential = any(base.fills_cluster for base in base_requests)
    rankings = run_concurrently(
        spark,
        {base: partial(compute_rankings, base) for base in base_requests},
        sequential,
    )
    return {
        name: (
            model.blend(requests[name], _union_member_results(model, rankings))
            if isinstance(model, Hybrid)
            else rankings[model]
        )
        for name, model in models.items()
    }


def recommend_all(
    models: Mapping[str, Recommender],
    users: DataFrame,
    k: int,
    blocked: DataFrame | None = None,
    exclude_seen: bool = True,
) -> dict[str, DataFrame]:
    """Return each model's ``recommend(users, k, exclude_seen, blocked)`` result, keyed by model name."""
    requests = materialize(max_k_per_user(users, k))
    rankings = _rank_once(
        models, dict.fromkeys(models, requests), blocked, exclude_seen
    )
    return {
        name: ranked_df.filter(col("rank") <= k).drop("k")
        for name, ranked_df in rankings.items()
    }


def recommend_each(
    models: Mapping[str, Recommender],
    requests: Mapping[str, DataFrame],
    blocked: DataFrame | None = None,
    exclude_seen: bool = True,
) -> dict[str, DataFrame]:
    """Join each model's requests to its recommendations. Requests contain user_id and k, and may repeat a user."""
    join_keys = {
        name: ["user_id", "k"] if isinstance(model, Hybrid) else ["user_id"]
        for name, model in models.items()
    }
    return {
        name: skew_safe_join(requests[name], ranked_df, join_keys[name]).filter(
            col("rank") <= col("k")
        )
        for name, ranked_df in _rank_once(
            models, requests, blocked, exclude_seen
        ).items()
    }


def predict_all(
    models: Mapping[str, Recommender], pairs: DataFrame
) -> dict[str, DataFrame]:
    """Return each model's ``predict(pairs)`` result, keyed by model name."""

    def predict(base: Recommender) -> DataFrame:
        return materialize(base.predict(pairs))

    jobs = {
        base: partial(predict, base)
        for model in models.values()
        for base in _base_models(model)
    }
    predictions = run_concurrently(
        pairs.sparkSession, jobs, in_turn=any(base.fills_cluster for base in jobs)
    )
    return {
        name: (
            model.average(_union_member_results(model, predictions))
            if isinstance(model, Hybrid)
            else predictions[model]
        )
        for name, model in models.items()
    }
