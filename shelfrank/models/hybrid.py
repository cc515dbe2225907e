"""A weighted ensemble of recommenders."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from shelfrank.functions.hashing import DEFAULT_SEED
from shelfrank.functions.numeric import NEUTRAL_RATING
from shelfrank.models.base import RECOMMENDATION_COLUMNS, Recommender, max_k_per_user
from shelfrank.models.content import ContentModel
from shelfrank.models.neural import NeuralCF
from shelfrank.models.svd import SVD
from shelfrank.operators.ranking import blend, blend_depth
from shelfrank.operators.ratings import PAIR_KEYS, Ratings
from shelfrank.operators.relational import union_with_label
from shelfrank.session import materialize, run_concurrently

# Member weights for the default ensemble.
DEFAULT_WEIGHTS = {"content": 0.2, "svd": 0.3, "ncf": 0.5}

# Fits a model from the ratings and the catalog, such as any recommender's ``fit`` method.
Fit = Callable[[Ratings, DataFrame | None], Recommender]


def _validate_weights(
    members: Mapping[str, object], weights: Sequence[float] | None
) -> list[float]:
    if not members:
        raise ValueError("A hybrid needs at least one member.")
    if weights is not None and len(weights) != len(members):
        raise ValueError(f"Got {len(weights)} weights for {len(members)} members.")
    return (
        [1 / len(members)] * len(members)
        if weights is None
        else [float(weight) for weight in weights]
    )


class Hybrid(Recommender):
    """Blends fitted ``members``, keyed by name, using one weight per member. Weights are equal by default."""

    name = "Hybrid"

    def __init__(
        self, members: Mapping[str, Recommender], weights: Sequence[float] | None = None
    ):
        self.members = dict(members)
        self.weights = dict(zip(members, _validate_weights(members, weights)))

    @classmethod
    def fit(
        cls,
        interactions: DataFrame | Ratings,
        products: DataFrame | None = None,
        members: Mapping[str, Recommender | Fit] | None = None,
        weights: Sequence[float] | None = None,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """Fit any unfitted members on the same data. Defaults to the content, SVD and neural CF ensemble."""
        if members is None:
            members = {
                "content": ContentModel.fit,
                "svd": partial(SVD.fit, seed=seed),
                "ncf": partial(NeuralCF.fit, seed=seed),
            }
            weights = (
                [DEFAULT_WEIGHTS[name] for name in members]
                if weights is None
                else weights
            )
        weights = _validate_weights(members, weights)
        ratings = Ratings.of(interactions)
        unfitted = {
            name: fit
            for name, fit in members.items()
            if not isinstance(fit, Recommender)
        }
        jobs = {name: partial(fit, ratings, products) for name, fit in unfitted.items()}
        return cls(
            {
                **members,
                **run_concurrently(
                    ratings.cells.sparkSession, jobs, ratings.fills_cluster
                ),
            },
            weights,
        )

    @property
    def fills_cluster(self) -> bool:
        return any(member.fills_cluster for member in self.members.values())

    @property
    def _weight(self) -> Column:
        return coalesce(
            *(
                when(col("member") == name, weight)
                for name, weight in self.weights.items()
            )
        )

    def member_lists(
        self,
        requests: DataFrame,
        exclude_seen: bool = True,
        blocked: DataFrame | None = None,
    ) -> DataFrame:
        """Return each ``member``'s recommendations, with enough candidates to blend the (user_id, k) ``requests``."""

        def rank_candidates(member: Recommender) -> DataFrame:
            candidates = member.recommend(
                requests, blend_depth(col("k")), exclude_seen, blocked
            )
            return materialize(candidates) if self.fills_cluster else candidates

        jobs = {
            name: partial(rank_candidates, member)
            for name, member in self.members.items()
        }
        return union_with_label(
            run_concurrently(requests.sparkSession, jobs, self.fills_cluster), "member"
        )

    def blend(self, requests: DataFrame, member_rankings: DataFrame) -> DataFrame:
        """Return one blended ranking per distinct (user_id, k) request, marked personalized if any member's is.

        Score scaling depends on the number of candidates per member, so the result for a smaller k is not
        necessarily a prefix of the result for a larger k.
        """
        max_k = requests.agg(F.max("k")).first()[0] or 0
        request_rankings = member_rankings.join(
            requests.select("user_id", "k").distinct(), "user_id"
        )
        candidates = request_rankings.filter(col("rank") <= blend_depth(col("k")))
        blended = blend(
            candidates,
            ["user_id", "k"],
            "member",
            self._weight,
            max_k,
            flags=["personalized"],
        )
        return blended.filter(col("rank") <= col("k")).select(
            *RECOMMENDATION_COLUMNS, "k"
        )

    def recommend(
        self,
        users: DataFrame,
        k: int | Column = 10,
        exclude_seen: bool = True,
        blocked: DataFrame | None = None,
    ) -> DataFrame:
        requests = materialize(max_k_per_user(users, k))
        return self.blend(
            requests, self.member_lists(requests, exclude_seen, blocked)
        ).drop("k")

    def average(self, member_predictions: DataFrame) -> DataFrame:
        """Pivot predictions to one column per ``member`` and add the weighted mean of the non-null values."""
        value = col("prediction")
        member_cols = [
            F.max(when(col("member") == name, value)).alias(f"{name}_prediction")
            for name in self.members
        ]
        total_weight = F.sum(when(value.isNotNull(), self._weight))
        # Average the offsets from the neutral rating so that a pair unknown to every member stays exactly neutral.
        offset = when(
            total_weight > 0,
            F.sum(self._weight * (value - NEUTRAL_RATING)) / total_weight,
        ).otherwise(0.0)
        return member_predictions.groupBy(*PAIR_KEYS).agg(
            *member_cols, (NEUTRAL_RATING + offset).alias("prediction")
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        jobs = {
            name: partial(member.predict, pairs)
            for name, member in self.members.items()
        }
        return self.average(
            union_with_label(run_concurrently(pairs.sparkSession, jobs), "member")
        )
