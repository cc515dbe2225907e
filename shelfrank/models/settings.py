"""Hyperparameter settings for the seven models."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from shelfrank.models.hybrid import DEFAULT_WEIGHTS
from shelfrank.operators.catalog import ATTRIBUTE_METRICS
from shelfrank.operators.relational import small_table
from shelfrank.sources.store import TableStore

# Maps each setting to its model key and the corresponding parameter of that model's ``fit``.
SETTING_TO_MODEL_PARAM = {
    "metric": ("cb", "metric"),
    "user_neighbors": ("ucf", "n_neighbors"),
    "item_neighbors": ("icf", "n_neighbors"),
    "svd_rank": ("svd", "n_factors"),
    "nmf_rank": ("nmf", "n_factors"),
    "epochs": ("ncf", "epochs"),
    "layers": ("ncf", "hidden"),
    "weights": ("hybrid", "weights"),
}
_SEEDED_MODELS = ("svd", "nmf", "ncf")
_SETTINGS_TABLE = "best_settings"


def _is_positive_int(value: object) -> bool:
    return type(value) is int and value > 0


def _is_valid(name: str, value: object) -> bool:
    is_sequence = isinstance(value, (list, tuple))
    if name == "metric":
        return value in ATTRIBUTE_METRICS
    if name == "layers":
        return is_sequence and len(value) > 0 and all(map(_is_positive_int, value))
    if name == "weights":
        all_valid = is_sequence and all(
            type(weight) in (int, float) and 0 <= weight < math.inf for weight in value
        )
        return value is None or (
            all_valid and len(value) == len(DEFAULT_WEIGHTS) and sum(value) > 0
        )
    return _is_positive_int(value)


@dataclass(frozen=True)
class ModelSettings:
    """Settings for all models, validated on construction so that invalid values fail before any fitting."""

    metric: str = (
        "cosine"  # similarity metric for content-based ranking: cosine or jaccard
    )
    user_neighbors: int = 20
    item_neighbors: int = 20
    svd_rank: int = 50
    nmf_rank: int = 15
    epochs: int = 10
    layers: Sequence[int] = (64, 32, 16)  # hidden layer sizes of the neural network
    weights: Sequence[float] | None = tuple(
        DEFAULT_WEIGHTS.values()
    )  # hybrid blend weights; None for equal weights

    def __post_init__(self) -> None:
        if invalid := {
            name: value
            for name, value in asdict(self).items()
            if not _is_valid(name, value)
        }:
            raise ValueError(f"Invalid settings: {invalid}.")

    @classmethod
    def of(cls, values: Mapping[str, object]) -> ModelSettings:
        if unknown := set(values) - set(SETTING_TO_MODEL_PARAM):
            raise ValueError(
                f"Unknown settings {sorted(unknown)}; choose from {list(SETTING_TO_MODEL_PARAM)}."
            )
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in values.items()
            }
        )

    @classmethod
    def given(
        cls, spark: SparkSession, json_or_path: str | None, model_dir: str | None = None
    ) -> ModelSettings:
        """Load settings from a job option: either JSON field overrides or a directory of saved settings."""
        if json_or_path and model_dir:
            raise ValueError(
                "Stored models keep the settings that they were fitted with; give one or the other."
            )
        if json_or_path and not json_or_path.lstrip().startswith("{"):
            json_or_path = (
                TableStore(spark, json_or_path).read(_SETTINGS_TABLE).first().settings
            )
        return cls.of(json.loads(json_or_path or "{}"))

    def save(self, store: TableStore) -> None:
        store.write(
            _SETTINGS_TABLE,
            small_table(store.spark, [(json.dumps(asdict(self)),)], "settings string"),
        )

    def options(self, key: str, seed: int) -> dict[str, object]:
        """Return the ``fit`` keyword arguments for the model with the given key."""
        kwargs = {
            param: getattr(self, name)
            for name, (model, param) in SETTING_TO_MODEL_PARAM.items()
            if model == key
        }
        return kwargs | ({"seed": seed} if key in _SEEDED_MODELS else {})
