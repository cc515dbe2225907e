"""Recommendation analytics on Spark: fit models on purchase logs, then serve and evaluate recommendations."""

import sys

from pyspark import cloudpickle

from shelfrank.models import (
    NMF,
    SVD,
    ContentModel,
    Hybrid,
    ItemCF,
    NeuralCF,
    Recommender,
    UserCF,
    fit_models,
)
from shelfrank.models.settings import ModelSettings
from shelfrank.models.stored import StoredModels
from shelfrank.operators.evaluation import evaluate_recommenders
from shelfrank.operators.ratings import Ratings
from shelfrank.operators.similarity import similarity_join
from shelfrank.session import build_session
from shelfrank.sources.store import TableStore
from shelfrank.sources.tables import Dataset, read_dataset, read_table

__all__ = [
    "NMF",
    "SVD",
    "ContentModel",
    "Dataset",
    "Hybrid",
    "ItemCF",
    "ModelSettings",
    "NeuralCF",
    "Ratings",
    "Recommender",
    "StoredModels",
    "TableStore",
    "UserCF",
    "build_session",
    "fit_models",
    "read_dataset",
    "read_table",
]

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
