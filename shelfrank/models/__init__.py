"""The seven recommender models."""

from shelfrank.models.base import Recommender
from shelfrank.models.content import ContentModel
from shelfrank.models.hybrid import Hybrid
from shelfrank.models.lineup import MODELS, fit_models
from shelfrank.models.neighborhood import ItemCF, UserCF
from shelfrank.models.neural import NeuralCF
from shelfrank.models.nmf import NMF
from shelfrank.models.settings import ModelSettings
from shelfrank.models.stored import StoredModels
from shelfrank.models.svd import SVD

__all__ = [
    "MODELS",
    "NMF",
    "SVD",
    "ContentModel",
    "Hybrid",
    "ItemCF",
    "ModelSettings",
    "NeuralCF",
    "Recommender",
    "StoredModels",
    "UserCF",
    "fit_models",
]
