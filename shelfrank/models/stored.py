"""Model persistence: fit all models once, so that later runs can serve them without the training tables."""

from __future__ import annotations

import json
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfrank.functions.hashing import DEFAULT_SEED
from shelfrank.models.base import ReadTable, Recommender
from shelfrank.models.lineup import (
    MODELS,
    fit_models,
    base_model_keys,
    build_default_hybrid,
)
from shelfrank.models.settings import ModelSettings
from shelfrank.operators.ratings import MatrixShape, Ratings, known_raters
from shelfrank.operators.relational import small_table, union_tables
from shelfrank.session import run_concurrently
from shelfrank.sources.buckets import (
    SHARED_BUCKET,
    bucket_count,
    bucket_of,
    collect_bucket_ids,
)
from shelfrank.sources.store import BUCKET_COLUMN, TableStore

_MANIFEST = "model_manifest"
_CATALOG = "model_products"
_RATERS = "model_raters"
_RATING_TABLES = ("cells", "users", "products")

# Up to this many rated cells, every model table is small enough for the driver to broadcast.
_MAX_BROADCAST_CELLS = 200_000


class StoredModels:
    """The latest committed model version in a store, with its ``settings``, ``seed``, ``ratings`` and ``products``.

    A version's tables are committed atomically, and this object is pinned to the version it opened, so an interrupted
    or concurrent refit cannot produce a mix of old and new models. Loading and serving never write to the store.

    Tables that grow with the number of users or ratings are hash-partitioned by key, so serving a few users reads only
    a few partitions.
    """

    def __init__(self, store: TableStore):
        version = self.version_in(store)
        if not version:
            raise FileNotFoundError(
                f"There are no completely stored models in {store.root}."
            )
        settings_json, self.seed, shape_json, schemas_json, self._n_buckets = (
            store.read(_MANIFEST, version).first()
        )

        @cache
        def read_table(name: str) -> DataFrame:
            schema = StructType.fromJson(json.loads(schemas_json)[name])
            return store.spark.read.schema(schema).parquet(
                store.location(name, version)
            )

        self._table = read_table
        self.settings = ModelSettings.of(json.loads(settings_json))
        self._shape = MatrixShape(**json.loads(shape_json))
        rating_tables = (self._read(f"rated_{name}") for name in _RATING_TABLES)
        self.ratings = Ratings(None, *rating_tables, self._shape)
        self.products = self._read(_CATALOG)

    @staticmethod
    def version_in(store: TableStore) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return store.latest_version(_MANIFEST)

    @classmethod
    def fit(
        cls,
        store: TableStore,
        interactions: DataFrame,
        products: DataFrame,
        settings: ModelSettings = ModelSettings(),
        seed: int = DEFAULT_SEED,
    ) -> StoredModels:
        """Fit the six base models and save them along with their approximate search indexes."""
        ratings = Ratings.of(interactions)
        tables = {f"rated_{name}": getattr(ratings, name) for name in _RATING_TABLES}
        tables |= {_CATALOG: products, _RATERS: known_raters(ratings.cells, products)}
        partition_keys = dict.fromkeys(
            ["rated_cells", "rated_users", _RATERS], "user_id"
        )
        models = fit_models(
            ratings, products, base_model_keys(MODELS), seed, settings
        ).values()
        table_builders = [
            builder
            for model in models
            for builder in (model.tables, model.index_tables)
        ]
        tables |= ChainMap(
            *run_concurrently(store.spark, dict(enumerate(table_builders))).values()
        )
        partition_keys |= ChainMap(*(model.table_keys() for model in models))

        n_buckets = bucket_count(store.spark, ratings.shape.n_cells)
        tables |= {
            name: tables[name].select("*", bucket_of(key, n_buckets))
            for name, key in partition_keys.items()
        }
        schemas_json = json.dumps(
            {name: df.schema.jsonValue() for name, df in tables.items()}
        )
        manifest = [
            (
                json.dumps(asdict(settings)),
                seed,
                json.dumps(asdict(ratings.shape)),
                schemas_json,
                n_buckets,
            )
        ]
        manifest_schema = (
            "settings string, seed bigint, shape string, schemas string, n_buckets int"
        )
        store.write_all(
            tables | {_MANIFEST: small_table(store.spark, manifest, manifest_schema)}
        )
        return cls(store)

    def _read(self, name: str, buckets: Sequence[int] | None = None) -> DataFrame:
        df = self._table(name)
        if buckets is not None and BUCKET_COLUMN in df.columns:
            df = df.filter(col(BUCKET_COLUMN).isin(SHARED_BUCKET, *buckets))
        elif (
            buckets is None
            and name != _CATALOG
            and self._shape.n_cells > _MAX_BROADCAST_CELLS
        ):
            # Avoid an automatic broadcast: Spark decides by file size, but repeated ids are far larger in memory.
            df = df.hint("merge")
        return df.drop(BUCKET_COLUMN)

    def _part(self, keys_df: DataFrame | None) -> ReadTable:
        return partial(
            self._read,
            buckets=(
                None
                if keys_df is None
                else collect_bucket_ids(keys_df, self._n_buckets)
            ),
        )

    def raters(self, users: DataFrame) -> DataFrame:
        """Read ``known_raters`` from the partitions that contain the given user_id values."""
        return self._part(users.select("user_id"))(_RATERS)

    def _with_blend(
        self, keys: Sequence[str], load: Callable[[str], Recommender]
    ) -> dict[str, Recommender]:
        base_models = run_concurrently(
            self.products.sparkSession,
            {key: partial(load, key) for key in base_model_keys(keys)},
        )
        return {
            key: base_models.get(key)
            or build_default_hybrid(base_models, self.settings)
            for key in keys
        }

    def load(self, keys: Sequence[str] = tuple(MODELS)) -> dict[str, Recommender]:
        """Load the models with the given keys, ready to recommend and predict."""

        def load_full_model(model_key: str) -> Recommender:
            return (
                MODELS[model_key]
                .from_tables(self._read, self.ratings)
                .with_index(self._read)
            )

        return self._with_blend(keys, load_full_model)

    def load_for(self, users: Mapping[str, DataFrame]) -> dict[str, Recommender]:
        """Load one model per key with partition pruning. Each model can recommend only to that key's users."""

        def load_pruned_model(model_key: str) -> Recommender:
            user_id_dfs = (
                df.select("user_id")
                for key, df in users.items()
                if model_key in base_model_keys([key])
            )
            user_ids_df = union_tables(user_id_dfs).distinct()
            read_table = self._part(user_ids_df)
            ratings = replace(
                self.ratings,
                cells=read_table("rated_cells"),
                users=read_table("rated_users"),
            )
            return (
                MODELS[model_key]
                .from_tables(read_table, ratings)
                .reaching(user_ids_df, self._part)
            )

        return self._with_blend(list(users), load_pruned_model)
