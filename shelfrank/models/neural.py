"""Neural collaborative filtering, trained on user-by-product strata, with embeddings stored in DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, first, lit, size, when

from shelfrank.kernels import network
from shelfrank.kernels.arrays import lists_to_matrix
from shelfrank.kernels.network import Layers, NetworkSettings
from shelfrank.kernels.network_blocks import rank_network_tile
from shelfrank.kernels.network_search import network_scorer
from shelfrank.kernels.shard import PRODUCT, USER
from shelfrank.models.base import ReadPart, ReadTable, prediction_or_neutral
from shelfrank.models.factors import empty_factors, with_factors
from shelfrank.models.indexed import IndexedModel
from shelfrank.operators.asks import TopKRequests
from shelfrank.operators.bands import Bands, Blocks
from shelfrank.operators.network_search import LeaderIndex
from shelfrank.operators.ratings import PAIR_KEYS, Ratings
from shelfrank.operators.relational import small_table, union_with_label
from shelfrank.operators.strata import group_into_bands
from shelfrank.operators.tile_search import TileSearch
from shelfrank.session import CheckpointTracker, run_concurrently

_WEIGHTS_TABLE = "ncf_weights"
_LOSSES_TABLE = "ncf_losses"
_INDEX_TABLE = "neural_index"
_SHAPES_TABLE = "neural_index_shapes"
_HEAD = "head"


def _train(
    bands: Bands, settings: NetworkSettings, mean_rating: float
) -> tuple[Blocks, Layers, tuple]:
    """Train the network and return the final embeddings, final layers and per-epoch (epoch, n_rows, loss)."""
    layer_state = network.init_layers(settings, mean_rating)
    losses = []
    with CheckpointTracker() as checkpoints:
        embeddings = bands.mapped(
            bands.blanks, partial(network.initial_embeddings, settings)
        ).stored()
        for epoch in range(1, settings.epochs + 1):
            partial_embeddings = bands.step(
                partial(network.train_shard, settings, epoch, layer_state), embeddings
            )
            with checkpoints.superseded():
                embeddings = bands.total_keeping_summary(partial_embeddings).stored()
            (n_rows, squared_error), summed_state = np.split(embeddings.summary(), [2])
            layer_state = summed_state.reshape(layer_state.shape) / n_rows
            losses.append((epoch, int(n_rows), float(squared_error / n_rows)))
    return embeddings, settings.layers(layer_state[0]), tuple(losses)


@dataclass(frozen=True, eq=False)
class NeuralCF(IndexedModel):
    """Predicts ratings from user and product embeddings, using an element-wise product (GMF) branch and an MLP branch.

    Rows are partitioned into strata, each covering a block of users and a stripe of products. In each epoch, every
    stratum runs mini-batch Adam on its own rows, starting from the current embeddings. The embeddings are then averaged
    by id, and the small dense layers are averaged weighted by row count (McMahan et al., 2017). A final pass calibrates
    the output head on all rows.
    """

    user_factors: DataFrame
    product_factors: DataFrame
    layers: Layers = ()
    losses: tuple[tuple[int, int, float], ...] = ()

    name = "Neural-CF"

    @classmethod
    def table_keys(cls) -> dict[str, Column | str]:
        return {
            _WEIGHTS_TABLE: when(col("tensor").startswith(USER), col("row_key")),
            _INDEX_TABLE: "cell",
        }

    @classmethod
    def fit(
        cls,
        interactions: DataFrame | Ratings,
        products: DataFrame | None = None,
        **options,
    ) -> Self:
        """Fit the model. ``options`` are passed to ``NetworkSettings``."""
        settings = NetworkSettings(**options)
        ratings = Ratings.of(interactions)
        if not ratings.shape.n_rows:
            return cls(ratings, *empty_factors(ratings))
        # Round so that floating-point summation order cannot affect initialisation.
        mean_rating = round(
            round(ratings.shape.rating_sum / ratings.shape.n_rows, 9), 3
        )

        def calibrate_layers() -> Layers:
            center = network.to_target(mean_rating)
            moments = bands.step(
                partial(network.output_moments, layers, center), embeddings
            ).gram()
            return network.calibrate_head(layers, center, moments)

        with CheckpointTracker() as checkpoints:
            bands = group_into_bands(ratings, settings.shard_rows)
            embeddings, layers, losses = _train(bands, settings, mean_rating)
            jobs = {
                f"{side}_factors": partial(bands.factor_table, embeddings, side)
                for side in (USER, PRODUCT)
            }
            with checkpoints.superseded():
                fitted = run_concurrently(
                    ratings.cells.sparkSession, jobs | {"layers": calibrate_layers}
                )
        return cls(ratings, **fitted, losses=losses)

    def loss_history(self) -> DataFrame:
        """Return the mean squared error per epoch, with each row's error measured when it was trained on."""
        return small_table(
            self.user_factors.sparkSession,
            self.losses,
            "epoch int, n_rows bigint, loss double",
        )

    def _encoded(self) -> dict[str, DataFrame]:
        embeddings = self.user_factors.toDF(
            "query_id", "vector"
        ), self.product_factors.toDF("target_id", "vector")
        index_df, shapes_df = LeaderIndex.encode(
            self.layers, *embeddings, self.ratings.shape.n_products
        )
        return {_INDEX_TABLE: index_df, _SHAPES_TABLE: shapes_df}

    def _index_from(self, read_table: ReadTable) -> LeaderIndex:
        return LeaderIndex(
            self.layers, read_table(_INDEX_TABLE), read_table(_SHAPES_TABLE)
        )

    def reaching(self, users: DataFrame, reader_for: ReadPart) -> Self:
        """Attach an index that reads the leaders first, then only the cells that could still change the top k."""
        index = self.with_index(reader_for(None)).index
        return replace(
            self,
            index=replace(
                index, read_cells=lambda cells: reader_for(cells)(_INDEX_TABLE)
            ),
        )

    def _tile_search(
        self, requests: TopKRequests, excluded_df: DataFrame | None
    ) -> TileSearch:
        return TileSearch(
            requests.with_details(self.user_factors.toDF("query_id", "vector")),
            self.product_factors.toDF("target_id", "vector"),
            self.ratings.shape.n_products,
            {"network": partial(network_scorer, self.layers)},
            hidden=excluded_df,
            kernel=partial(rank_network_tile, self.layers),
        )

    def _search(
        self, requests: TopKRequests, excluded_df: DataFrame | None, exclude_seen: bool
    ) -> DataFrame:
        search = self._tile_search(requests, excluded_df)
        if self.approximation:
            return self.index.search(search, self.approximation)
        if self.index or search.worth_pruning:
            return (self.index or self._index_from(self._encoded().get)).exact(search)
        return search.exact()

    def predict(self, pairs: DataFrame) -> DataFrame:
        layers = self.layers

        @arrow_udf("double")
        def predict_rating(
            users: pa.Array, products: pa.Array, is_known: pa.Array
        ) -> pa.Array:
            predictions = np.zeros(len(is_known))
            known_mask = is_known.to_numpy(zero_copy_only=False)
            if known_mask.any():
                vectors = (
                    lists_to_matrix(pa.chunked_array([side.filter(is_known)]))
                    for side in (users, products)
                )
                predictions[known_mask] = network.to_rating(
                    network.forward(layers, *vectors)[0]
                )
            return pa.array(predictions)

        joined_df = with_factors(pairs, self.user_factors, self.product_factors)
        return joined_df.select(
            *PAIR_KEYS,
            prediction_or_neutral(predict_rating(USER, PRODUCT, "known")),
            "known",
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the embeddings and layers as one (tensor, row_key, weights) table, plus the loss history."""
        dim = (size("factors") / 2).cast("int")
        branches = {
            "gmf": F.slice("factors", lit(1), dim),
            "mlp": F.slice("factors", dim + 1, dim),
        }
        tensors = {
            f"{side}_{branch}": df.select(
                col(f"{side}_id").cast("string"), weights
            ).toDF("row_key", "weights")
            for side, df in ((USER, self.user_factors), (PRODUCT, self.product_factors))
            for branch, weights in branches.items()
        }
        unit_rows = [
            (
                f"layer{layer_no}" if layer_no < len(self.layers) else _HEAD,
                str(unit),
                weights.tolist(),
            )
            for layer_no, layer in enumerate(self.layers, start=1)
            for unit, weights in enumerate(layer)
        ]
        schema = "tensor string, row_key string, weights array<double>"
        dense_df = small_table(self.user_factors.sparkSession, unit_rows, schema)
        return {
            _WEIGHTS_TABLE: union_with_label(tensors, "tensor").union(dense_df),
            _LOSSES_TABLE: self.loss_history(),
        }

    @classmethod
    def from_tables(cls, read_table: ReadTable, ratings: Ratings) -> Self:
        weights_df = read_table(_WEIGHTS_TABLE)
        tensor = col("tensor")

        def load_embeddings(side: str, key: str) -> DataFrame:
            def get_branch_weights(branch: str) -> Column:
                return first(
                    when(tensor == f"{side}_{branch}", col("weights")), ignorenulls=True
                )

            id_col = col("row_key").cast(ratings.cells.schema[key].dataType).alias(key)
            factors_col = concat(
                get_branch_weights("gmf"), get_branch_weights("mlp")
            ).alias("factors")
            return (
                weights_df.filter(tensor.startswith(side))
                .groupBy(id_col)
                .agg(factors_col)
            )

        unit_rows = weights_df.filter(
            tensor.startswith("layer") | (tensor == _HEAD)
        ).collect()
        unit_rows.sort(
            key=lambda row: (
                row.tensor == _HEAD,
                len(row.tensor),
                row.tensor,
                int(row.row_key),
            )
        )
        layers = [
            np.array([row.weights for row in layer])
            for _, layer in groupby(unit_rows, lambda row: row.tensor)
        ]
        losses = tuple(sorted(map(tuple, read_table(_LOSSES_TABLE).collect())))
        return cls(
            ratings,
            load_embeddings(USER, "user_id"),
            load_embeddings(PRODUCT, "product_id"),
            layers,
            losses,
        )
