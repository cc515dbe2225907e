"""Approximate top-k search over a two-level index of quantized vectors, built once and stored with its model.

Similar targets are clustered into groups, then into small cells. Each target takes one byte per dimension, so a task
holds eight times as many as in exact search. A query decodes only its most promising cells to shortlist candidates.
Only the candidates' full-precision vectors are then joined in, once per query block, for exact rescoring. If all
full-precision vectors fit in one task, they are shuffled with the codes instead, which avoids the second pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, xxhash64

from shelfrank.functions.hashing import hash_bucket
from shelfrank.kernels import codes
from shelfrank.kernels.codes import CELL_SIZE, GROUP_SIZE, PairScorer, PointExtractor
from shelfrank.operators.asks import TopKRequests
from shelfrank.operators.audited_index import AuditedIndex
from shelfrank.operators.clustering import with_clusters
from shelfrank.operators.relational import skew_safe_join, union_tables
from shelfrank.operators.tile_search import TileSearch
from shelfrank.operators.tiles import Grid, apply_per_tile, count_chunks, type_of
from shelfrank.session import TaskSizes, materialize

_CODES_PER_VECTOR = 8
_GROUPS_PER_TASK = 4

# The codes are replicated for every query block, so a block may hold one query per this many targets in its stripe.
_CODES_PER_QUERY = 16


def _drop_wide_queries(search: TileSearch) -> TileSearch:
    """Return the search without the queries whose features do not fit in one row."""
    if search.entries is None:
        return search
    return replace(
        search,
        asks=TopKRequests.of(search.asks.rows.filter("features IS NOT NULL")),
        entries=None,
    )


@dataclass(frozen=True)
class CodeIndex(AuditedIndex):
    """Quantized target ``groups`` with a point extractor and exact pair scorer. Depth is the number of cells probed."""

    groups: DataFrame
    as_points: PointExtractor
    pair_scores: PairScorer

    @staticmethod
    def encode(
        targets: DataFrame, n_targets: int, as_points: PointExtractor
    ) -> DataFrame:
        """Cluster the targets and encode them as ``groups``, salting oversized clusters across tiles."""
        clustered = with_clusters(targets, n_targets, GROUP_SIZE, as_points)
        with_sizes = skew_safe_join(
            clustered, clustered.groupBy("cluster").count(), "cluster"
        )
        salt = hash_bucket(
            ceil(col("count") / (_GROUPS_PER_TASK * GROUP_SIZE)), "target_id"
        )
        tiled_targets = with_sizes.select(
            *targets.columns, xxhash64("cluster", salt).alias("tile")
        )
        schema = f"ids array<{type_of(targets, 'target_id')}>, sizes array<int>, shapes binary, codes binary"
        n_tiles = count_chunks(n_targets, GROUP_SIZE)
        return materialize(
            apply_per_tile(
                partial(codes.encode_groups, as_points),
                schema,
                n_tiles,
                targets=tiled_targets,
            )
        )

    def _recalls(self, sample: TileSearch) -> DataFrame:
        n_cells = count_chunks(min(sample.n_targets, self._stripe_size), CELL_SIZE // 2)
        depths = sorted(
            {round(1.5**step) for step in range(math.ceil(math.log(n_cells, 1.5)) + 1)}
        )
        thresholds = sample.exact().groupBy("query_id").agg(F.min("score").alias("bar"))
        approx_results = self._lists(_drop_wide_queries(sample), depths).join(
            thresholds, "query_id"
        )
        return approx_results.groupBy("depth").agg(
            expr("avg(int(score >= bar)) AS recall")
        )

    def _to_depth(self, search: TileSearch, depth: int) -> DataFrame:
        """Probe ``depth`` cells per query. Queries too wide for one row fall back to exact search."""
        approx_results = self._lists(_drop_wide_queries(search), [depth])
        if search.entries is None:
            return approx_results
        return union_tables(
            [
                approx_results,
                replace(
                    search,
                    asks=TopKRequests.of(search.asks.rows.filter("features IS NULL")),
                ).exact(),
            ]
        )

    @property
    def _stripe_size(self) -> int:
        return _CODES_PER_VECTOR * TaskSizes.of(self.groups.sparkSession).tile_targets

    def _grid(self, search: TileSearch, queries_per_tile: int) -> Grid:
        n_blocks = count_chunks(search.asks.n_queries, queries_per_tile)
        grid = Grid(n_blocks, count_chunks(search.n_targets, self._stripe_size))
        return grid.filling(self.groups.sparkSession.sparkContext.defaultParallelism)

    def _lists(self, search: TileSearch, depths: Sequence[int]) -> DataFrame:
        """Return the top-k results at each probe depth as (depth, query_id, target_id, score, rank)."""
        limits = TaskSizes.of(self.groups.sparkSession)
        queries = search.asks.rows
        n_codes = min(search.n_targets, self._stripe_size)
        grid = self._grid(search, max(limits.tile_queries, n_codes // _CODES_PER_QUERY))
        groups = self.groups.withColumn("target_id", col("ids")[0])
        tiled_inputs = {
            "queries": grid.in_tiles(queries),
            "groups": grid.in_tiles(groups),
        }
        if search.hidden is not None:
            # A target's stripe depends on its group rather than its id, so replicate excluded pairs to all stripes.
            tiled_inputs["hidden"] = grid.in_tiles(
                search.hidden.withColumnRenamed("target_id", "hidden_id")
            )
        shortlist = partial(codes.shortlist_tile, self.as_points, depths)
        rescore = partial(codes.rescore_tile, self.pair_scores)
        pair_schema = f"depth int, query_id {type_of(queries, 'query_id')}, target_id {type_of(search.targets, 'target_id')}"
        result_schema = f"{pair_schema}, k bigint, score double, rank int"
        if search.n_targets <= limits.tile_targets:
            shortlist_and_rescore = partial(codes.in_one_pass, shortlist, rescore)
            return apply_per_tile(
                shortlist_and_rescore,
                result_schema,
                grid.n_tiles,
                targets=grid.in_tiles(search.targets),
                **tiled_inputs,
            )

        candidates = materialize(
            apply_per_tile(shortlist, pair_schema, grid.n_tiles, **tiled_inputs)
        )
        # Full-precision vectors take more memory than codes, so rescore in blocks of the standard size.
        grid = self._grid(search, limits.tile_queries)
        pairs = grid.in_tiles(candidates)
        queries = grid.in_tiles(queries)
        targets = skew_safe_join(
            pairs.select("tile", "target_id").distinct(), search.targets, "target_id"
        )
        rescored = apply_per_tile(
            rescore,
            result_schema,
            grid.n_tiles,
            queries=queries,
            targets=targets,
            pairs=pairs,
        )
        return (
            rescored if grid.n_stripes == 1 else search.asks.best_of(rescored, "depth")
        )
