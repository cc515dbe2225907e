"""Neural top-k search that avoids scoring every user-product pair, using an index stored with the model.

Most users' top products are among a few "leaders": those that a typical user rates highly, or whose GMF vector norm is
large enough to score highly for some user. The index sorts the catalog by this estimated score. Approximate search
scans only a prefix of that order. Exact search scores the leaders first. The remaining products are partitioned into
cells, and a user probes only cells whose upper bound, computed per block of similar users, reaches their current k-th score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log,
)

from shelfrank.functions.hashing import DEFAULT_SEED, seeded_hash
from shelfrank.kernels.arrays import lists_to_matrix
from shelfrank.kernels.network import Layers
from shelfrank.kernels.network_blocks import (
    cell_ceilings,
    cell_shape,
    estimate_product_ratings,
)
from shelfrank.operators.asks import TopKRequests
from shelfrank.operators.audited_index import AuditedIndex
from shelfrank.operators.ordering import with_position
from shelfrank.operators.relational import skew_safe_join, union_tables
from shelfrank.operators.tile_search import (
    Cells,
    ReadCells,
    TileSearch,
    cell_size_for,
    cut_into_cells,
)
from shelfrank.operators.vector_cells import summarize_cells
from shelfrank.session import TaskSizes, materialize, materialize_and_measure

# Number of sampled users averaged to represent a typical user. The sample affects search cost, not recall.
_SAMPLE_USERS = 1_024

# The leader count is this multiple of sqrt(catalog size), so the fraction of leaders shrinks as the catalog grows.
_LEADERS_PER_ROOT = 16

# Products share a cell only if their GMF vector norms are within roughly this ratio.
_NORM_BUCKET_RATIO = 1.5

# Ratio between successive search depths evaluated by a recall audit.
_DEPTH_GROWTH = 1.25

_CELL_BOUND_COLUMNS = ["low", "high", "longest"]


def _rank_by_estimated_score(
    layers: Layers, users: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add each target's ``typical`` rating, ``lift`` and ``position`` in descending order of their sum."""
    user_sample = (
        users.orderBy(seeded_hash(DEFAULT_SEED, "panel", "query_id"), "query_id")
        .limit(_SAMPLE_USERS)
        .toArrow()["vector"]
    )

    @arrow_udf("typical double, lift double")
    def estimate_ratings(vectors: pa.Array) -> pa.Array:
        estimates = estimate_product_ratings(
            layers,
            lists_to_matrix(user_sample),
            lists_to_matrix(pa.chunked_array([vectors])),
        )
        return pa.StructArray.from_arrays(
            [estimate.round(9) for estimate in estimates], ["typical", "lift"]
        )

    scored = targets.withColumn("prospect", estimate_ratings("vector")).select(
        "target_id", "vector", "prospect.*"
    )
    return with_position(
        materialize(scored), [expr("typical + lift").desc(), "target_id"]
    )


@dataclass(frozen=True)
class LeaderIndex(AuditedIndex):
    """Index of ``products`` (target_id, vector, position, cell) with cell bounds in ``shapes``. Leaders have a null cell.

    Search depth is the number of products scanned in position order. With ``read_cells``, an exact search reads only
    the leaders and the cells it probes.
    """

    layers: Layers
    products: DataFrame
    shapes: DataFrame
    read_cells: ReadCells | None = None

    @staticmethod
    def encode(
        layers: Layers, users: DataFrame, targets: DataFrame, n_targets: int
    ) -> tuple[DataFrame, DataFrame]:
        """Build ``products`` and ``shapes`` for (query_id, vector) users. If the targets fit one tile, all are leaders."""
        ranked = _rank_by_estimated_score(layers, users, targets)
        limits = TaskSizes.of(targets.sparkSession)
        leaders = ranked.selectExpr(
            "target_id", "vector", "position", "bigint(NULL) AS cell"
        )
        if n_targets <= limits.tile_targets:
            return leaders, leaders.selectExpr(
                "cell",
                "target_id",
                *(f"vector AS {name}" for name in _CELL_BOUND_COLUMNS),
            ).limit(0)
        is_leader = col("position") < min(
            _LEADERS_PER_ROOT * math.isqrt(n_targets), n_targets // 2
        )
        sort_keys = [floor(log(_NORM_BUCKET_RATIO, "lift")), "typical"]
        non_leaders = ranked.filter(~is_leader).withColumnRenamed("position", "place")
        cells = cut_into_cells(non_leaders, sort_keys, cell_size_for(n_targets, limits))
        members = cells.selectExpr("target_id", "vector", "place AS position", "cell")
        return leaders.filter(is_leader).union(members), summarize_cells(
            members, partial(cell_shape, layers), _CELL_BOUND_COLUMNS
        )

    def exact(self, search: TileSearch) -> DataFrame:
        """Return the exact top-k results by network score."""
        if search.n_targets <= TaskSizes.of(self.products.sparkSession).tile_targets:
            return search.exact()
        upper_bound_fn = partial(cell_ceilings, self.layers)
        cells = Cells(
            self.products, self.shapes, upper_bound_fn, upper_bound_fn, self.read_cells
        )
        if not cells.n_cells:
            return search.exact()
        leaders = (
            cells.members_of(self.shapes.limit(0))
            .filter("cell IS NULL")
            .select("target_id", "vector")
        )
        return replace(search, asks=TopKRequests.of(search.asks.rows)).exact_after(
            leaders, leaders.count(), cells
        )

    def _recalls(self, sample: TileSearch) -> DataFrame:
        n_steps = math.ceil(math.log(max(sample.n_targets, 1), _DEPTH_GROWTH))
        depths = sorted({math.ceil(_DEPTH_GROWTH**step) for step in range(n_steps + 1)})
        ground_truth = sample.exact().join(
            self.products.select("target_id", "position"), "target_id"
        )
        by_depth = ground_truth.withColumn("depth", explode(lit(depths)))
        return by_depth.groupBy("depth").agg(
            expr("avg(int(position < depth)) AS recall")
        )

    def _to_depth(self, search: TileSearch, depth: int) -> DataFrame:
        """Search the first ``depth`` products, falling back to exact search for users with fewer than k results."""
        if depth >= search.n_targets:
            return self.exact(search)
        candidates = self.products.filter(col("position") < depth).select(
            "target_id", "vector"
        )
        is_kth = col("rank") == col("k")
        approx_matches = replace(search, targets=candidates, n_targets=depth).exact()
        approx_matches, stats = materialize_and_measure(
            approx_matches, n_full=count_if(is_kth)
        )
        if stats.n_full == search.asks.n_queries:
            return approx_matches
        incomplete = TopKRequests.of(
            search.asks.rows.join(
                approx_matches.filter(is_kth), "query_id", "left_anti"
            )
        )
        exact_matches = self.exact(
            replace(search, asks=incomplete, hidden=incomplete.own(search.hidden))
        )
        return union_tables(
            [
                skew_safe_join(
                    approx_matches, incomplete.rows, "query_id", "left_anti"
                ),
                exact_matches,
            ]
        )
