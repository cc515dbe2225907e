"""Top-k search for scores defined on every pair: content cosine similarity, factor dot products, neural model outputs.

Queries and targets are scored in bounded tiles, and each tile emits only the top k per query. For large inputs,
similar targets are grouped into cells with an upper bound on the score. A query first probes its most
promising cells, and then only those whose bound could still beat its k-th match, so results remain exact.
Adjacent cells share a stripe. A query is shuffled to a stripe once per pass, however many of its cells it probes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    percentile,
    sequence,
)

from shelfrank.functions.hashing import hash_bucket
from shelfrank.kernels.cells import cells_in_doubt, rank_visited_cells
from shelfrank.kernels.selection import Scorer, rank_scored_tile
from shelfrank.operators.asks import Approximation, TopKRequests
from shelfrank.operators.ordering import Order, with_position
from shelfrank.operators.relational import (
    broadcast_if_small,
    skew_safe_join,
    union_tables,
)
from shelfrank.operators.tiles import Grid, apply_per_tile, count_chunks, type_of
from shelfrank.session import (
    TaskSizes,
    materialize,
    materialize_and_measure,
    run_concurrently,
)

_SUMMARIES_PER_TILE = 512

# The cells a query probes within a stripe are encoded as a bitmask in a single long.
_MOST_CELLS_PER_STRIPE = 63

# Each tile needs a replica of its stripe. To amortize that, it may take one query per this many targets.
_TARGETS_PER_QUERY = 4

# Approximate cost, in sparse entries, of sending a query to a stripe, including its results and share of the replica.
_ENTRIES_PER_TRANSFER = 1_024

# Sending a query to a cell costs about as much as scoring it against this many targets.
_MIN_TARGETS_TO_PROBE = 8_192
_MIN_CELLS = 16

# Given a DataFrame of ``cell`` ids, reads a subset of the stored targets that includes all members of those cells.
ReadCells = Callable[[DataFrame], DataFrame]

# Takes a tile's input tables as keyword arguments and yields batches of top-k results.
Kernel = Callable[..., Iterable[dict]]


@dataclass(frozen=True)
class Cells:
    """An index that groups targets into cells for pruning.

    ``members`` holds the targets with their ``cell``. ``summaries`` has one row per cell, whose ``target_id`` is
    the lowest member id. Applied to a summary, ``ceiling`` gives an upper bound on the members' scores and ``guide``
    gives the probe priority. The first ``n_leading`` cells, if any, contain most matches across all queries.
    """

    members: DataFrame
    summaries: DataFrame
    ceiling: Scorer
    guide: Scorer
    read: ReadCells | None = None
    n_leading: int = 0

    @cached_property
    def n_cells(self) -> int:
        return self.summaries.count()

    def members_of(self, probes: DataFrame) -> DataFrame:
        """Return a superset of the members of the probed cells."""
        return self.read(probes.select("cell")) if self.read else self.members


def cell_size_for(n_targets: int, limits: TaskSizes) -> int:
    """Choose a size near sqrt(n_targets) to balance summary and member scoring, but large enough to justify a probe."""
    min_cell_size = min(_MIN_TARGETS_TO_PROBE, n_targets // _MIN_CELLS)
    return min(limits.tile_targets, max(4 * math.isqrt(n_targets) + 1, min_cell_size))


def cut_into_cells(targets: DataFrame, order: Order, cell_size: int) -> DataFrame:
    """Assign a ``cell`` id to each run of ``cell_size`` targets. ``order`` should keep similar targets adjacent."""
    numbered = with_position(targets, [*order, "target_id"])
    return numbered.withColumn("cell", floor(col("position") / cell_size)).drop(
        "position"
    )


@dataclass(frozen=True)
class TileSearch:
    """Find each query's top-k targets as (measure, query_id, k, target_id, score, rank).

    ``asks`` and ``targets`` (keyed by target_id) hold the scorers' input columns. Sparse vectors too wide for one
    row are passed in ``entries`` as (vector_id, feature, value), and each tile receives only the features present
    in its targets. ``hidden`` holds the (query_id, target_id) pairs to exclude. ``index`` groups the targets into
    cells of a given size and requires a single scorer. If set, ``kernel`` ranks the tiles instead of the scorers.
    Unless ``hidden`` is set, requests with the same ``team`` are colocated, so their shared entries are shuffled once.
    """

    asks: TopKRequests
    targets: DataFrame
    n_targets: int
    scorers: Mapping[str, Scorer]
    entries: DataFrame | None = None
    hidden: DataFrame | None = None
    index: Callable[[DataFrame, int], Cells] | None = None
    kernel: Kernel | None = None

    @property
    def worth_pruning(self) -> bool:
        """Whether pruning justifies the cost of sending each query to several cells.

        False if there are few pairs to score, or if all targets fit in one tile, so each query is shuffled only once.
        """
        exceeds_pair_limit = (
            self.asks.n_queries * self.n_targets > self._limits.unpruned_pairs
        )
        return exceeds_pair_limit and self.n_targets > self._limits.tile_targets

    def exact(self) -> DataFrame:
        """The true lists. Those from several stripes are stored, which frees the tiles' copies at once."""
        matches = (
            self.exact_by_index()
            if self.index and self.worth_pruning
            else self._on_grid(self._limits.tile_targets)
        )
        return (
            materialize(matches)
            if self.n_targets > self._limits.tile_targets
            else matches
        )

    def exact_after(
        self, leading_targets: DataFrame, n_leading_targets: int, remaining_cells: Cells
    ) -> DataFrame:
        """Return the exact top-k by scoring all ``leading_targets``, then only cells that could change the results."""
        matches = replace(
            self, targets=leading_targets, n_targets=n_leading_targets
        )._on_grid(self._limits.tile_targets)
        return self._completed(remaining_cells, materialize(matches))

    def exact_by_index(self) -> DataFrame:
        """Return the exact top-k, sending each query only to the cells that could contain one of its matches."""
        search, cells = self._indexed()
        if cells.n_leading:
            is_leading = col("cell") < cells.n_leading
            leading_targets = cells.members.filter(is_leading)
            remaining_cells = replace(
                cells, summaries=cells.summaries.filter(~is_leading)
            )
            return search.exact_after(
                leading_targets.drop("cell"), leading_targets.count(), remaining_cells
            )
        return search._pruned(
            cells, n_probes=1 + math.isqrt(cells.n_cells) // 3, short_only=False
        )

    def share_in_doubt(self, cells: Cells, found: DataFrame) -> float:
        """Return the fraction of (query, cell) pairs that the bounds cannot prune, given the results in ``found``."""
        search = replace(self, asks=replace(self.asks, rows=self._with_floors(found)))
        return search._cells_in_doubt(cells, None).count() / max(
            self.asks.n_queries * cells.n_cells, 1
        )

    def approximate(self, approximation: Approximation) -> DataFrame:
        """Probe only each query's most promising cells, as many as a seeded sample needs to reach the target recall.

        Scores are exact and result lists are full length; only the selection of targets is approximate.
        """
        search, cells = self._indexed()
        sample_requests = search.asks.audit_sample(approximation)
        sample_search = replace(
            self, asks=sample_requests, hidden=sample_requests.own(self.hidden)
        )
        match_cells = (
            sample_search._on_grid(self._limits.tile_targets)
            .join(cells.members, "target_id")
            .select("query_id", "cell")
        )
        probe_ranks = match_cells.join(
            sample_search._ranked_cells(cells, cells.guide, cells.n_cells),
            ["query_id", "cell"],
        )
        n_probes = math.ceil(
            probe_ranks.agg(percentile("rank", approximation.recall)).first()[0] or 1
        )
        return search._pruned(cells, n_probes, short_only=True)

    @property
    def _spark(self) -> SparkSession:
        return self.targets.sparkSession

    @property
    def _cores(self) -> int:
        return self._spark.sparkContext.defaultParallelism

    @cached_property
    def _limits(self) -> TaskSizes:
        return TaskSizes.of(self._spark)

    @property
    def _cells_per_stripe(self) -> int:
        return min(
            self._limits.tile_targets // cell_size_for(self.n_targets, self._limits),
            _MOST_CELLS_PER_STRIPE,
        )

    @property
    def _kernel(self) -> Kernel:
        return self.kernel or partial(rank_scored_tile, dict(self.scorers))

    @property
    def _dealt_by(self) -> str:
        return (
            "team"
            if "team" in self.asks.rows.columns and self.hidden is None
            else "query_id"
        )

    def _queries_per_tile(self, stripe_size: int) -> int:
        if self.n_targets <= stripe_size:
            return self._limits.tile_queries
        return max(self._limits.tile_queries, stripe_size // _TARGETS_PER_QUERY)

    def _indexed(self) -> tuple[TileSearch, Cells]:
        """Return the search and its cell index. Requests are materialized because pruning reads them repeatedly."""
        cell_size = cell_size_for(self.n_targets, self._limits)
        jobs = {
            "asks": partial(TopKRequests.of, self.asks.rows),
            "cells": partial(self.index, self.targets, cell_size),
        }
        requests, cells = run_concurrently(self._spark, jobs).values()
        return replace(self, asks=requests), cells

    def _ranked_cells(self, cells: Cells, scorer: Scorer, n_cells: int) -> DataFrame:
        """Return each query's top ``n_cells`` cells, ranked by summary score."""
        requests = replace(
            self.asks,
            rows=self.asks.rows.withColumn("k", lit(n_cells)),
            longest=n_cells,
        )
        search = TileSearch(
            requests, cells.summaries, cells.n_cells, {"cell": scorer}, self.entries
        )
        ranked = search._on_grid(min(_SUMMARIES_PER_TILE, self._limits.tile_targets))
        return skew_safe_join(
            ranked, cells.summaries.select("target_id", "cell"), "target_id"
        )

    def _pruned(self, cells: Cells, n_probes: int, short_only: bool) -> DataFrame:
        """Probe the top cells, then all unpruned ones. ``short_only`` limits pass two to queries with < k matches."""
        probed = materialize(
            self._ranked_cells(cells, cells.guide, n_probes).select("query_id", "cell")
        )
        matches = materialize(
            self.asks.best_of(
                self._in_cells(cells, probed, self._cells_per_stripe), "measure"
            )
        )
        return self._completed(cells, matches, probed, short_only)

    def _with_floors(self, found: DataFrame) -> DataFrame:
        """Add the score (``floor``) and target (``last_id``) of each request's k-th match, or nulls if it has none."""
        kth_matches = found.filter(col("rank") == col("k")).selectExpr(
            "query_id", "score AS floor", "target_id AS last_id"
        )
        return self.asks.rows.join(kth_matches, "query_id", "left")

    def _completed(
        self,
        cells: Cells,
        found: DataFrame,
        probed: DataFrame | None = None,
        short_only: bool = False,
    ) -> DataFrame:
        with_thresholds = self._with_floors(found)
        second_pass = replace(
            self,
            asks=TopKRequests.of(
                with_thresholds.filter(col("floor").isNull())
                if short_only
                else with_thresholds
            ),
        )
        if not second_pass.asks.n_queries:
            return found
        extra_matches = second_pass._in_cells(
            cells, second_pass._cells_in_doubt(cells, probed), self._cells_per_stripe
        )
        return self.asks.best_of(found.unionByName(extra_matches), "measure")

    def _cells_in_doubt(self, cells: Cells, probed: DataFrame | None) -> DataFrame:
        """Return unprobed (query_id, cell) pairs whose upper bound could beat the query's ``floor`` and ``last_id``."""
        rows = self.asks.rows
        probed_cells = array().cast("array<bigint>")
        if probed is not None:
            probed_by_query = probed.groupBy("query_id").agg(
                collect_list("cell").alias("visited")
            )
            rows = rows.join(probed_by_query, "query_id", "left")
            probed_cells = coalesce("visited", probed_cells)
        requests = replace(self.asks, rows=rows.withColumn("visited", probed_cells))
        search = TileSearch(
            requests,
            cells.summaries,
            cells.n_cells,
            {"cell": cells.ceiling},
            self.entries,
        )
        grid, parts = search._laid_out(
            min(_SUMMARIES_PER_TILE, self._limits.tile_targets)
        )
        schema = f"query_id {type_of(rows, 'query_id')}, cell bigint"
        return apply_per_tile(
            partial(cells_in_doubt, cells.ceiling),
            schema,
            grid.n_tiles,
            **self._with_entries(parts),
        )

    def _laid_out(self, stripe_size: int) -> tuple[Grid, dict[str, DataFrame]]:
        """Return a grid covering every (query, target) pair, and the input DataFrames assigned to its tiles."""
        n_blocks = count_chunks(
            self.asks.n_queries, self._queries_per_tile(stripe_size)
        )
        # Each extra block replicates the targets, and each extra stripe adds a set of partial results to merge.
        has_few_queries = (
            2 * self.asks.n_queries * self.asks.longest * len(self.scorers)
            < self.n_targets
        )
        grid = Grid(n_blocks, count_chunks(self.n_targets, stripe_size)).filling(
            self._cores, by_stripes=has_few_queries
        )
        queries = grid.in_blocks(self.asks.rows, self._dealt_by)
        parts = {"queries": queries, "targets": self.targets, "hidden": self.hidden}
        return grid, {
            name: grid.in_tiles(df) for name, df in parts.items() if df is not None
        }

    def _on_grid(self, stripe_size: int) -> DataFrame:
        """Run a brute-force search, scoring every query against each stripe of targets and merging the results."""
        grid, parts = self._laid_out(stripe_size)
        matches = self._rank_tiles(self._kernel, grid.n_tiles, parts)
        return matches if grid.n_stripes == 1 else self.asks.best_of(matches, "measure")

    def _in_cells(
        self, cells: Cells, probes: DataFrame, cells_per_stripe: int
    ) -> DataFrame:
        """Return partial results that include each query's top-k within the cells it probes.

        If there are too many (query, stripe) pairs for one shuffle, queries run in sequential waves to limit disk use.
        """
        places = {
            "stripe": expr(f"cell div {cells_per_stripe}"),
            "bit": expr(f"shiftleft(1L, int(cell % {cells_per_stripe}))"),
        }
        stripe_probes = (
            probes.withColumns(places)
            .groupBy("query_id", "stripe")
            .agg(bit_or("bit").alias("visits"))
        )
        stripe_probes, counts = materialize_and_measure(
            stripe_probes, n_trips=count("*")
        )
        tile_capacity = self._queries_per_tile(self._limits.tile_targets)
        probes_per_wave = max(
            self._limits.wave_entries // _ENTRIES_PER_TRANSFER,
            tile_capacity * self._cores,
        )
        n_waves = count_chunks(counts.n_trips, probes_per_wave)
        queries_per_tile = min(
            tile_capacity, count_chunks(counts.n_trips, n_waves * self._cores)
        )
        if n_waves == 1:
            return self._on_trips(
                cells, stripe_probes, queries_per_tile, places, cells_per_stripe
            )

        def run_wave(wave_id: int) -> DataFrame:
            in_wave = hash_bucket(n_waves, lit("wave"), "query_id") == wave_id
            requests = replace(self.asks, rows=self.asks.rows.filter(in_wave))
            search = replace(
                self,
                asks=requests,
                hidden=None if self.hidden is None else self.hidden.filter(in_wave),
            )
            matches = search._on_trips(
                cells,
                stripe_probes.filter(in_wave),
                queries_per_tile,
                places,
                cells_per_stripe,
            )
            return materialize(requests.best_of(matches, "measure"))

        return union_tables(map(run_wave, range(n_waves)))

    def _on_trips(
        self,
        cells: Cells,
        stripe_probes: DataFrame,
        queries_per_tile: int,
        places: dict[str, Column],
        cells_per_stripe: int,
    ) -> DataFrame:
        """Return each query's top-k per probed stripe. Hot stripes are replicated across several tiles."""
        n_replicas = ceil(count("*") / queries_per_tile).alias("n_copies")
        probed_mask = bit_or("visits").alias("wanted")
        stripe_layout = with_position(
            stripe_probes.groupBy("stripe").agg(n_replicas, probed_mask),
            ["stripe"],
            "n_copies",
        )
        n_tiles = stripe_layout.agg(F.sum("n_copies")).first()[0] or 1
        stripe_layout = broadcast_if_small(stripe_layout, cells.n_cells)
        first_tile = col("position")
        query_tile = (first_tile + hash_bucket(col("n_copies"), self._dealt_by)).alias(
            "tile"
        )
        replica_tiles = explode(
            sequence(first_tile, first_tile + col("n_copies") - 1)
        ).alias("tile")
        slots = stripe_layout.withColumn(
            "slot", explode(expr(f"sequence(0, {cells_per_stripe - 1})"))
        )
        probed_cells = slots.filter("getbit(wanted, slot) = 1").selectExpr(
            f"stripe * {cells_per_stripe} + slot AS cell"
        )
        members = (
            cells.members_of(probed_cells)
            .filter("cell IS NOT NULL")
            .withColumns(places)
            .drop("cell", "position")
        )
        routes = skew_safe_join(stripe_probes, stripe_layout, "stripe")
        requests = self.asks.rows
        parts = {
            "queries": requests.join(routes, "query_id").select(
                *requests.columns, "stripe", "visits", query_tile
            ),
            "targets": members.join(stripe_layout, "stripe")
            .filter("wanted & bit != 0")
            .select(*members.columns, replica_tiles),
        }
        if self.hidden is not None:
            excluded_pairs = skew_safe_join(
                self.hidden, members.select("target_id", "stripe"), "target_id"
            )
            parts["hidden"] = excluded_pairs.join(
                routes, ["query_id", "stripe"]
            ).select("query_id", "target_id", query_tile)
        return self._rank_tiles(
            partial(rank_visited_cells, self._kernel), n_tiles, parts
        )

    def _with_entries(self, parts: dict[str, DataFrame]) -> dict[str, DataFrame]:
        if self.entries is None:
            return parts
        wide_vectors = (
            parts["queries"]
            .filter(col("features").isNull())
            .select("vector_id", "stripe", "tile")
            .distinct()
        )
        stripe_features = (
            parts["targets"]
            .select("stripe", explode("features.feature").alias("feature"))
            .distinct()
        )
        return parts | {
            "entries": skew_safe_join(
                skew_safe_join(self.entries, stripe_features, "feature"),
                wide_vectors,
                ["vector_id", "stripe"],
            )
        }

    def _rank_tiles(
        self, kernel: Kernel, n_tiles: int, parts: dict[str, DataFrame]
    ) -> DataFrame:
        schema = (
            f"measure string, query_id {type_of(self.asks.rows, 'query_id')}, k bigint, "
            f"target_id {type_of(self.targets, 'target_id')}, score double, rank int"
        )
        return apply_per_tile(kernel, schema, n_tiles, **self._with_entries(parts))
