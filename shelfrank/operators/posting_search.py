"""Top-k similarity search over sparse rows, such as users who rated the same products, without a self-join.

A key's posting list contains the targets that have the key. Queries are partitioned into blocks, a join sends each
block the posting lists for its keys, and a task accumulates scores and keeps the top k per query. The query-target
pairs themselves are never written or shuffled.

Skew is handled in two ways, both exact:

* A hot key, such as a bestseller, generates candidates only from the head of its posting list. Candidates are still
  scored in full. The tail gives an upper bound on the score of any other target, and only queries whose k-th match
  does not beat that bound are searched again: with progressively longer heads, in only the tail blocks that can
  change their results, or finally against the full posting lists partitioned into stripes.
* An oversized query, such as a marketplace account, is scored with a regular distributed join and aggregation.

``posting_scores`` implements the two supported scoring methods.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from shelfrank.functions.hashing import hash_bucket
from shelfrank.kernels.postings import rank_posting_tile
from shelfrank.operators.asks import TopKRequests
from shelfrank.operators.ordering import top_n
from shelfrank.operators.ranking import top_k_from_global_ranking
from shelfrank.operators.relational import (
    broadcast_if_small,
    skew_safe_join,
    union_tables,
)
from shelfrank.operators.tiles import Grid, apply_per_tile, count_chunks, type_of
from shelfrank.session import TaskSizes, materialize, materialize_and_measure

MATCH_KEYS = ["query_id", "target_id"]

# Each pass multiplies the head length by this factor, as long as it stays within the given fraction of the list.
_HEAD_GROWTH = 8
_MAX_DEPTH_FRACTION = 0.25

# Once less than this fraction of the queries remains, filter out the posting lists that none of them reads.
_PREFILTER_THRESHOLD = 0.05

_log = logging.getLogger(__name__)


def _pack_lists(rows: DataFrame, groups: list[Column | str], id_col: str) -> DataFrame:
    """Collect each group into one array, which is far cheaper to replicate. The caller must bound the group size."""
    return rows.groupBy(*groups).agg(
        collect_list(struct(col(id_col).alias("id"), "weight")).alias("entries")
    )


def _drop_missing_tables(**tables: DataFrame | None) -> dict[str, DataFrame]:
    return {name: table for name, table in tables.items() if table is not None}


def _filter_unresolved_bounds(found: DataFrame, upper_bounds: DataFrame) -> DataFrame:
    """Return the upper bounds that their query's k-th match does not beat."""
    wins_tie = (col("score") == col("ceiling")) & (col("target_id") <= col("first_id"))
    is_resolved = coalesce((col("score") > col("ceiling")) | wins_tie, lit(False))
    return upper_bounds.join(found.filter("rank = k"), "query_id", "left").filter(
        ~is_resolved
    )


@dataclass(frozen=True)
class _SearchCost:
    """Cost statistics collected before a search runs. A step is one query reading one list entry."""

    own_entries: int  # rows specific to a single query
    list_entries: int  # postings and tails, shared across queries
    n_links: int
    hot_entries: int  # postings in hot lists read by at least one query
    longest_list: int  # among lists read by at least one query
    n_fillers: int
    n_tails: int
    hot_reads: float  # number of times a query reads a hot list
    hot_steps: float
    light_steps: float
    link_steps: float

    @property
    def shared_entries(self) -> int:
        return self.list_entries + self.n_links

    @property
    def steps(self) -> float:
        return self.hot_steps + self.light_steps + self.link_steps

    def with_light_heads(self, length: int, n_tails: int) -> _SearchCost:
        """Return the cost after truncating all hot lists and the fillers to at most ``length`` entries."""
        base_cost = replace(
            self, hot_entries=0, hot_reads=0, hot_steps=0, n_tails=n_tails
        )
        steps = self.light_steps + length * self.hot_reads
        return replace(
            base_cost, n_fillers=min(self.n_fillers, length), light_steps=steps
        )


@dataclass(frozen=True)
class PostingSearch(ABC):
    """Find the top-k targets for each request as (query_id, k, target_id, score, support, rank).

    ``queries`` contains (query_id, key, weight) and ``postings`` (key, target_id, weight). ``hidden`` contains the
    (query_id, target_id) pairs to exclude. Targets that share no key with a query are omitted, unless they are
    fallback targets listed in ``fillers`` (target_id), which score 0.

    With ``links`` (key, next_key, weight), query keys are first mapped to posting keys, multiplying the weights
    along each path. This scores against the product of two sparse matrices without materializing it.
    The number of links per key must be bounded.
    """

    asks: TopKRequests
    queries: DataFrame
    postings: DataFrame
    hidden: DataFrame | None = None
    fillers: DataFrame | None = None
    links: DataFrame | None = None

    # Additional postings that contribute to candidate scores but do not generate candidates.
    tails: DataFrame | None = field(default=None, kw_only=True)

    # Upper bound on the search cost, derived from an earlier pass to avoid measuring it again.
    load_bound: _SearchCost | None = field(default=None, kw_only=True)

    _averaged: ClassVar[bool]

    def __post_init__(self) -> None:
        if self.links is not None and not self._averaged:
            raise ValueError("Only a weighted mean can be searched through links.")

    def exact(self) -> DataFrame:
        """Return the exact top-k results."""
        return self._with_long_asks_joined(PostingSearch._exact_by_tiles)

    def approximate(self, postings: DataFrame, tails: DataFrame) -> DataFrame:
        """Generate candidates from the given ``postings`` only, using the remaining ``tails`` to keep scores exact."""
        return self._with_long_asks_joined(
            PostingSearch._by_tiles, replace(self, postings=postings, tails=tails)
        )

    def only(self, asks: TopKRequests) -> Self:
        """Return this search restricted to a subset of its requests."""
        return replace(
            self,
            asks=asks,
            queries=asks.own(self.queries),
            hidden=asks.own(self.hidden),
            load_bound=None,
        )

    @abstractmethod
    def _heads(self, hot_postings: DataFrame, head: int) -> DataFrame:
        """Return the (key, target_id) entries of each hot list that are most likely to rank in a query's top k."""

    @abstractmethod
    def _ceilings(self, tails: DataFrame, hot_keys: DataFrame) -> DataFrame:
        """Return score upper bounds for tail-only targets as (query_id, ceiling, first_id).

        No target with an id below ``first_id`` can reach the bound.
        """

    @abstractmethod
    def _joined_scores(self) -> DataFrame:
        """Return (query_id, target_id, score, support) for all pairs that share a key."""

    @cached_property
    def _limits(self) -> TaskSizes:
        return TaskSizes.of(self.postings.sparkSession)

    @cached_property
    def _load(self) -> _SearchCost:
        if self.load_bound:
            return self.load_bound
        key_reads = self.queries.select("key", lit(1).alias("n_queries"))
        if self.links is not None:
            query_counts = self.queries.groupBy("key").agg(
                count("*").alias("n_queries")
            )
            key_reads = self.links.join(query_counts, "key").select(
                col("next_key").alias("key"), "n_queries"
            )
        key_stats = (
            union_tables(
                [key_reads, self.postings.select("key", lit(1).alias("length"))]
            )
            .groupBy("key")
            .agg(
                F.sum("length").alias("length"),
                F.sum("n_queries").cast("double").alias("n_queries"),
            )
        )
        tables = _drop_missing_tables(
            query=self.queries,
            hidden=self.hidden,
            filler=self.fillers,
            link=self.links,
            tail=self.tails,
        )
        rows = union_tables(
            [
                key_stats,
                *(
                    table.select(lit(kind).alias("kind"))
                    for kind, table in tables.items()
                ),
            ]
        )
        is_hot, is_light = (
            f"n_queries > 0 AND length {op} {self._limits.hot_key}"
            for op in (">", "<=")
        )
        agg_exprs = {
            "own_entries": "count_if(kind IN ('query', 'hidden'))",
            "list_entries": "count_if(kind = 'tail') + coalesce(sum(length), 0)",
            "n_links": "count_if(kind = 'link')",
            "n_fillers": "count_if(kind = 'filler')",
            "n_tails": "count_if(kind = 'tail')",
            "hot_entries": f"sum(length) FILTER (WHERE {is_hot})",
            "longest_list": "max(length) FILTER (WHERE n_queries > 0)",
            "hot_reads": f"sum(n_queries) FILTER (WHERE {is_hot})",
            "hot_steps": f"sum(length * n_queries) FILTER (WHERE {is_hot})",
            "light_steps": f"sum(length * n_queries) FILTER (WHERE {is_light})",
            "link_steps": "0" if self.links is None else "sum(n_queries)",
        }
        stats = rows.selectExpr(
            *(f"coalesce({expr}, 0) AS {name}" for name, expr in agg_exprs.items())
        )
        return _SearchCost(**stats.first().asDict())

    @cached_property
    def _list_lengths(self) -> DataFrame:
        return materialize(
            self.postings.groupBy("key").agg(count("*").alias("n_holders"))
        )

    def _hot_keys(self, threshold: int) -> DataFrame:
        keys = self._list_lengths.filter(col("n_holders") > threshold)
        return broadcast_if_small(keys, self._load.list_entries // threshold)

    def _long_asks(self) -> TopKRequests:
        """Return the requests that read too many entries for one task, even with hot lists truncated to their heads."""
        if self.links is None:
            # Each key reads at most a non-hot list or a head, so counting keys usually rules out oversized requests.
            query_ids = union_tables(
                table.select("query_id")
                for table in _drop_missing_tables(
                    own=self.queries, hidden=self.hidden
                ).values()
            )
            max_steps = col("count") * max(self._limits.hot_key, self._limits.head)
            over_limit = (
                query_ids.groupBy("query_id")
                .count()
                .filter(max_steps > self._limits.query_steps)
            )
            maybe_oversized = TopKRequests.of(
                self.asks.rows.join(over_limit, "query_id", "left_semi")
            )
            if not maybe_oversized.n_queries:
                return maybe_oversized
        length = when(
            col("n_holders") > self._limits.hot_key, self._limits.head
        ).otherwise(col("n_holders"))
        key_steps = self._list_lengths.select("key", length.alias("steps"))
        if self.links is not None:
            linked_steps = skew_safe_join(
                self.links,
                key_steps.withColumnRenamed("key", "next_key"),
                "next_key",
                "left",
            )
            key_steps = linked_steps.groupBy("key").agg(
                F.sum(coalesce("steps", lit(1))).alias("steps")
            )
        entries = union_tables(
            _drop_missing_tables(
                own=skew_safe_join(self.queries, key_steps, "key", "left"),
                hidden=self.hidden,
            ).values()
        )
        query_steps = entries.groupBy("query_id").agg(
            F.sum(coalesce("steps", lit(1))).alias("steps")
        )
        oversized = query_steps.filter(col("steps") > self._limits.query_steps)
        return TopKRequests.of(self.asks.rows.join(oversized, "query_id", "left_semi"))

    def _with_long_asks_joined(
        self, search_fn: Callable[[Self], DataFrame], tiled_search: Self | None = None
    ) -> DataFrame:
        """Score oversized requests with joins and the rest with ``search_fn``, applied to ``tiled_search`` if given."""
        tiled_search = tiled_search or self
        if (
            tiled_search._load.own_entries + tiled_search._load.shared_entries
            <= self._limits.tile_entries
        ):
            return search_fn(tiled_search)
        oversized = tiled_search._long_asks()
        if not oversized.n_queries:
            return search_fn(tiled_search)
        regular = TopKRequests.of(
            self.asks.rows.join(oversized.rows, "query_id", "left_anti")
        )
        return search_fn(tiled_search.only(regular)).unionByName(
            self.only(oversized)._by_join()
        )

    def _exact_by_tiles(
        self, previous_head: int = 0, one_pass: bool = False
    ) -> DataFrame:
        """Return exact results for regular-sized requests left unresolved by heads of ``previous_head`` entries.

        With ``one_pass``, requests that would need another pass return no rows.
        """
        cost, limits = self._load, self._limits
        if (
            cost.hot_steps <= limits.unpruned_steps
            and cost.n_fillers <= limits.tile_entries // 16
        ):
            return self._by_tiles()
        head = _HEAD_GROWTH * previous_head or min(
            max(limits.head, 2 * self.asks.longest), limits.hot_key // 2
        )
        if previous_head and head > _MAX_DEPTH_FRACTION * max(
            cost.longest_list, cost.n_fillers
        ):
            return self._by_tiles()
        _log.info(
            "Searching heads of %d entries for %d queries", head, self.asks.n_queries
        )
        hot_keys = self._hot_keys(max(limits.hot_key, 2 * head))
        first_pass = self._from_heads(hot_keys, head)
        upper_bounds = self._ceilings(first_pass.tails, hot_keys)
        if cost.n_fillers > head:
            # Treat the fillers as another hot list whose tail scores 0.
            first_pass = replace(
                first_pass,
                fillers=materialize(
                    top_n(self.fillers, ["target_id"], head).drop("rank")
                ),
            )
            max_filler_id = first_pass.fillers.agg(F.max("target_id")).scalar()
            upper_bounds = union_tables(
                [
                    upper_bounds,
                    self.asks.rows.select("query_id", lit(0.0).alias("ceiling")),
                ]
            )
            upper_bounds = upper_bounds.withColumn(
                "first_id", greatest("first_id", max_filler_id)
            )
        found = materialize(first_pass._by_tiles())
        if one_pass:
            return found.join(
                _filter_unresolved_bounds(found, upper_bounds), "query_id", "left_anti"
            )
        return self._completed(
            found,
            upper_bounds,
            lambda remaining: remaining._beyond_heads(first_pass, found, head),
        )

    def _beyond_heads(self, first_pass: Self, found: DataFrame, head: int) -> DataFrame:
        """Return exact results for requests whose ``first_pass`` matches, ``found``, a tail may still improve."""
        return self._exact_by_tiles(head)

    def _from_heads(self, hot_keys: DataFrame, head: int) -> Self:
        """Return this search with each hot list generating candidates from its head only."""
        hot_postings = self.postings.join(hot_keys, "key", "left_semi")
        head_entries = (
            self._heads(hot_postings, head)
            .select("key", "target_id", lit(True).alias("in_head"))
            .distinct()
        )
        joined = hot_postings.join(head_entries, ["key", "target_id"], "left")
        flagged, stats = materialize_and_measure(
            joined, n_tails=count_if(isnull("in_head"))
        )
        heads, tails = (
            flagged.filter(condition).drop("in_head")
            for condition in ("in_head", "in_head IS NULL")
        )
        postings = self.postings.join(hot_keys, "key", "left_anti").unionByName(heads)
        # A posting list may have one head per sign.
        cost = (
            self._load.with_light_heads(2 * head, stats.n_tails)
            if 2 * head < self._limits.hot_key
            else None
        )
        return replace(self, postings=postings, tails=tails, load_bound=cost)

    def _completed(
        self,
        found: DataFrame,
        upper_bounds: DataFrame,
        search_fn: Callable[[Self], DataFrame],
    ) -> DataFrame:
        """Keep materialized results whose k-th match beats all bounds on pruned targets; run ``search_fn`` on the rest."""
        unresolved = TopKRequests.of(
            self.asks.rows.join(
                _filter_unresolved_bounds(found, upper_bounds), "query_id", "left_semi"
            )
        )
        _log.info(
            "%d of %d queries are left unsettled",
            unresolved.n_queries,
            self.asks.n_queries,
        )
        if not unresolved.n_queries:
            return found
        remaining = self.only(unresolved)
        if unresolved.n_queries < _PREFILTER_THRESHOLD * self.asks.n_queries:
            remaining = remaining._without_unread_lists()
        return found.join(unresolved.rows, "query_id", "left_anti").unionByName(
            search_fn(remaining)
        )

    def _without_unread_lists(self) -> Self:
        """Return this search with only the links and postings its queries reference, so later passes scan less."""

        def filter_by_keys(referenced_keys: DataFrame, table: DataFrame) -> DataFrame:
            keys, stats = materialize_and_measure(
                referenced_keys.toDF("key").distinct(), n_keys=count("*")
            )
            return materialize(
                skew_safe_join(
                    table, broadcast_if_small(keys, stats.n_keys), "key", "left_semi"
                )
            )

        queries = materialize(self.queries)
        links = (
            None
            if self.links is None
            else filter_by_keys(queries.select("key"), self.links)
        )
        postings = filter_by_keys(
            queries.select("key") if links is None else links.select("next_key"),
            self.postings,
        )
        return replace(self, queries=queries, postings=postings, links=links)

    def _grid(self) -> Grid:
        """Choose the fewest query blocks and target stripes that keep every tile within the task size limits."""
        cost, limits = self._load, self._limits

        def build_grid(
            n_stripes: int,
            received_entries: float,
            capacity: float = limits.tile_entries,
        ) -> Grid:
            blocks_by_steps = count_chunks(cost.steps, n_stripes * limits.tile_steps)
            blocks_by_queries = count_chunks(self.asks.n_queries, limits.tile_queries)
            return Grid(
                max(
                    blocks_by_steps,
                    blocks_by_queries,
                    count_chunks(cost.own_entries + received_entries, capacity),
                ),
                n_stripes,
            )

        min_stripes = count_chunks(
            cost.hot_entries + cost.n_fillers, limits.tile_entries / 8
        )
        grids = [build_grid(min_stripes, 0)]
        if cost.shared_entries > limits.tile_entries:
            # A tile receives at most one entry per step, and never more postings than its stripe contains.
            max_stripes = max(
                min_stripes, count_chunks(cost.list_entries, limits.tile_entries / 2)
            )
            free_capacity = limits.tile_entries - cost.list_entries / max_stripes
            grids = [
                build_grid(
                    min_stripes, cost.light_steps / min_stripes + cost.link_steps
                ),
                build_grid(max_stripes, cost.link_steps, free_capacity),
            ]
        n_cores = self.postings.sparkSession.sparkContext.defaultParallelism
        return min(grids, key=lambda grid: grid.n_tiles).filling(n_cores)

    def _worth_copying(self, n_entries: int, grid: Grid, n_stripes: int = 1) -> bool:
        """Return whether the entries fit in the tiles and are cheaper to replicate than to filter per block."""
        return n_entries <= min(
            n_stripes * self._limits.tile_entries, 2 * self._load.steps / grid.n_blocks
        )

    def _lists(self, grid: Grid) -> dict[str, DataFrame]:
        """Return the packed links, postings and tails. Tables not replicated to all blocks have a ``block`` column."""
        cost = self._load
        postings = self.postings
        tails = self.tails
        links = (
            None if self.links is None else _pack_lists(self.links, ["key"], "next_key")
        )
        block_keys = grid.in_blocks(self.queries).select("block", "key").distinct()
        if links is not None and not self._worth_copying(cost.shared_entries, grid):
            links = links.join(block_keys, "key")
        if tails is not None:
            tails = self._packed_tails(grid)
        if self._worth_copying(cost.list_entries, grid, grid.n_stripes):
            postings = _pack_lists(
                grid.in_stripes(postings), ["key", "stripe"], "target_id"
            )
            return _drop_missing_tables(postings=postings, links=links, tails=tails)

        if links is not None:
            block_keys = (
                self.links.join(block_keys, "key")
                .selectExpr("block", "next_key AS key")
                .distinct()
            )
        block_keys = materialize(block_keys)
        required_postings = postings.join(
            block_keys.select("key").distinct(), "key", "left_semi"
        )
        postings = _pack_lists(
            grid.in_stripes(required_postings), ["key", "stripe"], "target_id"
        ).join(block_keys, "key")
        if tails is not None and not self._worth_copying(
            cost.n_tails, grid, grid.n_stripes
        ):
            singleton_array = array(struct(col("target_id").alias("id"), "weight"))
            tails = (
                self._needed_tails(grid, block_keys)
                .withColumn("entries", singleton_array)
                .drop("weight")
            )
        return _drop_missing_tables(postings=postings, links=links, tails=tails)

    def _packed_tails(self, grid: Grid) -> DataFrame:
        """Pack the tails into chunks, in enough partitions to keep task output small when replicated to every block.

        The replicated data is far larger than the tails, so Spark must not coalesce these partitions by byte size.
        """
        n_partitions = count_chunks(
            self._load.n_tails * grid.n_blocks, self._limits.tile_entries / 4
        )
        n_chunks = max(
            n_partitions,
            count_chunks(self._load.n_tails, self._limits.tile_entries / 64),
        )
        groups = ["key", "stripe", "piece"]
        chunks = self.tails.withColumn("piece", hash_bucket(n_chunks, "target_id"))
        return _pack_lists(grid.in_stripes(chunks), groups, "target_id").repartition(
            n_partitions, *groups
        )

    def _needed_tails(self, grid: Grid, block_keys: DataFrame) -> DataFrame:
        """Return, per block, the tail entries whose key it uses and whose target is already one of its candidates."""
        postings_with_tails = self.postings.join(
            self.tails.select("target_id").distinct(), "target_id", "left_semi"
        )
        candidates = postings_with_tails.join(block_keys, "key").select(
            "block", "target_id"
        )
        if self.fillers is not None:
            candidates = candidates.unionByName(grid.in_blocks(self.fillers))
        return skew_safe_join(self.tails, candidates.distinct(), "target_id").join(
            block_keys, ["block", "key"], "left_semi"
        )

    def _by_tiles(self) -> DataFrame:
        """Run the tiled search, batching requests to limit disk usage if the replicated lists exceed one shuffle."""
        entries_per_tile = min(self._load.shared_entries, self._limits.tile_entries)
        n_batches = min(
            count_chunks(
                self._grid().n_tiles * entries_per_tile, self._limits.wave_entries
            ),
            self.asks.n_queries,
        )
        if n_batches <= 1:
            return self._in_one_wave()
        batch_id = hash_bucket(n_batches, lit("wave"), "query_id")
        batches = (
            self.only(TopKRequests.of(self.asks.rows.filter(batch_id == i)))
            for i in range(n_batches)
        )
        return union_tables(materialize(search._in_one_wave()) for search in batches)

    def _in_one_wave(self) -> DataFrame:
        grid = self._grid()
        inputs = self._lists(grid)
        inputs |= _drop_missing_tables(
            asks=self.asks.rows,
            queries=self.queries,
            hidden=self.hidden,
            fillers=self.fillers,
        )
        schema = (
            f"query_id {type_of(self.asks.rows, 'query_id')}, k bigint, "
            f"target_id {type_of(self.postings, 'target_id')}, score double, support double, rank int"
        )
        tiled_inputs = {name: grid.in_tiles(table) for name, table in inputs.items()}
        found = apply_per_tile(
            partial(rank_posting_tile, self._averaged),
            schema,
            grid.n_tiles,
            **tiled_inputs,
        )
        return found if grid.n_stripes == 1 else self.asks.best_of(found)

    def _by_join(self) -> DataFrame:
        scores = self._joined_scores()
        requests = self.asks.rows.select("query_id", "k")
        if self.fillers is not None:
            scores = materialize(scores)
            excluded = (
                union_tables(
                    _drop_missing_tables(scored=scores, hidden=self.hidden).values()
                )
                .select(*MATCH_KEYS)
                .distinct()
            )
            filler_scores = top_k_from_global_ranking(
                requests,
                self.fillers.withColumn("score", lit(0.0)),
                excluded,
                *MATCH_KEYS,
            )
            scores = scores.unionByName(
                filler_scores.drop("rank").withColumn("support", lit(0.0))
            )
        if self.hidden is not None:
            scores = scores.join(self.hidden, MATCH_KEYS, "left_anti")
        return self.asks.best_of(skew_safe_join(scores, requests, "query_id"))
