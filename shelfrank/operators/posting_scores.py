"""Dot product and weighted mean scoring for posting list search, with upper bounds for exact pruning."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

from shelfrank.functions.numeric import round_score
from shelfrank.kernels.postings import MIN_MASS
from shelfrank.operators.asks import TopKRequests
from shelfrank.operators.ordering import top_k
from shelfrank.operators.posting_blocks import TailBlocks
from shelfrank.operators.posting_search import MATCH_KEYS, PostingSearch
from shelfrank.operators.relational import skew_safe_join, union_tables
from shelfrank.session import materialize

# Two contributions remain distinct after rounding to 9 decimals if their posting weights differ
# by _SCORE_TOLERANCE and the query weight is at least _MIN_SIGNIFICANT_WEIGHT.
_SCORE_TOLERANCE = 1e-5
_MIN_SIGNIFICANT_WEIGHT = 2e-4

# Added to upper bounds so that floating-point error never puts a bound below the actual score.
_MARGIN = 1e-13

# Joining against block bounds is only worthwhile if they summarise at least this many postings on average.
_ENTRIES_PER_EXTREME = 8

# A query probes its candidate blocks if their target count is at most this multiple of the head size and this fraction
# of all tail targets. Otherwise a larger head is cheaper, and the higher score threshold it yields prunes more blocks.
_MIN_HEADS_TO_PROBE = 64
_MAX_PROBE_FRACTION = 0.25


def _with_string_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            key: concat(lit("list "), key)
            for key in ("key", "next_key")
            if key in df.columns
        }
    )


class DotProductSearch(PostingSearch):
    """Score targets by the sum of query weight times posting weight. ``support`` counts the shared keys."""

    _averaged = False

    def _pulls(self, postings: DataFrame) -> DataFrame:
        """Add ``pull``, the posting weight multiplied by each distinct query ``sign`` for its key."""
        signs = self.queries.select("key", signum("weight").alias("sign")).distinct()
        return skew_safe_join(postings, signs, "key").withColumn(
            "pull", col("sign") * col("weight")
        )

    def _heads(self, hot_postings: DataFrame, head_size: int) -> DataFrame:
        # Weights that differ only by floating-point noise must be tie-broken by id, as their scores will be.
        weight_order = [desc(rint(col("pull") * 1e12)), "target_id"]
        return top_k(
            self._pulls(hot_postings), ["key", "sign"], weight_order, head_size
        )

    def _ceilings(self, tails: DataFrame, hot_keys: DataFrame) -> DataFrame:
        signed_postings = self._pulls(tails)
        max_weights = signed_postings.groupBy("key", "sign").agg(
            F.max("pull").alias("peak")
        )
        key_bounds = (
            skew_safe_join(signed_postings, max_weights, ["key", "sign"])
            .filter(col("pull") >= col("peak") - _SCORE_TOLERANCE)
            .groupBy("key", "sign", "peak")
            .agg(F.min("target_id").alias("first_id"))
            .join(hot_keys, "key")
        )
        # Targets without a key contribute 0, so a key's bound can be negative only if every target has it.
        all_targets = self.postings.select("target_id")
        if self.fillers is not None:
            all_targets = all_targets.unionByName(self.fillers)
        in_all_targets = (
            col("n_holders") == all_targets.agg(count_distinct("target_id")).scalar()
        )
        max_contribution = F.abs("weight") * when(
            in_all_targets, col("peak")
        ).otherwise(greatest("peak", lit(0.0)))
        needed_to_tie = (in_all_targets | (col("peak") > _SCORE_TOLERANCE)) & (
            F.abs("weight") > _MIN_SIGNIFICANT_WEIGHT
        )
        return (
            skew_safe_join(
                self.queries.withColumn("sign", signum("weight")),
                key_bounds,
                ["key", "sign"],
            )
            .select(
                "query_id",
                max_contribution.alias("gain"),
                when(needed_to_tie, col("first_id")).alias("first_id"),
            )
            .groupBy("query_id")
            .agg(
                round_score(F.sum("gain") + _MARGIN).alias("ceiling"),
                F.max("first_id").alias("first_id"),
            )
        )

    def _joined_scores(self) -> DataFrame:
        terms = skew_safe_join(
            self.postings, self.queries.withColumnRenamed("weight", "own"), "key"
        )
        return terms.groupBy(*MATCH_KEYS).agg(
            round_score(F.sum(col("own") * col("weight"))).alias("score"),
            count("*").cast("double").alias("support"),
        )


class WeightedMeanSearch(PostingSearch):
    """Score targets by the mean of the query weights, weighted by the corresponding key-to-target weights.

    ``support`` is the sum of the key-to-target weights. Query weights must be positive.
    """

    _averaged = True

    def lowest_ids_first(self, cutoff_id: object) -> DataFrame:
        """Return the exact top-k results, searching targets with ids up to ``cutoff_id`` first.

        A mean cannot exceed the query's maximum weight. On sparse data many targets reach that bound, and ties go to
        the lowest id, so most queries finish in the first pass. For the rest, the k-th score from that pass is a lower
        bound, and tail lookups are skipped for targets that cannot reach it.
        """
        is_low_id = col("target_id") <= lit(cutoff_id)
        fillers = None if self.fillers is None else self.fillers.filter(is_low_id)
        low_id_search = replace(
            self, postings=materialize(self.postings.filter(is_low_id)), fillers=fillers
        )
        matches = materialize(
            low_id_search._with_long_asks_joined(
                partial(PostingSearch._exact_by_tiles, one_pass=True)
            )
        )
        upper_bounds = self.queries.groupBy("query_id").agg(
            round_score(F.max("weight") + _MARGIN).alias("ceiling"),
            lit(cutoff_id).alias("first_id"),
        )
        default_bounds = self.asks.rows.select(
            "query_id", lit(0.0).alias("ceiling"), lit(cutoff_id).alias("first_id")
        )
        thresholds = matches.filter("rank = k").selectExpr("query_id", "score AS floor")

        def search_with_thresholds(remaining: Self) -> DataFrame:
            return replace(
                remaining,
                asks=TopKRequests.of(
                    remaining.asks.rows.join(thresholds, "query_id", "left")
                ),
            ).exact()

        return self._completed(
            matches, upper_bounds.unionByName(default_bounds), search_with_thresholds
        )

    def _beyond_heads(
        self, first_pass: Self, matches: DataFrame, head_size: int
    ) -> DataFrame:
        """Probe only tail blocks that may beat a query's k-th match, falling back to tiled search when that is cheaper."""
        blocks = (
            TailBlocks.of(first_pass.tails)
            if self._load.hot_steps > self._limits.unpruned_steps
            else None
        )
        if not blocks or blocks.entries_per_extreme < _ENTRIES_PER_EXTREME:
            return self._exact_by_tiles(head_size)
        kth_matches = self.asks.own(matches.filter("rank = k AND score > 0"))
        thresholds = materialize(
            kth_matches.selectExpr("query_id", "score AS floor", "target_id AS last_id")
        )
        probes = materialize(
            blocks.open_to(self._reach(blocks.extremes).join(thresholds, "query_id"))
        )
        probe_counts = thresholds.join(
            probes.groupBy("query_id").count(), "query_id", "left"
        ).fillna(0, "count")
        max_probes = (
            min(_MIN_HEADS_TO_PROBE * head_size, _MAX_PROBE_FRACTION * blocks.n_targets)
            / blocks.size
        )
        within_limit = probe_counts.filter(col("count") <= max(max_probes, 1))

        results = [
            matches.join(within_limit.filter("count = 0"), "query_id", "left_semi")
        ]
        probe_requests = TopKRequests.of(
            self.asks.rows.join(
                within_limit.filter("count > 0"), "query_id", "left_semi"
            )
        )
        if probe_requests.n_queries:
            results.append(
                first_pass._visiting(blocks, probes).only(probe_requests)._by_tiles()
            )
        fallback_requests = TopKRequests.of(
            self.asks.rows.join(within_limit, "query_id", "left_anti")
        )
        if fallback_requests.n_queries:
            results.append(self.only(fallback_requests)._exact_by_tiles(head_size))
        return union_tables(results)

    def _visiting(self, blocks: TailBlocks, probes: DataFrame) -> Self:
        """Return a copy with a zero-weight posting list per block, adding its members as candidates without changing scores."""
        block_key = concat(lit("block "), "cell")
        extra_rows = {
            "queries": probes.select(
                "query_id", block_key.alias("key"), lit(1.0).alias("weight")
            ),
            "postings": blocks.members.select(
                block_key.alias("key"), "target_id", lit(0.0).alias("weight")
            ),
        }
        if self.links is not None:
            extra_rows["links"] = (
                extra_rows["postings"]
                .selectExpr("key", "key AS next_key", "1D AS weight")
                .distinct()
            )
        tables = {
            name: _with_string_keys(getattr(self, name)).unionByName(df)
            for name, df in extra_rows.items()
        }
        return replace(
            self, tails=_with_string_keys(self.tails), load_bound=None, **tables
        )

    def _reach(self, keys: DataFrame | None = None) -> DataFrame:
        """Return each query's (query_id, key, total, mass) contribution per posting list, optionally limited to ``keys``."""
        if self.links is None:
            queries = (
                self.queries
                if keys is None
                else self.queries.join(keys, "key", "left_semi")
            )
            return queries.select(
                "query_id", "key", col("weight").alias("total"), lit(1.0).alias("mass")
            )
        links = self.links
        if keys is not None:
            links = links.join(
                keys.select(col("key").alias("next_key")), "next_key", "left_semi"
            )
        query_links = skew_safe_join(
            self.queries.withColumnRenamed("weight", "own"), links, "key"
        )
        return query_links.groupBy("query_id", col("next_key").alias("key")).agg(
            F.sum(col("own") * col("weight")).alias("total"),
            F.sum("weight").alias("mass"),
        )

    def _heads(self, hot_postings: DataFrame, head_size: int) -> DataFrame:
        # Targets matched through a single key all have the same mean, so the lowest ids rank first.
        return top_k(hot_postings, ["key"], ["target_id"], head_size)

    def _ceilings(self, tails: DataFrame, hot_keys: DataFrame) -> DataFrame:
        first_ids = tails.groupBy("key").agg(F.min("target_id").alias("first_id"))
        upper_bound = round_score(try_divide("total", "mass") + _MARGIN).alias(
            "ceiling"
        )
        return skew_safe_join(self._reach(hot_keys), first_ids, "key").select(
            "query_id", upper_bound, "first_id"
        )

    def _joined_scores(self) -> DataFrame:
        support = F.sum(col("mass") * col("weight"))
        mean = when(
            support > MIN_MASS, F.sum(col("total") * col("weight")) / support
        ).otherwise(0.0)
        terms = skew_safe_join(self.postings, self._reach(), "key")
        return terms.groupBy(*MATCH_KEYS).agg(
            round_score(mean).alias("score"), support.alias("support")
        )
