"""Block-max pruning of hot posting lists using per-block minimum and maximum weights (Ding and Suel, 2011).

If a query matches a target only through hot posting lists, the target's weighted mean depends only on its normalised
weights (``share``) in those lists. Targets with similar weights are grouped into a block, which stores the min and max
for each list. A join against these bounds identifies the blocks that may still beat a query's k-th result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    expr,
    sort_array,
    struct,
    when,
)

from shelfrank.functions.numeric import safe_divide
from shelfrank.operators.ordering import top_k
from shelfrank.operators.relational import skew_safe_join
from shelfrank.operators.tile_search import cut_into_cells
from shelfrank.session import materialize, materialize_and_measure

# A target's sort key uses this many of its highest-weighted posting lists. Block bounds cover all of its lists.
_SORT_KEY_LISTS = 8

# Quantise the normalised weights at increasing precision. This gives a Z-order sort key that clusters similar targets.
_SORT_KEY_EXPR = "flatten(transform(sequence(1, 10), bits -> transform(held, list -> int(sqrt(list.share) * pow(2, bits)))))"

# Rounding to 9 decimal places can raise a score by up to half a step. The margin allows for floating-point error.
_ROUNDING_TOLERANCE = 5e-10
_MARGIN = 1e-11


@dataclass(frozen=True)
class TailBlocks:
    """Blocks of ``size`` targets, with (cell, target_id) ``members`` and min/max bounds per (cell, key) in ``extremes``."""

    members: DataFrame
    extremes: DataFrame
    size: int
    n_targets: int
    entries_per_extreme: float

    @classmethod
    def of(cls, tails: DataFrame) -> TailBlocks:
        """Build blocks from (key, target_id, weight) postings with positive weights. Block size grows as sqrt(n_targets)."""
        totals = tails.groupBy("target_id").agg(F.sum("weight").alias("whole"))
        totals, target_stats = materialize_and_measure(totals, n_targets=count("*"))
        share = safe_divide("weight", "whole").alias("share")
        normalized = materialize(
            skew_safe_join(tails, totals, "target_id").select("target_id", "key", share)
        )

        top_postings = top_k(
            normalized, ["target_id"], [desc("share"), "key"], _SORT_KEY_LISTS
        )
        per_target = top_postings.groupBy("target_id").agg(
            sort_array(collect_list(struct("key", "share"))).alias("held")
        )
        with_sort_keys = per_target.selectExpr(
            "target_id", "held.key AS keys", f"{_SORT_KEY_EXPR} AS place"
        )
        block_size = 2 * math.isqrt(target_stats.n_targets) + 1
        members = materialize(
            cut_into_cells(with_sort_keys, ["keys", "place"], block_size).select(
                "cell", "target_id"
            )
        )

        blocks = members.groupBy("cell").agg(
            count("*").alias("n_members"), F.min("target_id").alias("first_id")
        )
        aggregations = (
            F.min("share").alias("low"),
            F.max("share").alias("high"),
            count("*").alias("n_holders"),
        )
        bounds = (
            skew_safe_join(normalized, members, "target_id")
            .groupBy("cell", "key")
            .agg(*aggregations)
            .join(blocks, "cell")
        )
        bounds = bounds.withColumn("low", expr("if(n_holders < n_members, 0, low)"))
        bounds, bound_stats = materialize_and_measure(
            bounds, n_holders=avg("n_holders")
        )
        return cls(
            members, bounds, block_size, target_stats.n_targets, bound_stats.n_holders
        )

    def open_to(self, query_terms: DataFrame) -> DataFrame:
        """Return (query_id, cell) for blocks that may contain a target that outranks the query's k-th result.

        ``query_terms`` has ``total`` and ``mass`` per (query_id, key), plus the k-th score (``floor``) and id (``last_id``).
        A mean exceeds a threshold if the per-list excesses over it, weighted by ``share``, sum to more than 0.
        """
        tie_offset = when(
            col("first_id") > col("last_id"), _ROUNDING_TOLERANCE
        ).otherwise(-_ROUNDING_TOLERANCE)
        excess = col("total") - (col("floor") + tie_offset - _MARGIN) * col("mass")
        max_excess = F.sum(
            excess * when(excess > 0, col("high")).otherwise(col("low"))
        ).alias("most")
        return (
            skew_safe_join(query_terms, self.extremes, "key")
            .groupBy("query_id", "cell")
            .agg(max_excess)
            .filter("most > 0")
            .drop("most")
        )
