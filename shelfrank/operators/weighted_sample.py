"""Sample products for each shopper without replacement, weighted by stated interest times popularity.

Each product gets an exponentially distributed key (``time``) with its weight as the rate, and the smallest keys form
the sample (Efraimidis and Spirakis, 2006). A key for every shopper-product pair would require a cross join, so only a
category's few heavy hitters get one directly. All other products are drawn with replacement at their combined rate,
using popularity quantized to integer weights (``tickets``), and keyed by their first arrival time. This is equivalent.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    desc,
    element_at,
    explode,
    expr,
    floor,
    lit,
    log,
    posexplode,
    sequence,
    when,
)

from shelfrank.functions.hashing import DEFAULT_SEED, uniform
from shelfrank.functions.numeric import clip, is_positive
from shelfrank.functions.text import lower_case
from shelfrank.operators.ordering import top_k, with_position
from shelfrank.operators.relational import skew_safe_join, union_tables
from shelfrank.session import materialize_and_measure
from shelfrank.sources.tables import INTEREST_PREFIX

# Integer weight of the most popular product outside a category's top n.
_SAMPLING_RESOLUTION = 2**30


def _clamp_weight_factor(factor: Column | str) -> Column:
    """Clamp a positive weight factor so that multiplying two factors cannot underflow or overflow."""
    return clip(factor, 1e-140, 1e140)


def _entrants(products: DataFrame, pref_columns: list[str], n: int) -> DataFrame:
    """Return eligible products with their ``category_no`` and integer weight (``tickets``, null for heavy hitters).

    Heavy hitters are so popular that sampling with replacement would keep repeating them. A category has at most 3 n.
    The per-category tables are broadcast because they have at most one row per interest column.
    """
    category_no = (
        array_position(
            lit(pref_columns), concat(lit(INTEREST_PREFIX), lower_case("category"))
        )
        - 1
    )
    eligible = (
        products.filter(is_positive("popularity"))
        .select(
            "product_id", "popularity", category_no.cast("int").alias("category_no")
        )
        .filter(col("category_no") >= 0)
    )
    next_best = top_k(eligible, ["category_no"], [desc("popularity")], n + 1).filter(
        col("rank") == n + 1
    )
    unit_rates = next_best.select(
        "category_no",
        (_clamp_weight_factor("popularity") / _SAMPLING_RESOLUTION).alias(
            "ticket_pace"
        ),
    )
    with_rates = eligible.join(broadcast(unit_rates), "category_no", "left")
    weight = _clamp_weight_factor("popularity") / col("ticket_pace")
    tail_totals = (
        with_rates.filter(weight <= _SAMPLING_RESOLUTION)
        .groupBy("category_no")
        .agg(F.sum(ceil(weight)).alias("others"))
    )
    integer_weight = when(2 * n * weight <= col("others"), ceil(weight))
    return with_rates.join(broadcast(tail_totals), "category_no", "left").withColumn(
        "tickets", integer_weight
    )


def _draw_favourite_keys(
    users: DataFrame, heavy_hitters: DataFrame, seed: int
) -> DataFrame:
    interests = users.select(
        "user_id", posexplode("interests").alias("category_no", "interest")
    )
    key = -log(uniform(seed, "finish", "user_id", "product_id")) / (
        _clamp_weight_factor("interest") * _clamp_weight_factor("popularity")
    )
    pairs = skew_safe_join(
        interests.filter(col("interest").isNotNull()), heavy_hitters, "category_no"
    )
    return pairs.select(
        "user_id", "product_id", "interest", "popularity", key.alias("time")
    )


class _WeightedSampler:
    """Samples with replacement from cumulative integer weights, bucketed per category into about one equal slot per product."""

    def __init__(self, products: DataFrame):
        with_offsets = with_position(
            products, ["category_no", "product_id"], weight="tickets"
        )
        category_stats = with_offsets.groupBy("category_no").agg(
            F.min("position").alias("first_ticket"),
            F.sum("tickets").alias("n_tickets"),
            expr("sum(tickets) div count(*)").alias("slot_size"),
            (F.sum("tickets") * F.max("ticket_pace")).alias("pace"),
        )
        self._categories = sorted(category_stats.collect())
        slots = expr(
            "sequence(position div slot_size, (position + tickets - 1) div slot_size)"
        )
        self._slots = with_offsets.withColumn(
            "slot_size", self._figure("slot_size")
        ).withColumn("slot", explode(slots))

    def _figure(self, name: str) -> Column:
        """Look up the named category statistic for the row's ``category_no``."""
        entries = (
            lit(value)
            for row in self._categories
            for value in (row.category_no, row[name])
        )
        return create_map(*entries)[col("category_no")]

    def draws(self, users: DataFrame, n_draws: int, seed: int) -> DataFrame:
        """Return each user's first draws with arrival times, plus a null-product sentinel marking where sampling stopped."""
        category_ids = [row.category_no for row in self._categories]
        rates = (
            _clamp_weight_factor(col("interests")[row.category_no]) * row.pace
            for row in self._categories
        )
        cumulative_rates = array(
            *accumulate(coalesce(rate, lit(0.0)) for rate in rates)
        )
        total_rate = element_at("running_paces", -1)
        matches = (
            when(col("point") <= col("running_paces")[i], category_id)
            for i, category_id in enumerate(category_ids)
        )
        uniforms = {
            salt: uniform(seed, salt, "user_id", "step")
            for salt in ("category", "ticket", "wait")
        }
        offset = self._figure("first_ticket") + floor(
            uniforms["ticket"] * self._figure("n_tickets")
        )
        arrival_time = F.sum("wait").over(Window.partitionBy("user_id").orderBy("step"))
        draws = (
            users.withColumn("running_paces", cumulative_rates)
            .withColumn(
                "step", explode(when(total_rate > 0, sequence(lit(0), lit(n_draws))))
            )
            .withColumns(
                {
                    "point": uniforms["category"] * total_rate,
                    "wait": -log(uniforms["wait"]) / total_rate,
                }
            )
            .withColumn("category_no", coalesce(*matches))
            .withColumns(
                {"ticket": offset, "interest": col("interests")[col("category_no")]}
            )
            .withColumns({"time": arrival_time, "slot_size": self._figure("slot_size")})
            .withColumn("slot", expr("ticket div slot_size"))
        )
        # Spark estimates one row per user for the exploded draws, and without the hint might broadcast them.
        joined = skew_safe_join(
            draws, self._slots.hint("merge"), ["category_no", "slot"]
        )
        product_id = when(col("step") < n_draws, col("product_id")).alias("product_id")
        in_product_range = expr("ticket >= position AND ticket < position + tickets")
        return joined.filter(in_product_range).select(
            "user_id", product_id, "interest", "popularity", "time"
        )


def _take_smallest_keys(draws: DataFrame, n: int) -> DataFrame:
    weight = F.max(col("interest") * col("popularity")).alias("weight")
    deduplicated = (
        draws.repartition("user_id")
        .groupBy("user_id", "product_id")
        .agg(F.min("time").alias("time"), weight)
    )
    top_n = top_k(deduplicated, ["user_id"], ["time", "product_id"], n)
    return top_n.selectExpr("user_id", "rank AS draw_no", "product_id", "weight")


def preference_weighted_sample(
    shoppers: DataFrame, products: DataFrame, n: int = 26, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return (user_id, draw_no, product_id, weight) for ``n`` products per shopper, or all eligible ones if fewer.

    A product's weight is its popularity times the shopper's ``pref_<category>``; both must be finite and positive.
    """
    pref_columns = [
        column for column in shoppers.columns if column.startswith(INTEREST_PREFIX)
    ]
    if not pref_columns:
        raise ValueError(
            f"Shoppers need at least one {INTEREST_PREFIX}<category> column to sample by."
        )
    interests = array(
        *(when(is_positive(f"`{name}`"), col(f"`{name}`")) for name in pref_columns)
    )
    n_partitions = shoppers.sparkSession.sparkContext.defaultParallelism
    users = shoppers.select("user_id", interests.alias("interests")).repartition(
        n_partitions, "user_id"
    )
    candidates, counts = materialize_and_measure(
        _entrants(products, pref_columns, n), n_holders=count("tickets")
    )
    sampler = (
        _WeightedSampler(candidates.filter("tickets IS NOT NULL"))
        if counts.n_holders
        else None
    )

    samples, n_draws = [], n + n // 2
    while True:
        draws = _draw_favourite_keys(users, candidates.filter("tickets IS NULL"), seed)
        if sampler:
            draws = draws.unionByName(sampler.draws(users, n_draws, seed))
        is_sentinel = col("product_id").isNull()
        sample, metrics = materialize_and_measure(
            _take_smallest_keys(draws, n), n_cut_off=count_if(is_sentinel)
        )
        if not metrics.n_cut_off:
            return union_tables([*samples, sample])
        # These users drew too many duplicates to fill their sample, so retry them with the same seed and more draws.
        incomplete_users = sample.filter(is_sentinel).select("user_id")
        samples.append(sample.join(incomplete_users, "user_id", "left_anti"))
        users = users.join(incomplete_users, "user_id", "left_semi")
        n_draws = 4 * n_draws
