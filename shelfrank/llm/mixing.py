"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled once per epoch, concatenated and split into fixed-size blocks. The mix is a
sequence of slots. Slot ``i`` maps to the golden-ratio point ``i / phi mod 1`` and is assigned to the source whose
cumulative weight interval contains that point, so any contiguous range of slots approximates the target proportions.
A source's n-th slot takes its n-th block until the source reaches its target. Blocks without a slot are dropped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from shelfrank.functions.hashing import DEFAULT_SEED, seeded_hash
from shelfrank.llm.corpus import (
    add_row_numbers,
    row_key,
    resample_rows,
    text_or_empty,
    word_count,
)
from shelfrank.operators.ordering import with_group_position, with_position
from shelfrank.operators.relational import skew_safe_join
from shelfrank.session import materialize

# Points are integer multiples of 1 / 2^60, and consecutive points are 1 / phi apart.
_HASH_RING_SIZE = 2**60
GOLDEN_STEP = (math.isqrt(5 * _HASH_RING_SIZE**2) - _HASH_RING_SIZE) // 2

# Bin width, in blocks, used to run the range join between points and sources as an equi-join.
_CELL_POINTS = 1_024
_SLOTS_PER_TASK = 5_000_000


@dataclass(frozen=True)
class Mix:
    """Result of ``mix_sources``.

    ``schedule`` has columns (slot, offset, source, epoch, doc_id, start, length). Each row places ``length`` units of a
    document, beginning at ``start``, at ``offset`` within a slot. Sorting by slot and offset gives the training stream.
    ``usage`` has (doc_id, size, source_size, target, taken, source, first_slot, row_key) for each input row. ``taken``
    is the row's total number of units across all slots, and ``first_slot`` is null if the row is unused.
    """

    schedule: DataFrame
    usage: DataFrame

    def select_from(self, docs: DataFrame) -> DataFrame:
        """Resample ``docs`` so each row appears as many times as the mix uses it, keeping all columns.

        Texts are never truncated. The one document per source that crosses the target is included if at least half of
        it is scheduled.
        """
        return resample_rows(
            docs, self.usage, _source_row_key(), F.round(try_divide("taken", "size"))
        )


def _source_row_key() -> Column:
    return row_key("source")


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("origin")


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = with_position(sources, [col("source").asc_nulls_last()])
    return ranked.select(
        "source",
        lit(list(map(float, cycle)))[col("position") % len(cycle)].alias("weight"),
    )


def _with_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add ``target`` by allocating the budget by weight and redistributing any excess over a source's cap."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    is_capped, n_capped, scale = lit(False), -1, 0.0
    while True:
        totals = sources.agg(
            (
                F.sum("source_size") * float(volume)
                - F.sum(when(is_capped, cap).otherwise(0.0))
            ).alias("budget"),
            F.sum(when(~is_capped, weight.cast("decimal(38,18)"))).alias("weight"),
            count_if(is_capped).alias("n_full"),
        ).first()
        if totals.n_full == n_capped or not totals.weight:
            return sources.withColumn("target", least(cap, weight * scale))
        n_capped = totals.n_full
        scale = max(scale, totals.budget / float(totals.weight))
        is_capped = weight * scale > cap


def _slots(sources: DataFrame, block_size: int) -> DataFrame:
    """Assign slots to sources and return (slot, origin, nth, room).

    Each slot takes its source's ``nth`` block. ``room`` is the block size, capped at the source's remaining quota.

    Sources are weighted by the number of blocks in their quota. Gaps between n golden-ratio points are always smaller
    than 2 / n, so generating twice as many points as blocks gives every source enough. Points beyond a source's quota
    are dropped.
    """
    spark = sources.sparkSession
    n_blocks = sources.agg(F.sum("n_blocks")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, 2 * n_blocks // _SLOTS_PER_TASK
    )
    point_expr = f"CAST(id AS DECIMAL(19)) * {GOLDEN_STEP} % {_HASH_RING_SIZE} * {n_blocks} div {_HASH_RING_SIZE} AS point"
    points = spark.range(0, 2 * n_blocks, 1, n_partitions).selectExpr("id", point_expr)

    bins = expr(
        f"sequence(first_block div {_CELL_POINTS}, (first_block + n_blocks - 1) div {_CELL_POINTS})"
    )
    intervals = sources.filter("n_blocks > 0").withColumn("cell", explode(bins))
    assigned = skew_safe_join(
        points.withColumn("cell", expr(f"point div {_CELL_POINTS}")), intervals, "cell"
    )
    assigned = assigned.filter(
        "point >= first_block AND point < first_block + n_blocks"
    ).select("id", "origin", "quota")
    ranked = with_group_position(assigned, ["origin"], ["id"]).selectExpr(
        "id",
        "origin",
        "position AS nth",
        f"least({block_size}, quota - position * {block_size}) AS room",
    )
    return with_position(ranked.filter("room > 0"), ["id"]).selectExpr(
        "position AS slot", "origin", "nth", "room"
    )


def _block_spans(sized_docs: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Split each source's shuffled stream of full epochs into blocks and return the document spans in each block."""
    epochs = explode(sequence(lit(0), col("n_epochs").cast("int") - 1))
    doc_epochs = sized_docs.filter("size > 0 AND n_epochs > 0").withColumn(
        "epoch", epochs
    )
    sort_keys = [
        "stream_start",
        "epoch",
        seeded_hash(seed, "mix", "epoch", "row_key"),
        "row_key",
        "row_no",
    ]
    stream = with_position(doc_epochs, sort_keys, weight="size").withColumn(
        "begin", expr("position - stream_start")
    )
    blocks = expr(
        f"sequence(begin div {block_size}, (begin + size - 1) div {block_size})"
    )
    block_start = col("nth") * block_size
    span_start = greatest("begin", block_start)
    span_end = least(expr("begin + size"), block_start + block_size)
    return stream.withColumn("nth", explode(blocks)).select(
        "origin",
        "nth",
        (span_start - block_start).alias("offset"),
        "epoch",
        "doc_id",
        (span_start - col("begin")).alias("start"),
        (span_end - span_start).alias("length"),
        "row_no",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    block_size: int = 2_048,
    size: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> Mix:
    """Mix ``docs`` by ``source`` according to the (source, weight) rows in ``weights``.

    The total budget is ``volume`` times the corpus size, and each source is capped at ``max_epochs`` times its own
    size. Each source contributes its target rounded to a whole unit and completes an epoch before repeating a document.
    Sizes are word counts unless ``size`` provides another measure, such as a token count column.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and multiple weights for
    one source are summed. Null and empty texts are not scheduled. Rows are not deduplicated. The order is deterministic
    given the seed and row values. A source may span any number of tasks, and sources are never collected to the driver.
    """
    if min(volume, max_epochs) < 0 or block_size < 1:
        raise ValueError(
            "volume and max_epochs must not be negative, and block_size must be positive."
        )
    size = (
        word_count(text_or_empty())
        if size is None
        else greatest(size.cast("long"), lit(0))
    )
    rows = add_row_numbers(
        docs.select("doc_id", _source_join_key(), size.alias("size"), _source_row_key())
    )

    sizes = rows.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weight_sums = (
        weights.filter("weight > 0 AND NOT isnan(weight)")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").alias("weight"))
    )
    sources = _with_targets(
        materialize(sizes.join(weight_sums, "origin", "left").fillna(0, "weight")),
        volume,
        max_epochs,
    )
    sources = (
        sources.withColumn(
            "quota",
            least(
                F.round("target").cast("long"), floor(col("source_size") * max_epochs)
            ),
        )
        .withColumn("n_blocks", expr(f"(quota + {block_size - 1}) div {block_size}"))
        .withColumn(
            "n_epochs",
            expr("if(quota > 0, (quota + source_size - 1) div source_size, 0)"),
        )
        .withColumn("stream_size", expr("n_epochs * source_size"))
    )
    for size_col, start_col in (
        ("n_blocks", "first_block"),
        ("stream_size", "stream_start"),
    ):
        sources = materialize(
            with_position(sources, ["origin"], size_col).withColumnRenamed(
                "position", start_col
            )
        )

    sized_docs = skew_safe_join(rows, sources, "origin")
    spans = skew_safe_join(
        _block_spans(sized_docs, block_size, seed),
        _slots(sources, block_size),
        ["origin", "nth"],
    )
    schedule = materialize(
        spans.filter("offset < room").withColumn(
            "length", expr("least(length, room - offset)")
        )
    )
    row_totals = schedule.groupBy("row_no").agg(
        F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
    )
    usage = sized_docs.join(row_totals, "row_no", "left").fillna(0, "taken")
    return Mix(
        schedule.select(
            "slot", "offset", "origin.source", "epoch", "doc_id", "start", "length"
        ),
        usage.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "origin.source",
            "first_slot",
            "row_key",
        ),
    )
