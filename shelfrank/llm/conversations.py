"""Repair conversation structure to an optional system turn followed by alternating user and assistant turns.

Spark sorts the turns, detects faults and applies the edits. The Python planner gets one symbol per turn and no text.
A conversation that is too large for one row is split into pages. Each page is summarized by its state-to-state
transition costs, and only these small summaries are combined to resolve the states at page boundaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    arrow_udf,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    flatten,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    right,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from shelfrank.functions.hashing import digest
from shelfrank.llm.conversation_edits import (
    ASKED,
    END,
    START,
    UNUSABLE,
    EditCosts,
    EditPlanner,
    page_boundary_states,
)
from shelfrank.llm.corpus import WHITESPACE_CHARS, add_row_numbers, text_or_empty
from shelfrank.operators.ordering import with_group_position
from shelfrank.operators.relational import skew_safe_join
from shelfrank.operators.tiles import type_of
from shelfrank.session import materialize, materialize_and_measure

FAULTS = ("blank", "duplicate", "truncated")

# Per-turn overhead counted toward the page size, in addition to the role and text.
_TURN_BYTES = 64

# Above this many long conversations, their ids use a shuffle join instead of a broadcast join.
_MAX_BROADCAST_IDS = 500_000

_PAGE_KEYS = ["conversation", "page"]


@dataclass(frozen=True)
class Repair:
    """The result of ``repair_conversations``, stored as one row per page."""

    _pages: DataFrame
    _gaps: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired (conv_id, turn, role, text, edit, original_turn) rows, with turns renumbered from 0."""
        single_pages = self._pages.filter("whole")
        split_pages = self._pages.filter("NOT whole")
        n_turns = size("turns")
        turn_offset = (
            F.sum(n_turns).over(Window.partitionBy("conversation").orderBy("page"))
            - n_turns
        )
        with_offsets = split_pages.join(
            split_pages.select(*_PAGE_KEYS, turn_offset.alias("first")), _PAGE_KEYS
        )
        pages = with_offsets.unionByName(single_pages.withColumn("first", lit(0)))
        rows = pages.select(
            "conversation.conv_id", "first", posexplode("turns").alias("nth", "row")
        )
        turn_columns = ["row.role", "row.text", "row.edit", "row.turn AS original_turn"]
        return rows.selectExpr("conv_id", "first + nth AS turn", *turn_columns)

    def report(self) -> DataFrame:
        """Return (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) for each conversation.

        ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between adjacent turns.
        ``audit`` is the edit sequence, with one initial per edit.
        """
        sorted_pages = sort_array(
            collect_list(struct("page", "initials", "audit"))
        ).alias("pages")
        totals = (F.sum(name).alias(name) for name in (*FAULTS, "cost"))
        aggregated = self._pages.groupBy("conversation").agg(*totals, sorted_pages)
        initials = array_join("pages.initials", "")
        n_illegal = (
            length(initials) - 1 - regexp_count(initials, lit("[sa](?=u)|u(?=a)"))
        )
        return aggregated.join(self._gaps, "conversation").select(
            "conversation.conv_id",
            "gaps",
            *FAULTS,
            n_illegal.cast("long").alias("illegal"),
            "cost",
            array_join("pages.audit", "").alias("audit"),
        )

    def digests(self) -> DataFrame:
        """Return (conv_id, repaired_sha256): the hex SHA-256 of the repaired turns as ``role:text`` lines.

        Hashing is sequential, so the pages of a long conversation are streamed through the hasher in order.
        """
        lines = array_join(
            transform("turns", lambda turn: concat_ws(":", turn.role, turn.text)), "\n"
        )
        pages = self._pages.select(
            "conversation.conv_id", "page", "whole", lines.cast("binary").alias("lines")
        )
        sorted_pages = (
            pages.filter("NOT whole")
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "page")
        )
        streamed = sorted_pages.mapInArrow(
            _hash_pages, f"conv_id {type_of(pages, 'conv_id')}, repaired_sha256 string"
        )
        return streamed.union(
            pages.filter("whole").select("conv_id", sha2("lines", 256))
        )


def _hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages = (
        page for batch in batches for page in zip(batch["conv_id"], batch["lines"])
    )
    for conv_id, conv_pages in groupby(pages, lambda page: page[0]):
        hasher = hashlib.sha256()
        for index, lines in enumerate(
            filter(None, (lines.as_py() for _, lines in conv_pages))
        ):
            hasher.update(b"\n" + lines if index else lines)
        yield pa.record_batch(
            {"conv_id": pa.repeat(conv_id, 1), "repaired_sha256": [hasher.hexdigest()]}
        )


def _aggregate_pages(rows: DataFrame) -> DataFrame:
    """Aggregate turns into one row per page. Requires the ``seen`` (duplicate) and ``last`` (final turn) flags."""
    text = col("text")
    initial = substring("role", 1, 1)
    fault = (
        when(~text.rlike(f"[^{WHITESPACE_CHARS}]"), "blank")
        .when(col("seen"), "duplicate")
        .when(~text.rlike(rf"[.!?][{WHITESPACE_CHARS}]*+\z"), "truncated")
    )
    initial = when(initial.isin(*"sua"), initial).otherwise("o")
    symbol = when(col("fault").isNull(), initial).when(
        col("fault") == "truncated", upper(initial)
    )
    encoded = rows.withColumn("fault", fault).withColumns(
        {"initial": initial, "symbol": symbol.otherwise(UNUSABLE)}
    )
    pages = encoded.groupBy(*_PAGE_KEYS).agg(
        sort_array(
            collect_list(struct("turn", "role", "text", "seen", "initial", "symbol"))
        ).alias("turns"),
        *(count_if(col("fault") == name).alias(name) for name in FAULTS),
        when(bool_or("last"), END).alias("ending"),
    )
    sequences = {
        "initials": array_join("turns.initial", ""),
        "symbols": concat_ws("", "turns.symbol", "ending"),
    }
    return pages.withColumns(sequences).drop("ending")


def _build_single_pages(rows: DataFrame) -> DataFrame:
    """Build one page per conversation, using a single shuffle."""
    is_duplicate = (
        row_number().over(
            Window.partitionBy("conversation", "role", "text").orderBy("turn")
        )
        > 1
    )
    flagged = rows.repartition("conversation").withColumns(
        {"seen": is_duplicate, "page": lit(0), "last": lit(True)}
    )
    return _aggregate_pages(flagged).withColumns(
        {"entry": lit(START), "exit": lit(START), "whole": lit(True)}
    )


def _split_pages(rows: DataFrame, page_bytes: int, costs: EditCosts) -> DataFrame:
    """Split long conversations into pages, each with its entry and exit states in the minimum-cost repair."""

    @arrow_udf("array<array<long>>")
    def get_transitions(pages: pa.Array) -> pa.Array:
        planner = EditPlanner(costs)
        return pa.array(
            [planner.crossings(symbols.as_py()) for symbols in pages],
            pa.list_(pa.list_(pa.int64())),
        )

    @arrow_udf("array<int>")
    def get_boundary_states(conversations: pa.Array) -> pa.Array:
        return pa.array(
            [page_boundary_states(pages.as_py()) for pages in conversations],
            pa.list_(pa.int32()),
        )

    positioned = with_group_position(
        add_row_numbers(rows),
        ["conversation"],
        ["turn", "role", "text", "row_no"],
        "n_bytes",
    )
    positioned = positioned.withColumn(
        "content", digest(struct("role", sha2("text", 256)))
    )
    first_occurrences = positioned.groupBy("conversation", "content").agg(
        F.min("position").alias("first")
    )
    flagged = skew_safe_join(
        positioned, first_occurrences, ["conversation", "content"]
    ).selectExpr(
        "*",
        "position > first AS seen",
        f"position div {page_bytes} AS page",
        "position + n_bytes = group_size AS last",
    )
    pages = materialize(_aggregate_pages(flagged))

    summaries = pages.select(
        "conversation",
        struct("page", get_transitions("symbols").alias("ways")).alias("summary"),
    )
    per_conversation = summaries.groupBy("conversation").agg(
        sort_array(collect_list("summary")).alias("chain")
    )
    page_states = per_conversation.withColumn(
        "states", get_boundary_states("chain.ways")
    ).selectExpr(
        "conversation",
        "inline(transform(chain.page, (page, no) -> struct(page, states[no] AS entry, states[no + 1] AS exit)))",
    )
    return pages.join(page_states, _PAGE_KEYS).withColumn("whole", lit(False))


def _edited_turns() -> Column:
    """Return an expression that applies the edits in a page's ``audit`` to its ``turns``."""

    def apply_edits(turn: Column, turn_edits: Column) -> Column:
        fields = (turn[name].alias(name) for name in ("turn", "role", "text"))
        original = struct(*fields, right(turn_edits, lit(1)).alias("edit"))
        inserted = (
            original.withField("turn", lit(None))
            .withField("text", lit(""))
            .withField("edit", lit("I"))
        )
        outputs = ((inserted, "I"), (original, "[KR]"))
        return concat(
            *(
                array_repeat(row, regexp_count(turn_edits, lit(pattern)))
                for row, pattern in outputs
            )
        )

    def assign_expected_role(turn: Column, index: Column) -> Column:
        # Roles alternate backward from the end of the page, whose last turn is a user turn only if it exits in ASKED.
        from_end = (
            length(replace("audit", lit("D")))
            - index
            + (col("exit") == ASKED).cast("int")
        )
        expected_role = when(from_end % 2 == 0, "user").otherwise("assistant")
        return turn.withField(
            "role", when(turn.edit == "K", turn.role).otherwise(expected_role)
        )

    edits_per_turn = regexp_extract_all("audit", lit("I*[DKR]|I+"), 0)
    return transform(
        flatten(zip_with("turns", edits_per_turn, apply_edits)), assign_expected_role
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), page_bytes: int = 2**20
) -> Repair:
    """Detect faults in (conv_id, turn, role, text) rows and repair each conversation with the minimum-cost edits.

    A turn has at most one fault, the first that applies: blank text, a duplicate of an earlier role and text, or
    truncated text (not ending in ``.``, ``!`` or ``?``). Blank and duplicate turns are deleted. Others are kept,
    assigned the expected role or deleted, and empty turns are inserted, so that the role initials match ``(s?(ua)+)?``.
    Ties between equal-cost repairs are broken alphabetically by edit sequence.

    Turns are sorted by number (nulls first), then role, then text, so a repeated row is a duplicate. A null role or
    text is treated as empty, and all rows with a null conv_id form one conversation. Other columns are ignored, and
    empty input produces empty results. No task holds more of a conversation than ``page_bytes`` plus one turn, which
    may be of any length. The results do not depend on ``page_bytes``.
    """
    if min(costs) < 0 or min(costs.insert, page_bytes) < 1:
        raise ValueError(
            "Costs must not be negative, and page_bytes and the cost of an insert must be positive."
        )
    role = coalesce("role", lit(""))
    text = text_or_empty()
    n_bytes = octet_length(role) + octet_length(text) + _TURN_BYTES
    rows = turns.select(
        struct("conv_id"), col("turn").cast("long"), role, text, n_bytes
    )
    rows = rows.toDF("conversation", "turn", "role", "text", "n_bytes")

    turn_sizes = rows.groupBy("conversation", "turn").agg(
        F.sum("n_bytes").alias("n_bytes")
    )
    gaps = expr("coalesce(max(turn) - min(turn) + 1 - count(turn), 0) AS gaps")
    conv_stats = turn_sizes.groupBy("conversation").agg(
        gaps, (F.sum("n_bytes") > page_bytes).alias("long")
    )
    conv_stats, metrics = materialize_and_measure(conv_stats, n_long=count_if("long"))
    if metrics.n_long:
        long_ids = conv_stats.filter("long").select("conversation")
        long_ids = (
            broadcast(long_ids) if metrics.n_long <= _MAX_BROADCAST_IDS else long_ids
        )
        short_rows, long_rows = (
            skew_safe_join(rows, long_ids, "conversation", how)
            for how in ("left_anti", "left_semi")
        )
        pages = _build_single_pages(short_rows).unionByName(
            _split_pages(long_rows, page_bytes, costs)
        )
    else:
        pages = _build_single_pages(rows)

    @arrow_udf("audit string, cost long")
    def plan_edits(*columns: pa.Array) -> pa.Array:
        plans = map(
            EditPlanner(costs).plan, *(column.to_pylist() for column in columns)
        )
        result_type = pa.struct({"audit": pa.string(), "cost": pa.int64()})
        return pa.array([(plan.edits, plan.cost) for plan in plans], result_type)

    planned = pages.withColumn("plan", plan_edits("symbols", "entry", "exit")).select(
        *pages.columns, "plan.*"
    )
    repaired = planned.withColumn("turns", _edited_turns()).drop(
        "symbols", "entry", "exit"
    )
    return Repair(materialize(repaired), conv_stats.drop("long"))
