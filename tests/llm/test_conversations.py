"""Test conversation repair against a brute-force edit search. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfrank import TableStore
from shelfrank.llm import EditCosts, jobs, repair_conversations
from shelfrank.llm.conversation_edits import END, EditPlanner, page_boundary_states
from shelfrank.operators.relational import small_table
from tests.llm.corpora import collect_multiset

CONVERSATION_SCHEMA = "conv_id long, turn long, role string, text string"
CONFLICTING_COLUMNS = "conversation page seen last fault symbol symbols turns position first entry exit whole plan cost".split()


def brute_force_min_edits(turns, costs=EditCosts()) -> tuple[int, str, tuple]:
    """Return (cost, audit, repaired) for (role, fault) pairs, searching edit scripts by cost, then lexicographically.

    ``repaired`` holds (role, original turn index) pairs; the index is None for inserted turns.
    """
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, index, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (index, initials) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((index, initials))
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        candidates = [
            (costs.insert, "I", [(role, None)]) for role in ("user", "assistant")
        ]
        if index < len(turns):
            original_role, fault = turns[index]
            candidates.append((costs.delete, "D", []))
            if fault not in ("blank", "duplicate"):
                penalty = costs.truncated * (fault == "truncated")
                candidates.append((penalty, "K", [(original_role, index)]))
                candidates += [
                    (penalty + costs.rerole, "R", [(role, index)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, added in candidates:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    index + (edit != "I"),
                    (*repaired, *added),
                ),
            )


def reference_repair(rows) -> tuple[tuple, list[tuple], str]:
    """Return the report metrics, repaired (role, text, edit, original turn) rows and digest for one conversation."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults = []
    for index, (_, role, text) in enumerate(rows):
        content = text.strip(" \t\n\v\f\r")
        previous_turns = [row[1:] for row in rows[:index]]
        checks = {
            "blank": not content,
            "duplicate": (role, text) in previous_turns,
            "truncated": content[-1:] not in ".!?",
        }
        faults.append(
            next((fault for fault, applies in checks.items() if applies), None)
        )
    turn_numbers = {turn for turn, *_ in rows} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(rows)
    )
    cost, audit, alignment = brute_force_min_edits(
        [(row[1], fault) for row, fault in zip(rows, faults)]
    )
    repaired = [
        (
            (role, "", edit, None)
            if index is None
            else (role, rows[index][2], edit, rows[index][0])
        )
        for (role, index), edit in zip(alignment, audit.replace("D", ""))
    ]
    transcript = "\n".join(f"{role}:{text}" for role, text, *_ in repaired)
    metrics = (
        n_gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        n_invalid_transitions,
        cost,
        audit,
    )
    return metrics, repaired, hashlib.sha256(transcript.encode()).hexdigest()


def chat_rows(n_conversations: int = 60) -> list[tuple]:
    """Generate edge-case chat turns.

    Covers nulls in every column, invalid roles, blank, truncated and very long texts, tied and missing turn numbers,
    and duplicate rows.
    """
    rng = random.Random(3)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    texts = [
        "Yes.",
        "Why? \n",
        "No!",
        "cut",
        "é. ",
        "a. ",
        " \t\x0b",
        "",
        None,
        *(f"Point {n}." for n in range(20)),
    ]
    rows = [
        (
            conv_id,
            rng.choice([turn] * 8 + [None, 3, 40]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(n_conversations)]
        for turn in range(rng.randint(1, 11))
    ]
    return [
        *rows,
        *rows[:25],
        (7, 2, "user", "long " * 100_000),
        *[(100, 0, "user", " ")] * 9,
        (101, None, None, None),
    ]


def group_by_conversation(rows) -> dict:
    grouped = defaultdict(list)
    for conv_id, *row in rows:
        grouped[conv_id].append(row)
    return grouped


SYMBOLS = st.lists(
    st.tuples(st.sampled_from("suaoSUAOx"), st.integers(1, 5)), max_size=5
).map(lambda runs: "".join(symbol * length for symbol, length in runs))
COSTS = st.just(EditCosts()) | st.builds(EditCosts, *[st.integers(1, 6)] * 4)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(SYMBOLS, COSTS)
def test_plan_minimizes_cost_and_breaks_ties_lexicographically(symbols, costs):
    turns = [
        (s.lower(), "blank" if s == "x" else "truncated" if s.isupper() else None)
        for s in symbols
    ]
    plan = EditPlanner(costs).plan(symbols + END)
    assert (plan.cost, plan.edits) == brute_force_min_edits(turns, costs)[:2]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(SYMBOLS.filter(bool), min_size=1, max_size=4), COSTS)
def test_paged_plan_matches_unpaged_plan(pages, costs):
    planner, pages = EditPlanner(costs), [*pages[:-1], pages[-1] + END]
    states = page_boundary_states([planner.crossings(page) for page in pages])
    edits = (
        planner.plan(page, *boundary_states).edits
        for page, boundary_states in zip(pages, pairwise(states))
    )
    assert "".join(edits) == planner.plan("".join(pages)).edits


def test_long_symbol_run_needs_few_matrix_powers():
    planner = EditPlanner(EditCosts())
    plan = planner.plan("u" * 1_000_001 + END)
    assert (plan.cost, plan.edits) == (1_000_002, "KI" + "KR" * 500_000)
    assert (
        planner._power.cache_info().currsize <= 21
        and planner._unroll.cache_info().currsize < 200
    )


@pytest.mark.parametrize("page_bytes", [2**20, 250], ids=["whole", "in pages"])
def test_report_turns_and_digests_match_reference(spark, unmerged_shuffles, page_bytes):
    rows = chat_rows()
    turns = (
        small_table(spark, rows, CONVERSATION_SCHEMA)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )
    repair = repair_conversations(turns, page_bytes=page_bytes)
    expected = {
        conv_id: reference_repair(conv_rows)
        for conv_id, conv_rows in group_by_conversation(rows).items()
    }
    assert collect_multiset(repair.report()) == Counter(
        (conv_id, *ref[0]) for conv_id, ref in expected.items()
    )
    assert collect_multiset(repair.digests()) == Counter(
        (conv_id, ref[2]) for conv_id, ref in expected.items()
    )
    assert collect_multiset(repair.turns()) == Counter(
        (conv_id, index, *turn)
        for conv_id, ref in expected.items()
        for index, turn in enumerate(ref[1])
    )
    assert set("".join(ref[0][-1] for ref in expected.values())) == set("DIKR")


def test_large_conversation_is_split_into_bounded_pages(spark):
    turns = spark.range(9_000).selectExpr(
        "id div 9000 AS conv_id",
        "least(id, 6000) AS turn",
        "'user' AS role",
        "concat(least(id, 6000), '.') AS text",
    )
    repair = repair_conversations(turns, page_bytes=8_000)
    audit = "KI" + "KR" * 3_000 + "D" * 2_999
    assert repair.report().collect() == [
        (0, 0, 0, 2_999, 0, 8_999, 6_002 + 3 * 2_999, audit)
    ]
    assert repair._pages.agg(F.max(F.length("initials"))).first()[0] < 120


def test_job_writes_repaired_turns_and_returns_report(spark, stored, tmp_path):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi!"),
        (1, 5, "user", "Hello."),
        (2, 0, "user", "Well?"),
    ]
    output_dir = str(tmp_path / "output")
    report = jobs.repaired_conversations(
        spark,
        stored(conversations=small_table(spark, rows, CONVERSATION_SCHEMA)),
        output_dir,
    )
    assert sorted(report.collect()) == [
        (1, 3, 0, 0, 0, 1, 2, "KKR"),
        (2, 0, 0, 0, 0, 0, 2, "KI"),
    ]
    turns = sorted(TableStore(spark, output_dir).read("conversations").collect())
    assert [turn.role for turn in turns] == [
        "system",
        "user",
        "assistant",
        "user",
        "assistant",
    ]


def test_empty_input_returns_no_rows(spark):
    repair = repair_conversations(small_table(spark, [], CONVERSATION_SCHEMA))
    assert (
        repair.report().collect()
        == repair.turns().collect()
        == repair.digests().collect()
        == []
    )


def test_rejects_zero_insert_cost(spark):
    with pytest.raises(ValueError, match="must be positive"):
        repair_conversations(
            small_table(spark, [], CONVERSATION_SCHEMA), EditCosts(insert=0)
        )
