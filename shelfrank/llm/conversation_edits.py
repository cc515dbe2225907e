"""Minimum-cost edits that make a conversation's roles alternate, by dynamic programming over runs of equal symbols.

Each turn is encoded as one symbol: its role's initial, or ``o`` for any other role, uppercased if its text is
truncated; or ``x`` if it must be deleted. Each symbol maps to a min-plus matrix over four states, and a run is
evaluated by repeated squaring of that matrix. Edits are encoded by their initials: Delete, Insert, Keep and Rerole.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

START, PRIMED, ASKED, ANSWERED = STATES = range(4)

# State transitions by role: an optional system turn, then alternating user and assistant turns.
_TRANSITIONS = {
    START: {"s": PRIMED, "u": ASKED},
    PRIMED: {"u": ASKED},
    ASKED: {"a": ANSWERED},
    ANSWERED: {"u": ASKED},
}

# Symbols for a turn that must be deleted, and for the end of a conversation, which transitions back to START.
UNUSABLE, END = "x", "$"

_RUN_PATTERN = re.compile(r"(.)\1*+")

# The remaining cost of a conversation from each state, relative to the minimum over all states.
_CostToGo = tuple[float, ...]


class EditCosts(NamedTuple):
    """The cost of each edit operation. Keeping a turn is free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1  # penalty for each truncated turn that is not deleted


class EditPath(NamedTuple):
    """An edit sequence with its entry state, exit state and total cost."""

    edits: str
    entry: int
    exit: int
    cost: int


def _next_expected_state(state: int) -> int:
    return ANSWERED if state == ASKED else ASKED


def _moves(symbol: str, costs: EditCosts) -> Iterator[EditPath]:
    """Yield all edit paths that consume one symbol. More than two consecutive inserts would only form a cycle."""
    for entry in STATES:
        state = entry
        for inserts in ("", "I", "II"):
            base_cost = len(inserts) * costs.insert
            if symbol != END:
                yield EditPath(f"{inserts}D", entry, state, base_cost + costs.delete)
            elif state in (START, ANSWERED):
                yield EditPath(inserts, entry, START, base_cost)
            if symbol not in (UNUSABLE, END):
                base_cost += costs.truncated * symbol.isupper()
                yield EditPath(
                    f"{inserts}R",
                    entry,
                    _next_expected_state(state),
                    base_cost + costs.rerole,
                )
                if symbol.lower() in _TRANSITIONS[state]:
                    yield EditPath(
                        f"{inserts}K",
                        entry,
                        _TRANSITIONS[state][symbol.lower()],
                        base_cost,
                    )
            state = _next_expected_state(state)


def _terminal_costs(final_state: int) -> _CostToGo:
    return tuple(0.0 if state == final_state else math.inf for state in STATES)


class EditPlanner:
    """Plans edits across conversations. Relative costs-to-go take few distinct values, so most steps hit the cache."""

    def __init__(self, costs: EditCosts):
        self._moves = cache(lambda symbol: list(_moves(symbol, costs)))
        self._power, self._before, self._unroll = map(
            cache, (self._power, self._before, self._unroll)
        )

    def _power(self, symbol: str, level: int) -> np.ndarray:
        """Return the matrix of minimum state-to-state costs over 2 ** level repeats of ``symbol``."""
        if level:
            half = self._power(symbol, level - 1)
            return (half[:, :, None] + half).min(axis=1)
        matrix = np.full((len(STATES), len(STATES)), math.inf)
        for path in self._moves(symbol):
            matrix[path.entry, path.exit] = min(
                matrix[path.entry, path.exit], path.cost
            )
        return matrix

    def _before(
        self, symbol: str, level: int, cost_to_go: _CostToGo
    ) -> tuple[float, _CostToGo]:
        """Step backward over 2 ** level symbols, returning the minimum cost and the new cost-to-go relative to it."""
        totals = (self._power(symbol, level) + cost_to_go).min(axis=1)
        return float(totals.min()), tuple((totals - totals.min()).tolist())

    def _unroll(
        self, symbol: str, level: int, state: int, cost_to_go: _CostToGo
    ) -> tuple[str, int]:
        """Return the minimum-cost edits for 2 ** level symbols and their exit state, breaking ties alphabetically."""
        if not level:
            paths = (path for path in self._moves(symbol) if path.entry == state)
            best = min(
                paths, key=lambda path: (path.cost + cost_to_go[path.exit], path.edits)
            )
            return best.edits, best.exit
        first_half, state = self._unroll(
            symbol, level - 1, state, self._before(symbol, level - 1, cost_to_go)[1]
        )
        second_half, state = self._unroll(symbol, level - 1, state, cost_to_go)
        return first_half + second_half, state

    def plan(
        self, symbols: str, entry: int = START, exit: int = START
    ) -> EditPath | None:
        """Return the minimum-cost edit path for ``symbols`` from ``entry`` to ``exit``, or None if there is none."""
        steps = []
        cost_to_go = _terminal_costs(exit)
        cost = 0.0
        for run in _RUN_PATTERN.finditer(symbols[::-1]):
            symbol, length = run[1], run.end() - run.start()
            for level in range(length.bit_length()):
                if length >> level & 1:
                    steps.append((symbol, level, cost_to_go))
                    step_cost, cost_to_go = self._before(symbol, level, cost_to_go)
                    cost += step_cost
        if cost_to_go[entry] == math.inf:
            return None
        segments, state = [], entry
        for symbol, level, next_cost_to_go in reversed(steps):
            edits, state = self._unroll(symbol, level, state, next_cost_to_go)
            segments.append(edits)
        return EditPath("".join(segments), entry, exit, int(cost + cost_to_go[entry]))

    def crossings(self, symbols: str) -> list[tuple[int, int, int]]:
        """Return (entry, exit, minimum cost) for each feasible state pair of a page, sorted by edit sequence."""
        exits = [START] if symbols.endswith(END) else STATES
        plans = (self.plan(symbols, entry, exit) for entry in STATES for exit in exits)
        return [plan[1:] for plan in sorted(filter(None, plans))]


def page_boundary_states(pages: Sequence[Sequence[Sequence[int]]]) -> list[int]:
    """Return the optimal state before each page and after the last, given the ``crossings`` of every page."""
    costs_to_go = [_terminal_costs(START)]
    for transitions in reversed(pages):
        totals = [
            (entry, cost + costs_to_go[-1][exit]) for entry, exit, cost in transitions
        ]
        costs_to_go.append(
            tuple(
                min(total for entry, total in totals if entry == state)
                for state in STATES
            )
        )
    states = [START]
    for transitions, cost_to_go in zip(pages, costs_to_go[-2::-1]):
        cost_by_exit = {
            exit: cost + cost_to_go[exit]
            for entry, exit, cost in transitions
            if entry == states[-1]
        }
        states.append(min(cost_by_exit, key=cost_by_exit.get))
    return states
