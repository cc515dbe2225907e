"""Compute a bin packing plan for sequences from the histogram of piece lengths.

A configuration is a multiset of lengths that fits in one sequence. The cutting stock linear program of Gilmore and
Gomory (1961) minimizes the number of sequences needed to cover the histogram, allowing fractional configuration counts.
It is solved with multiplicative weights: each length has a price, a knapsack subproblem finds the highest-value
configurations, and using a configuration lowers the prices of its lengths. The cost depends on the sequence length,
not on the corpus size.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

# Piece lengths in descending order.
Configuration = tuple[int, ...]


class _SolverParams(NamedTuple):
    rate: float  # price decay rate: covering all pieces of a length divides its price by exp(rate)
    step: float  # maximum fraction of a length's pieces covered by one use of a configuration
    slack: float  # a configuration is eligible while its value is within this fraction of the best


# Slow price decay works best when short pieces are plentiful and almost every sequence can be filled completely.
# Fast decay works best when some lengths are hard to place.
_SOLVER_SCHEDULE = (_SolverParams(0.003, 0.25, 0.5), _SolverParams(1.0, 0.1, 0.02))

# Initial per-token price premium for long pieces, so that short pieces are saved for filling gaps.
_LONG_PIECE_PREMIUM = 0.01


def _knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack, returning each capacity's best value and one chosen length for backtracking."""
    capacity = len(prices) - 1
    values = np.zeros(capacity + 1)
    choices = [0] * (capacity + 1)
    reversed_prices = prices[::-1].copy()
    for space in range(int(np.flatnonzero(prices)[0]), capacity + 1):
        candidates = reversed_prices[capacity - space : capacity] + values[:space]
        remaining = int(candidates.argmax())
        values[space], choices[space] = candidates[remaining], space - remaining
    return values, choices


def _price_configurations(
    prices: np.ndarray, slack: float
) -> tuple[list[list[int]], float]:
    """Find the highest-value configuration containing each length.

    Returns those within ``slack`` of the best, in descending order of value, along with the value threshold.
    """
    values, choices = _knapsack(prices)
    config_values = np.where(prices > 0, prices + values[::-1], 0)
    threshold = config_values.max() * (1 - slack)
    has_demand = (prices > 0).tolist()
    configs = []
    for length in np.argsort(-config_values, kind="stable")[
        : np.count_nonzero(config_values >= threshold)
    ].tolist():
        lengths = [length]
        space = len(prices) - 1 - length
        while choices[space]:
            if has_demand[choices[space]]:
                lengths.append(choices[space])
            space -= choices[space]
        configs.append(lengths)
    return configs, threshold


def solve_lp_relaxation(
    histogram: np.ndarray, params: _SolverParams = _SOLVER_SCHEDULE[-1]
) -> dict[Configuration, float]:
    """Approximately solve the LP relaxation, covering all ``histogram[n]`` pieces of each length n.

    The loop terminates because every iteration covers either a full step or the remaining demand of some length.
    """
    sizes = np.arange(len(histogram))
    prices = np.where(
        histogram > 0, sizes * (1 + _LONG_PIECE_PREMIUM * sizes / sizes[-1]), 0
    ).tolist()
    demand = histogram.tolist()
    uncovered = histogram.astype(float).tolist()
    plan: dict[Configuration, float] = defaultdict(float)
    while any(prices):
        candidates, threshold = _price_configurations(np.array(prices), params.slack)
        for lengths in candidates:
            current_prices = [prices[length] for length in lengths]
            if not all(current_prices) or sum(current_prices) < threshold:
                continue
            slots = Counter(lengths)
            count = min(
                min(uncovered[length], max(params.step * demand[length], 1)) / n
                for length, n in slots.items()
            )
            plan[tuple(sorted(lengths, reverse=True))] += count
            for length, n in slots.items():
                uncovered[length] -= count * n
                has_demand = uncovered[length] > 1e-12 * demand[length]
                prices[length] *= (
                    math.exp(-params.rate * count * n / demand[length])
                    if has_demand
                    else 0
                )
    return plan


def _best_fit(
    plan: Counter[Configuration], unassigned: list[int]
) -> Counter[Configuration]:
    """Add the unassigned pieces to the plan using best-fit decreasing, opening new sequences as needed."""
    capacity = len(unassigned) - 1
    by_space: list[list[tuple[Configuration, int]]] = [[] for _ in unassigned]
    for lengths, count in plan.items():
        by_space[capacity - sum(lengths)].append((lengths, count))
    for length in range(capacity, 0, -1):
        n_pieces = unassigned[length]
        while n_pieces:
            space = next(
                (space for space in range(length, capacity) if by_space[space]),
                capacity,
            )
            n_slots = min(space // length, n_pieces)
            lengths, count = (
                by_space[space].pop() if space < capacity else ((), n_pieces // n_slots)
            )
            n_filled = min(count, n_pieces // n_slots)
            if n_filled < count:
                by_space[space].append((lengths, count - n_filled))
            by_space[space - n_slots * length].append(
                (tuple(sorted(lengths + (length,) * n_slots, reverse=True)), n_filled)
            )
            n_pieces -= n_filled * n_slots
    updated_plan: Counter[Configuration] = Counter()
    for groups in by_space:
        for lengths, count in groups:
            updated_plan[lengths] += count
    return updated_plan


def _round_plan(
    fractional_plan: dict[Configuration, float], histogram: np.ndarray
) -> Counter[Configuration]:
    """Round a fractional plan to integer counts.

    Counts are rounded down, then remainders of at least 0.5 are rounded up, largest first, while enough pieces remain.
    Any unassigned pieces are placed with best-fit decreasing.
    """
    floors = [(lengths, int(amount)) for lengths, amount in fractional_plan.items()]
    remainders = sorted(
        ((amount % 1, lengths) for lengths, amount in fractional_plan.items()),
        reverse=True,
    )
    increments = [(lengths, 1) for remainder, lengths in remainders if remainder >= 0.5]
    unassigned, plan = histogram.tolist(), Counter()
    for lengths, target_count in floors + increments:
        slots = Counter(lengths)
        if count := min(
            target_count, *(unassigned[length] // n for length, n in slots.items())
        ):
            plan[lengths] += count
            for length, n in slots.items():
                unassigned[length] -= count * n
    return _best_fit(plan, unassigned)


def plan_sequences(
    histogram: np.ndarray, tolerance: float = 0.0005
) -> Counter[Configuration]:
    """Return the number of sequences for each configuration, with exactly one slot per piece.

    ``histogram[n]`` is the number of pieces of length n, up to the sequence length. Each set of solver parameters is
    tried in turn, stopping early if a plan is within ``tolerance`` of the lower bound, where every sequence is full.
    """
    capacity = len(histogram) - 1
    n_full = int(histogram[-1])
    partial_histogram = np.append(histogram[:-1], 0)
    lower_bound = -(
        -sum(length * n for length, n in enumerate(partial_histogram.tolist()))
        // capacity
    )
    plans = []
    for params in _SOLVER_SCHEDULE:
        plans.append(
            _round_plan(
                solve_lp_relaxation(partial_histogram, params), partial_histogram
            )
        )
        if plans[-1].total() <= lower_bound * (1 + tolerance):
            break
    return min(plans, key=Counter.total) + Counter({(capacity,): n_full})
