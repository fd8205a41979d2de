"""Cutting-stock solver: pack items of a few distinct sizes into as few bins as possible.

Uses column generation from Gilmore and Gomory, "A linear programming approach to the cutting-stock problem"
(Operations Research, 1961). Running time depends on the number of sizes, not on the number of items.
"""

from collections.abc import Iterator

import numpy as np

_EPSILON = 1e-9


def plan_bins(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float = 5e-4
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that pack exactly ``demand[i]`` items of size ``sizes[i]``.

    ``sizes`` must be sorted ascending. A pattern counts the items of each size in one bin. The solution to
    the LP relaxation is rounded down, and the remaining items are packed largest first.
    """
    plan, remaining = [], demand.astype(np.int64)

    def add_pattern(pattern: np.ndarray, max_bins: float) -> None:
        if num_bins := int(
            min(max_bins, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        ):
            plan.append((pattern, num_bins))
            remaining[:] -= num_bins * pattern

    if len(sizes):
        for pattern, bin_count in zip(
            *solve_relaxation(sizes, demand, capacity, tolerance)
        ):
            add_pattern(pattern, max(bin_count, 0) + 1e-3)
    while remaining.any():
        add_pattern(_pack_largest_first(sizes, remaining, capacity), np.inf)
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional bin counts whose total is provably within ``tolerance`` of the LP optimum.

    Uses the revised simplex method; the entering column is the best pattern at the current dual prices.
    """
    # Perturb the demand to avoid degenerate pivots, which can cause cycling.
    demand = demand + np.random.default_rng(0).uniform(1e-6, 1e-5, len(sizes))
    patterns = np.eye(len(sizes), dtype=np.int64)
    basis_inverse = np.eye(len(sizes))

    def pivot(leaving: int, entering: np.ndarray) -> None:
        direction = basis_inverse @ entering
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse[:] -= np.outer(direction, pivot_row)
        basis_inverse[leaving], patterns[leaving] = pivot_row, entering

    for size_index, pattern in _generate_initial_patterns(sizes, demand, capacity):
        pivot(size_index, pattern)
    lower_bound = sizes @ demand / capacity
    while True:
        bin_counts = basis_inverse @ demand
        prices = basis_inverse.sum(axis=0)
        entering = find_best_pattern(sizes, prices, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / max(prices @ entering, 1))
        if bin_counts.sum() <= lower_bound * (1 + tolerance + _EPSILON):
            return patterns, bin_counts
        direction = basis_inverse @ entering
        ratios = np.divide(
            bin_counts,
            direction,
            out=np.full(len(sizes), np.inf),
            where=direction > _EPSILON,
        )
        pivot(ratios.argmin(), entering)


def find_best_pattern(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the pattern with the highest total price, solving the unbounded knapsack by dynamic programming."""
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_size = np.zeros(capacity + 1, np.int64)
    for free_capacity in range(1, capacity + 1):
        totals = best_value[:free_capacity] + price_by_size[free_capacity:0:-1]
        remainder = totals.argmax()
        best_value[free_capacity], last_size[free_capacity] = (
            totals[remainder],
            free_capacity - remainder,
        )
    counts = np.zeros(capacity + 1, np.int64)
    free_capacity = capacity
    while free_capacity:
        counts[last_size[free_capacity]] += price_by_size[last_size[free_capacity]] > 0
        free_capacity -= last_size[free_capacity]
    return counts[sizes]


def _generate_initial_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield one greedy pattern per size, as (index of the size it exhausts, pattern).

    Later patterns exclude exhausted sizes, so the patterns are linearly independent.
    """
    remaining = demand.copy()
    available = np.full(len(sizes), capacity)
    for _ in sizes:
        pattern = _pack_largest_first(sizes, available, capacity)
        ratios = np.divide(
            remaining, pattern, out=np.full(len(sizes), np.inf), where=pattern > 0
        )
        remaining -= ratios.min() * pattern
        available[ratios.argmin()] = 0
        yield ratios.argmin(), pattern


def _pack_largest_first(
    sizes: np.ndarray, available: np.ndarray, free_capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    while len(
        candidates := np.flatnonzero((sizes <= free_capacity) & (pattern < available))
    ):
        largest = candidates[-1]
        pattern[largest] = min(available[largest], free_capacity // sizes[largest])
        free_capacity -= pattern[largest] * sizes[largest]
    return pattern
