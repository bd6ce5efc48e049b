"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram.

Planning uses piece counts per length rather than individual pieces, so plan size and running time
depend on the capacity and not on the corpus size.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

# Column generation stops once the solution is within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_SIZE = 50


@dataclass(frozen=True)
class Layout:
    """A packing pattern shared by ``count`` sequences, as ``runs`` of (length, piece count)."""

    count: int
    runs: tuple[tuple[int, int], ...] = ()

    @cached_property
    def used(self) -> int:
        """The number of tokens in each sequence with this layout."""
        return sum(length * num_pieces for length, num_pieces in self.runs)


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    num_groups: int = 128,
    small_fraction: float = 1 / 16,
) -> list[Layout]:
    """Plan how to bin-pack ``histogram[length]`` pieces per length into sequences of ``capacity``.

    1. Sort pieces longer than ``small_fraction`` of the capacity into ``num_groups`` groups of
       equal cardinality, and round each up to the longest in its group.
    2. Solve a linear programme over the rounded sizes for the number of sequences per configuration.
    3. Assign actual pieces to the rounded slots, carrying unused space over to the next slot.
    4. Pack the small pieces into the remaining space by best fit. Sequences with more free space
       than a tolerance are repacked along with them, using the tolerance that yields the fewest
       sequences.
    """
    full_layouts = (
        [Layout(histogram[capacity], ((capacity, 1),))]
        if histogram.get(capacity)
        else []
    )
    unassigned = Counter(
        {length: count for length, count in histogram.items() if length < capacity}
    )
    small_threshold = capacity * small_fraction
    large_lengths = sorted(length for length in +unassigned if length > small_threshold)
    sizes, demands = _rounded_sizes(
        large_lengths, [unassigned[length] for length in large_lengths], num_groups
    )

    layouts = []
    for slot_sizes, count in sorted(
        _solve_configuration_lp(sizes, demands, capacity), reverse=True
    ):
        filled = [Layout(count)]
        for end in [*accumulate(slot_sizes[:-1]), capacity]:
            filled = [
                split
                for layout in filled
                for split in _assign_pieces(layout, end, large_lengths, unassigned)
            ]
        layouts += filled

    def complete_plan(tolerance: int) -> list[Layout]:
        retained, remaining = [], Counter(unassigned)
        for layout in layouts:
            if layout.runs and capacity - layout.used <= tolerance:
                retained.append(layout)
            else:
                for length, num_pieces in layout.runs:
                    remaining[length] += layout.count * num_pieces
        return best_fit_decreasing(retained, remaining, capacity)

    plans = (
        complete_plan(2**bits - 1)
        for bits in reversed(range(capacity.bit_length() + 1))
    )
    return full_layouts + min(
        plans, key=lambda plan: sum(layout.count for layout in plan)
    )


def best_fit_decreasing(
    layouts: list[Layout], unassigned: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Place each unassigned piece, longest first, in the fullest sequence that can hold it."""

    def free_space(layout: Layout) -> int:
        return capacity - layout.used

    layouts = sorted(layouts, key=free_space)
    for length, remaining in sorted(unassigned.items(), reverse=True):
        while remaining:
            index = bisect_left(layouts, length, key=free_space)
            layout = layouts.pop(index) if index < len(layouts) else Layout(remaining)
            num_pieces = min(free_space(layout) // length, remaining)
            count = min(layout.count, remaining // num_pieces)
            insort(
                layouts,
                Layout(count, (*layout.runs, (length, num_pieces))),
                key=free_space,
            )
            if layout.runs and count < layout.count:
                insort(
                    layouts, Layout(layout.count - count, layout.runs), key=free_space
                )
            remaining -= count * num_pieces
    return layouts


def _rounded_sizes(
    lengths: list[int], counts: list[int], num_groups: int
) -> tuple[np.ndarray, ...]:
    """Return the groups' distinct maximum lengths and the number of pieces rounded up to each."""
    group_bounds = np.unique(np.arange(num_groups + 1) * sum(counts) // num_groups)
    sizes = np.unique(
        np.array(lengths, np.int64)[
            np.searchsorted(np.cumsum(counts), group_bounds[1:])
        ]
    )
    # Pieces whose length equals the previous group's maximum stay in that group, unrounded.
    return sizes, np.bincount(np.searchsorted(sizes, lengths), counts)


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Return each configuration's slot sizes, descending, and its sequence count, rounded down.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961). Every basis is
    feasible, so stopping early can only reduce packing density.
    """
    if len(sizes) == 0:
        return []
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands, since equal ones would tie the ratio test and could cause cycling.
    solution = inverse @ (
        demands + np.random.default_rng(0).uniform(1e-4, 1e-3, len(sizes))
    )
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _OPTIMALITY_GAP:
            break
        direction = inverse[:, entering > 0] @ entering[entering > 0]
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        pivot_row = inverse[leaving] / direction[leaving]
        step = solution[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        solution -= step * direction
        basis[leaving], inverse[leaving], solution[leaving] = entering, pivot_row, step
    counts = np.floor(inverse @ demands + 1e-6).astype(np.int64).tolist()
    patterns = (
        np.repeat(sizes, configuration)[::-1].tolist() for configuration in basis
    )
    return [
        (slot_sizes, count) for slot_sizes, count in zip(patterns, counts) if count > 0
    ]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack, returning the counts per size that maximise the total price."""
    min_size = int(sizes.min())
    # Negative capacities wrap around to the second half, where -inf marks them as infeasible.
    best_value = np.append(np.zeros(capacity + 1), np.full(capacity, -np.inf))
    # Capacities less than min_size apart are independent, so they can be computed as one block.
    for block_start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(block_start, min(block_start + min_size, capacity + 1))
        best_value[capacities] = (best_value[capacities[:, None] - sizes] + prices).max(
            axis=1, initial=0
        )
    counts = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while best_value[remaining] > 0:
        best_index = np.argmax(best_value[remaining - sizes] + prices)
        counts[best_index] += 1
        remaining -= sizes[best_index]
    return counts


def _assign_pieces(
    layout: Layout, end: int, lengths: list[int], unassigned: Counter
) -> list[Layout]:
    """Add to each sequence the longest unassigned piece in ``lengths`` that fits up to ``end``."""
    splits, remaining = [], layout.count
    while remaining and (index := bisect_right(lengths, end - layout.used)):
        length = lengths[index - 1]
        num_assigned = min(remaining, unassigned[length])
        splits.append(Layout(num_assigned, (*layout.runs, (length, 1))))
        remaining, unassigned[length] = (
            remaining - num_assigned,
            unassigned[length] - num_assigned,
        )
        if not unassigned[length]:
            del lengths[index - 1]
    return [*splits, Layout(remaining, layout.runs)] if remaining else splits
