"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) on a length histogram.

1. Split large chunks into groups of equal count and round lengths up to each group's maximum.
2. Solve a linear programme for the usage count of each configuration of the rounded sizes.
3. Replace the rounded sizes with the actual lengths, which frees some capacity.
4. Place small chunks, and large chunks left over after rounding the solution, by best fit.

Sequences with the same layout are processed together, so plan size and planning cost depend on the
capacity rather than on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# The solver stops within this tolerance of the optimum or at the iteration limit. The solution is
# feasible in either case.
_TOLERANCE = 1e-4
_MAX_PASSES = 200


class Placement(NamedTuple):
    """``count`` equal-length chunks assigned to consecutive sequences, ``per_sequence`` to each."""

    length: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_packing(
    counts: Mapping[int, int], capacity: int, small_fraction: float, num_groups: int
) -> list[Placement]:
    """Return placements for all chunks, given the count of each length from 1 to ``capacity``."""
    large = {
        n: count
        for n, count in counts.items()
        if small_fraction * capacity < n < capacity
    }
    groups = round_up_lengths(large, num_groups)
    demand = [sum(count for _, count in group) for group in groups.values()]
    plan = _PackingPlan(capacity, counts)
    for sizes, num_sequences in choose_configurations(list(groups), demand, capacity):
        plan.substitute([groups[size] for size in sizes], num_sequences)
    for length in sorted(counts, reverse=True):
        plan.best_fit(length)
    return plan.placements


def round_up_lengths(
    counts: Mapping[int, int], num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Split chunks into equal-count groups of (length, count) pairs, keyed by maximum length."""
    per_group = -(-sum(counts.values()) // num_groups)
    groups, size, remaining = {}, 0, 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not remaining:
                size, remaining = length, per_group
            assigned = min(count, remaining)
            groups.setdefault(size, deque()).append((length, assigned))
            count = count - assigned
            remaining = remaining - assigned
    return groups


def choose_configurations(
    sizes: list[int], demand: list[int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return the chunk sizes and usage count of each configuration, without exceeding demand.

    Minimises the number of sequences using the simplex method with column generation (Gilmore and
    Gomory, 1961), then rounds the solution to integers.
    """
    if not sizes:
        return []
    widths = np.array(sizes)
    basis = np.diag(capacity // widths)
    inverse = np.diag(1 / (capacity // widths))
    usage = inverse @ demand
    lower_bound = widths @ np.array(demand, float) / capacity
    for _ in range(_MAX_PASSES):
        prices = inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(widths, prices, capacity)
        if (
            min((candidates @ prices).max(), usage.sum() / lower_bound)
            <= 1 + _TOLERANCE
        ):
            break
        for entering in candidates[np.argsort(-candidates @ prices, kind="stable")]:
            if (gain := entering @ prices - 1) <= _TOLERANCE:
                continue
            nonzero = np.flatnonzero(entering)
            direction = inverse[:, nonzero] @ entering[nonzero]
            eligible = np.flatnonzero(direction > 1e-7)
            leaving = eligible[np.argmin(usage[eligible] / direction[eligible])]
            row = inverse[leaving] / direction[leaving]
            step = usage[leaving] / direction[leaving]
            inverse -= np.outer(direction, row)
            usage = np.maximum(usage - step * direction, 0)
            prices = prices - gain * row
            basis[leaving], inverse[leaving], usage[leaving] = entering, row, step
    counts = _round_usage_counts(basis, usage, np.array(demand))
    return [
        (np.repeat(widths, basis[i]).tolist(), int(counts[i]))
        for i in np.flatnonzero(counts)
    ]


def _round_usage_counts(
    configurations: np.ndarray, usage: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Round usage counts down, then round up the largest remainders while demand allows."""
    counts = np.zeros(len(usage), np.int64)
    for target in (np.floor(usage + 1e-6), np.ceil(usage - 1e-6)):
        for i in np.argsort(counts - usage, kind="stable"):
            used = configurations[i] > 0
            delta = min(
                int(target[i]) - counts[i],
                (demand[used] // configurations[i, used]).min(),
            )
            counts[i] += delta
            demand = demand - delta * configurations[i]
    return counts


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the item counts of the highest-value configuration containing it."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for index in np.argsort(sizes):
        size = sizes[index]
        while (
            improved := best_value[:-size] + prices[index] > best_value[size:] + 1e-12
        ).any():
            best_value[size:][improved] = best_value[:-size][improved] + prices[index]
            last_item[size:][improved] = index
    counts = np.eye(len(sizes), dtype=np.int64)
    remaining = capacity - sizes
    while len(active := np.flatnonzero(last_item[remaining] >= 0)):
        added = last_item[remaining[active]]
        counts[active, added] += 1
        remaining[active] -= sizes[added]
    return counts


class _PackingPlan:
    """Tracks placements, unplaced chunks, and sequence ranges sorted by remaining capacity."""

    def __init__(self, capacity: int, counts: Mapping[int, int]):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._unplaced = Counter(counts)
        self._runs: list[_SequenceRange] = []
        self._sequences = 0

    def substitute(
        self, slots: list[deque[tuple[int, int]]], num_sequences: int
    ) -> None:
        """Allocate sequences for one configuration and fill each slot from its group's chunks."""
        runs = [self._open(num_sequences)]
        for group in slots:
            pending, runs = deque(runs), []
            while pending:
                length, count = group.popleft()
                filled, remainder = self._put(pending.popleft(), length, 1, count)
                runs.append(filled)
                if remainder.count:
                    pending.appendleft(remainder)
                if count > filled.count:
                    group.appendleft((length, count - filled.count))
        for run in runs:
            insort(self._runs, run)

    def best_fit(self, length: int) -> None:
        """Place each remaining chunk of this length in the fullest sequence that can fit it."""
        while count := self._unplaced[length]:
            best_index = bisect_left(self._runs, (length,))
            if best_index < len(self._runs):
                run = self._runs.pop(best_index)
            else:
                run = self._open(max(1, count // (self._capacity // length)))
            per_sequence = min(count, run.room // length)
            for subrange in self._put(run, length, per_sequence, count // per_sequence):
                if subrange.count:
                    insort(self._runs, subrange)

    def _open(self, count: int) -> _SequenceRange:
        self._sequences += count
        return _SequenceRange(self._capacity, self._sequences - count, count)

    def _put(
        self, run: _SequenceRange, length: int, per_sequence: int, max_sequences: int
    ) -> tuple[_SequenceRange, _SequenceRange]:
        """Add chunks to a range's first sequences and return the updated and unchanged ranges."""
        num_filled = min(run.count, max_sequences)
        offset = self._capacity - run.room
        count = num_filled * per_sequence
        self.placements.append(
            Placement(length, count, run.first, per_sequence, offset)
        )
        self._unplaced[length] -= count
        return (
            _SequenceRange(run.room - per_sequence * length, run.first, num_filled),
            _SequenceRange(run.room, run.first + num_filled, run.count - num_filled),
        )
