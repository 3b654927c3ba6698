"""Bin packing on a length histogram, using Fernandez de la Vega and Lueker's linear grouping.

1. Split the large lengths into groups of equal cardinality and round up within each group.
2. Solve a linear program for how often to use each configuration of the rounded sizes.
3. Replace the rounded sizes with the actual lengths.
4. Pack the small lengths, and the few remaining large ones, with best-fit decreasing.

Sequences with identical contents are represented as a single run. Time and memory therefore depend
only on the capacity and the number of groups, not on the number of pieces in the histogram.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

N_GROUPS = 256
# Cutoffs for small lengths, as fractions of the capacity. Small pieces fill gaps well, but hard
# distributions need more of them in the LP, so try the next cutoff while waste exceeds the limit.
SMALL_SHARES = (1 / 3, 1 / 5, 1 / 10)
ACCEPTED_WASTE = 0.001
# Simplex stopping criteria: the relative gap to the lower bound, and the maximum pivots per group.
OPTIMALITY_GAP = 1e-4
PIVOTS_PER_GROUP = 4


@dataclass(frozen=True)
class Run:
    """A run of ``count`` sequences with identical, ordered (length, copies) contents."""

    count: int
    room: int
    contents: tuple[tuple[int, int], ...] = ()

    def filled(self, count: int, length: int, copies: int = 1) -> "Run":
        return Run(
            count, self.room - length * copies, (*self.contents, (length, copies))
        )


def plan_sequences(
    histogram: dict[int, int], capacity: int, n_groups: int = N_GROUPS
) -> list[Run]:
    """Return runs of sequences that hold exactly ``histogram[length]`` pieces of each length."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must be from 1 to {capacity}")
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans = {}
    for small_fraction in SMALL_SHARES:
        runs = _build_plan(histogram, capacity, n_groups, small_fraction)
        plans.setdefault(sum(run.count for run in runs), runs)
        if min(plans) <= lower_bound * (1 + ACCEPTED_WASTE):
            break
    return plans[min(plans)]


def _build_plan(
    histogram: dict[int, int], capacity: int, n_groups: int, small_fraction: float
) -> list[Run]:
    large = {
        n: count
        for n, count in histogram.items()
        if small_fraction * capacity < n < capacity
    }
    groups = build_linear_groups(large, n_groups)
    sizes = np.array([group[0][0] for group in groups], np.int64)
    demands = np.array([sum(count for _, count in group) for group in groups], np.int64)
    runs = []
    for configuration, count in optimise_configurations(sizes, demands, capacity):
        runs += _expand_configuration(Run(count, capacity), configuration, groups)
    remaining = {
        length: count * (length not in large) for length, count in histogram.items()
    }
    for length, count in (entry for group in groups for entry in group):
        remaining[length] += count
    return pack_best_fit(runs, remaining, capacity)


def build_linear_groups(
    histogram: dict[int, int], n_groups: int
) -> list[deque[tuple[int, int]]]:
    """Split pieces into equal groups of (length, count), longest first; the last may be smaller."""
    cardinality = -(-sum(histogram.values()) // n_groups)
    queue = deque(sorted(histogram.items(), reverse=True))
    groups = []
    while queue:
        groups.append(deque(_pop_pieces(queue, cardinality)))
    return groups


def optimise_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return configurations (copies per size) and their usage counts, rounded down.

    Uses Gilmore-Gomory column generation: a knapsack over the dual prices selects the next
    configuration to enter the basis.
    """
    if not len(sizes):
        return []
    basis = [None] * len(sizes)
    inverse = np.eye(len(sizes))
    usage = np.zeros(len(sizes))

    def pivot(leaving: int, column: np.ndarray, column_usage: float) -> None:
        direction = inverse @ column
        row = inverse[leaving] / direction[leaving]
        inverse[:] -= np.outer(direction, row)
        basis[leaving], usage[leaving], inverse[leaving] = column, column_usage, row

    for initial_pivot in _greedy_configurations(sizes, demands, capacity):
        pivot(*initial_pivot)
    lower_bound = sizes @ demands / capacity
    for _ in range(PIVOTS_PER_GROUP * len(sizes)):
        prices = inverse.sum(axis=0)
        column = _solve_knapsack(sizes, prices, capacity)
        lower_bound = max(lower_bound, usage.sum() / (prices @ column))
        if usage.sum() - lower_bound <= max(OPTIMALITY_GAP * lower_bound, 0.5):
            break
        direction = inverse @ column
        ratios = np.where(direction > 1e-7, usage / direction.clip(min=1e-7), np.inf)
        usage[:] = (usage - ratios.min() * direction).clip(min=0)
        pivot(ratios.argmin(), column, ratios.min())
    return [(column, int(n)) for column, n in zip(basis, usage + 1e-6) if n >= 1]


def pack_best_fit(
    runs: list[Run], histogram: dict[int, int], capacity: int
) -> list[Run]:
    """Pack pieces with best-fit decreasing, opening a new sequence when none has room."""
    runs_by_room = [[] for _ in range(capacity + 1)]
    for run in runs:
        runs_by_room[run.room].append(run)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_bucket = next(filter(None, runs_by_room[length:]), None)
            run = best_bucket.pop() if best_bucket else Run(remaining, capacity)
            copies = min(run.room // length, remaining)
            filled_run = run.filled(min(run.count, remaining // copies), length, copies)
            remaining -= filled_run.count * copies
            runs_by_room[filled_run.room].append(filled_run)
            if run.contents and run.count > filled_run.count:
                runs_by_room[run.room].append(
                    replace(run, count=run.count - filled_run.count)
                )
    return [run for bucket in runs_by_room for run in bucket if run.contents]


def _greedy_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[int, np.ndarray, float]]:
    """Build an initial basis: pack around the largest remaining size until a size is exhausted.

    Yields the index of the exhausted size, the configuration, and its usage count.
    """
    remaining = demands.astype(float)
    is_active = np.ones(len(sizes), dtype=bool)
    while is_active.any():
        column = np.zeros(len(sizes), np.int64)
        largest_idx = is_active.argmax()
        room = capacity - sizes[largest_idx]
        # The quadratic term breaks ties between equally full configurations towards larger sizes.
        values = sizes[is_active] + (sizes[is_active] / capacity) ** 2
        column[is_active] = _solve_knapsack(sizes[is_active], values, room)
        column[largest_idx] += 1
        ratios = np.where(column > 0, remaining / column.clip(min=1), np.inf)
        yield ratios.argmin(), column, ratios.min()
        is_active[ratios.argmin()] = False
        remaining = (remaining - ratios.min() * column).clip(min=0)


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem and return the optimal number of copies per size."""
    best_value = np.zeros(capacity + 2)
    last_item = np.full(capacity + 1, -1)
    best_value[-1] = -np.inf
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        candidates = best_value[np.maximum(capacities[:, None] - sizes, -1)] + values
        best_value[capacities] = candidates.max(axis=1, initial=0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidates.argmax(axis=1), -1
        )
    copies = np.zeros(len(sizes), np.int64)
    while (size_idx := last_item[capacity]) >= 0:
        copies[size_idx] += 1
        capacity -= sizes[size_idx]
    return copies


def _expand_configuration(
    empty_run: Run, configuration: np.ndarray, groups: list[deque]
) -> list[Run]:
    """Fill each slot of a configuration from its group, splitting the run where lengths change."""
    runs = [empty_run]
    for group_idx in np.repeat(np.arange(len(groups)), configuration):
        split_runs = []
        for run in runs:
            parts = [
                run.filled(n, length)
                for length, n in _pop_pieces(groups[group_idx], run.count)
            ]
            n_unfilled = run.count - sum(part.count for part in parts)
            split_runs += parts + [replace(run, count=n_unfilled)] * (n_unfilled > 0)
        runs = split_runs
    return runs


def _pop_pieces(queue: deque[tuple[int, int]], limit: int) -> Iterator[tuple[int, int]]:
    """Pop up to ``limit`` pieces from the front of a queue of (length, count) pairs."""
    while limit and queue:
        length, count = queue.popleft()
        if count > limit:
            queue.appendleft((length, count - limit))
        yield length, min(count, limit)
        limit -= min(count, limit)
