"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), computed from a length histogram.

The plan assigns pieces to runs of equally filled sequences. Its size depends on the capacity and the number of
groups, but not on the number of pieces.
"""

from __future__ import annotations

import logging
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

_log = logging.getLogger(__name__)

_TOLERANCE = 1e-7
_OPTIMALITY_GAP = 1e-3
_KNAPSACKS_PER_SIZE = 200
_CANDIDATES = 32


class Placement(NamedTuple):
    """Assigns pieces of one length, from ``first_rank`` on, to consecutive sequences: ``copies`` each at ``offset``."""

    length: int
    first_rank: int
    first_sequence: int
    n_sequences: int
    copies: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    n_sequences: int


def linear_groups(counts: Mapping[int, int], n_groups: int) -> dict[int, Counter]:
    """Split pieces, longest first, into equal-sized groups. Return their length counts, keyed by maximum length."""
    group_size = -(-sum(counts.values()) // n_groups)
    groups, free_slots = {}, 0
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            if not free_slots:
                group = groups.setdefault(length, Counter())
                free_slots = group_size
            n_assigned = min(n_remaining, free_slots)
            group[length] += n_assigned
            n_remaining = n_remaining - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def _generate_improving_configurations(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> Iterator[list[int]]:
    """Yield the highest-value configuration containing each candidate size, if its value exceeds a sequence's cost.

    A knapsack, vectorised over capacities, fills the remaining space. Two pieces above half the capacity never share
    a sequence, so the knapsack only considers the smaller ones. A configuration is a list of indices into ``sizes``.
    """
    best_values = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    eligible = np.flatnonzero((2 * sizes <= capacity) & (prices > 0))
    step = sizes[eligible].min(initial=capacity + 1)
    for start in range(step, capacity + 1, step):
        capacities = np.arange(start, min(start + step, capacity + 1))
        residuals = capacities[:, None] - sizes[eligible]
        values = (best_values.take(residuals) + prices[eligible]) * (residuals >= 0)
        best_values[capacities], last_added[capacities] = (
            values.max(axis=1),
            eligible[values.argmax(axis=1)],
        )
    values = prices + best_values[capacity - sizes]
    for candidate in np.argsort(-values, kind="stable")[:_CANDIDATES]:
        if values[candidate] > 1 + _OPTIMALITY_GAP:
            configuration = [candidate]
            remaining = capacity - sizes[candidate]
            while last_added[remaining] >= 0:
                configuration.append(last_added[remaining])
                remaining -= sizes[last_added[remaining]]
            yield configuration


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[list[int], float]]:
    """Return configurations (sizes that fit one sequence) and fractional counts that meet demand in fewest sequences.

    Uses the simplex method with knapsack-based column generation (Gilmore and Gomory, 1961), stopping within
    ``_OPTIMALITY_GAP`` of the optimum. If it cycles, it stops at the iteration limit and logs a warning with the
    remaining gap. Every iteration is feasible, so stopping early can only cost extra sequences.
    """
    configurations = [[index] * (capacity // size) for index, size in enumerate(sizes)]
    inverse = np.diag(1 / (capacity // sizes))
    for _ in range(_KNAPSACKS_PER_SIZE * len(sizes)):
        candidates, usage = (
            list(
                _generate_improving_configurations(sizes, inverse.sum(axis=0), capacity)
            ),
            inverse @ demands,
        )
        if not candidates:
            break
        for entering in candidates:
            direction = inverse[:, entering].sum(axis=1)
            if direction.sum() > 1 + _OPTIMALITY_GAP:
                positive = np.flatnonzero(direction > _TOLERANCE)
                nonzero = np.flatnonzero(direction)
                leaving = positive[np.argmin(usage[positive] / direction[positive])]
                pivot_row = inverse[leaving] / direction[leaving]
                pivot_usage = usage[leaving] / direction[leaving]
                inverse[nonzero] -= direction[nonzero, None] * pivot_row
                usage -= direction * pivot_usage
                inverse[leaving], usage[leaving], configurations[leaving] = (
                    pivot_row,
                    pivot_usage,
                    entering,
                )
    else:
        gap = inverse[:, candidates[0]].sum() - 1
        _log.warning(
            "the configurations have not settled, and may use %.2f%% more sequences than needed",
            100 * gap,
        )
    return [
        (sizes[indices].tolist(), max(usage, 0))
        for indices, usage in zip(configurations, inverse @ demands)
    ]


class _Plan:
    def __init__(self, capacity: int):
        self.capacity, self.n_sequences = capacity, 0
        self.placements: list[Placement] = []
        self.n_placed: Counter = Counter()

    def open(self, n_sequences: int) -> _SequenceRun:
        self.n_sequences += n_sequences
        return _SequenceRun(self.capacity, self.n_sequences - n_sequences, n_sequences)

    def place(
        self, run: _SequenceRun, length: int, n_sequences: int, copies: int = 1
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Add pieces to the first ``n_sequences`` of a run. Return the updated run and the remainder."""
        offset = self.capacity - run.room
        self.placements.append(
            Placement(
                length, self.n_placed[length], run.first, n_sequences, copies, offset
            )
        )
        self.n_placed[length] += n_sequences * copies
        filled = _SequenceRun(run.room - copies * length, run.first, n_sequences)
        return filled, _SequenceRun(
            run.room, run.first + n_sequences, run.n_sequences - n_sequences
        )

    def substitute(self, run: _SequenceRun, group: Counter) -> Iterator[_SequenceRun]:
        """Assign one actual piece from ``group`` to each sequence in ``run``."""
        while run.n_sequences and group:
            length = max(group)
            filled, run = self.place(run, length, min(run.n_sequences, group[length]))
            group -= {length: filled.n_sequences}
            yield filled
        if run.n_sequences:
            yield run

    def best_fit(self, runs: list[_SequenceRun], length: int, n_pieces: int) -> None:
        """Place each piece where it leaves the least free space, or else in a new sequence. ``runs`` stays sorted."""
        while n_pieces:
            index = bisect_left(runs, (length,))
            run = (
                runs.pop(index)
                if index < len(runs)
                else self.open(-(-n_pieces // (self.capacity // length)))
            )
            copies = min(run.room // length, n_pieces)
            filled, remainder = self.place(
                run, length, min(run.n_sequences, n_pieces // copies), copies
            )
            n_pieces -= filled.n_sequences * copies
            for subrun in (filled, remainder):
                if subrun.n_sequences:
                    insort(runs, subrun)


def plan_packing(
    counts: Mapping[int, int], capacity: int, n_groups: int, small_share: float
) -> list[Placement]:
    """Compute placements for all pieces, given the number of pieces of each length.

    Pieces above ``small_share`` of the capacity are rounded up within ``n_groups`` groups. The LP solution for those
    sizes is rounded down to integers, and its slots are filled with actual pieces. Small pieces, the few left over
    from rounding, and those that fill an entire sequence are then placed by best-fit decreasing.
    """
    plan, runs = _Plan(capacity), []
    large_counts = {
        length: n
        for length, n in counts.items()
        if small_share * capacity < length < capacity
    }
    if groups := linear_groups(large_counts, n_groups):
        sizes = np.array(list(groups))
        demands = np.array([group.total() for group in groups.values()])
        for configuration, usage in solve_configuration_lp(sizes, demands, capacity):
            subruns = [plan.open(int(usage + _TOLERANCE))]
            for size in configuration:
                subruns = [
                    filled
                    for subrun in subruns
                    for filled in plan.substitute(subrun, groups[size])
                ]
            runs += subruns
    runs.sort()
    for length in sorted(counts, reverse=True):
        plan.best_fit(runs, length, counts[length] - plan.n_placed[length])
    return plan.placements


def count_sequences(plan: Iterable[Placement]) -> int:
    return max(
        (placement.first_sequence + placement.n_sequences for placement in plan),
        default=0,
    )


def select_best_plan(
    counts: Mapping[int, int],
    capacity: int,
    n_groups: int,
    small_shares: Iterable[float],
) -> list[Placement]:
    """Return the first plan with the fewest sequences. Rounding up wastes space, so a higher threshold may help."""
    return min(
        (plan_packing(counts, capacity, n_groups, share) for share in small_shares),
        key=count_sequences,
    )
