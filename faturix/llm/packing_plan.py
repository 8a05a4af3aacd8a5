"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), computed on a length histogram.

1. Sort large lengths, split them into groups of equal cardinality, and round each up to its group's maximum.
2. Solve a linear programme (LP) over the few remaining sizes to choose how often to use each configuration.
3. Substitute the actual chunks for the rounded ones, which frees some capacity.
4. Place small chunks, and the large ones left over from rounding the LP solution down, by best-fit decreasing.

Sequences with the same layout are handled as one run, so time and memory depend on the capacity and
not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Relative optimality tolerance of the LP. Every iterate is feasible, so stopping early is safe.
_TOLERANCE = 1e-5
_MAX_PRICING_ROUNDS = 400


class Placement(NamedTuple):
    """Assignment of the chunks of one length with ranks in ``[first_rank, end_rank)`` to consecutive sequences."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    size: int


def linear_groups(counts: Mapping[int, int], groups: int) -> dict[int, Counter]:
    """Map each rounded size to the chunk counts of the actual lengths it covers, longest first."""
    cardinality = -(-sum(counts.values()) // groups)
    size_groups: dict[int, Counter] = {}
    free_slots = 0
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            if not free_slots:
                group = size_groups.setdefault(length, Counter())
                free_slots = cardinality
            assigned = min(remaining, free_slots)
            group[length] += assigned
            remaining = remaining - assigned
            free_slots = free_slots - assigned
    return size_groups


def _best_configurations(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the pricing knapsack: for each size, return the best configuration containing it, as a row of counts."""
    # dp[k][c] is the highest total dual value of at most k chunks within capacity c.
    dp = [np.zeros(capacity + 1)]
    for _ in range(capacity // sizes.min() - 2):
        layer = dp[-1].copy()
        for size, dual in zip(sizes, duals):
            np.maximum(layer[size:], dp[-1][:-size] + dual, out=layer[size:])
        dp.append(layer)

    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    for layer in reversed(dp):
        remaining = free_space[:, None] - sizes
        values = np.where(remaining >= 0, duals + layer[remaining.clip(0)], 0)
        improved_rows = np.flatnonzero(values.max(axis=1) > layer[free_space])
        best_items = values[improved_rows].argmax(axis=1)
        configurations[improved_rows, best_items] += 1
        free_space[improved_rows] -= sizes[best_items]
    return configurations


def choose_configurations(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return configurations (sizes that fit one sequence) and usage counts that cover nearly all of ``demand``.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961) and rounds the solution down.
    """
    if not demand:
        return []
    sizes = np.array(list(demand))
    # Perturb the demands, as ties would make the simplex method stall on degenerate pivots.
    rhs = np.array(list(demand.values())) * (
        1 + 1e-9 * np.random.default_rng(0).random(len(sizes))
    )
    basis = np.diag(capacity // sizes).astype(float)
    basis_inv = np.linalg.inv(basis)
    for _ in range(_MAX_PRICING_ROUNDS):
        duals = basis_inv.sum(axis=0)
        candidates = _best_configurations(sizes, duals, capacity)
        if (candidates @ duals).max() <= 1 + _TOLERANCE:
            break
        for _ in sizes:
            entering = candidates[(candidates @ duals).argmax()]
            if entering @ duals <= 1 + _TOLERANCE:
                break
            direction = basis_inv @ entering
            eligible_rows = np.flatnonzero(direction > 1e-7)
            leaving = eligible_rows[
                (basis_inv[eligible_rows] @ rhs / direction[eligible_rows]).argmin()
            ]
            pivot_row = basis_inv[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            basis_inv[leaving], basis[leaving] = pivot_row, entering
            duals = basis_inv.sum(axis=0)
    usage_counts = np.floor(basis_inv @ rhs + 1e-4).astype(np.int64).tolist()
    return [
        (np.repeat(sizes, row.astype(int)).tolist(), n)
        for row, n in zip(basis, usage_counts)
        if n > 0
    ]


class _Packer:
    """Tracks the placements made so far and the runs with remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.placements: list[Placement] = []
        self.placed: Counter = Counter()
        self._runs: list[_SequenceRun] = []
        self._sequences = 0

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._sequences += num_sequences
        return _SequenceRun(
            self.capacity, self._sequences - num_sequences, num_sequences
        )

    def _put(
        self, run: _SequenceRun, length: int, num_sequences: int, per_sequence: int = 1
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Add chunks to the first ``num_sequences`` of ``run``. Return the updated run and the remainder."""
        first_rank = self.placed[length]
        self.placed[length] += num_sequences * per_sequence
        offset = self.capacity - run.room
        self.placements.append(
            Placement(
                length, first_rank, self.placed[length], run.first, per_sequence, offset
            )
        )
        updated = _SequenceRun(
            run.room - length * per_sequence, run.first, num_sequences
        )
        return updated, _SequenceRun(
            run.room, run.first + num_sequences, run.size - num_sequences
        )

    def _shelve(self, *runs: _SequenceRun) -> None:
        for run in runs:
            if run.room and run.size:
                insort(self._runs, run)

    def substitute(self, slots: list[Counter], num_sequences: int) -> None:
        """Open ``num_sequences`` sequences and assign each an actual chunk from every group in ``slots``."""
        runs = deque([self._open(num_sequences)])
        for group in slots:
            updated_runs = []
            while runs and group:
                run, length = runs.popleft(), next(iter(group))
                updated, remainder = self._put(
                    run, length, min(run.size, group[length])
                )
                updated_runs.append(updated)
                if remainder.size:
                    runs.appendleft(remainder)
                group[length] -= updated.size
                if not group[length]:
                    del group[length]
            runs.extend(updated_runs)
        self._shelve(*runs)

    def best_fit(self, length: int, count: int) -> None:
        """Place each of ``count`` chunks in the fullest sequence it fits, opening new sequences as needed."""
        while count:
            index = bisect_left(self._runs, (length,))
            if index < len(self._runs):
                run = self._runs.pop(index)
            else:
                run = self._open(-(-count // (self.capacity // length)))
            per_sequence = min(run.room // length, count)
            num_sequences = min(run.size, count // per_sequence)
            self._shelve(*self._put(run, length, num_sequences, per_sequence))
            count -= num_sequences * per_sequence


def plan_packing(
    counts: Mapping[int, int], capacity: int, large_share: float, groups: int
) -> list[Placement]:
    """Plan placements for a histogram of chunk lengths. Lengths over ``large_share * capacity`` count as large."""
    # A full-length chunk needs a sequence of its own, so it is excluded from grouping.
    large_counts = {
        length: n
        for length, n in counts.items()
        if large_share * capacity < length < capacity
    }
    size_groups = linear_groups(large_counts, groups)
    packer = _Packer(capacity)
    for sizes, count in choose_configurations(
        {size: group.total() for size, group in size_groups.items()}, capacity
    ):
        packer.substitute([size_groups[size] for size in sizes], count)
    for length in sorted(counts, reverse=True):
        packer.best_fit(length, counts[length] - packer.placed[length])
    return packer.placements
