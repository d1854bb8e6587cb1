"""Cutting-stock patterns from a histogram of lengths, by column generation.

The histogram has at most one entry per length, so the plan costs the same for a thousand pieces as for a
trillion. The linear program asks how often to use each pattern (a set of lengths that fits one sequence) so that
all pieces are covered by as few sequences as possible. Patterns are generated as needed: a knapsack over the
dual prices finds the one that would help most.
"""

from __future__ import annotations

import numpy as np


def _greedy_basis(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) of a first feasible plan, and the inverse of that matrix.

    A pattern is filled with the longest pieces that fit and used until one length runs out. No later pattern has
    that length, so with the lengths in the order in which they run out the matrix is triangular.
    """
    left, columns, gone = demand.astype(float), [], []
    alive = np.ones(len(lengths), bool)
    while alive.any():
        column, room = np.zeros(len(lengths)), capacity
        for i in np.flatnonzero(alive)[::-1]:
            if lengths[i] <= room:
                column[i] = min(room // lengths[i], max(1, int(left[i])))
                room -= int(column[i]) * lengths[i]
        used = np.flatnonzero(column)
        times = left[used] / column[used]
        left[used] -= times.min() * column[used]
        gone.append(used[times.argmin()])
        alive[gone[-1]] = False
        columns.append(column)
    basis, inverse = np.array(columns).T, np.zeros((len(lengths), len(lengths)))
    for k, i in enumerate(gone):
        earlier = np.flatnonzero(basis[i, :k])
        inverse[k] = -(basis[i, earlier, None] * inverse[earlier]).sum(axis=0)
        inverse[k, i] += 1
        inverse[k] /= basis[i, k]
    return basis, inverse


def _best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of the highest total price, by dynamic programming over the room used."""
    value = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room], last[room] = value[room - 1], -1
        if fits[room]:
            totals = prices[: fits[room]] + value[room - lengths[: fits[room]]]
            best = int(totals.argmax())
            if totals[best] > value[room]:
                value[room], last[room] = totals[best], best
    pattern, room = np.zeros(len(lengths)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= lengths[last[room]]
    return float(value[capacity]), pattern


def plan_patterns(histogram: dict[int, int], capacity: int, gap: float = 1e-4,
                  max_steps: int = 300) -> list[tuple[dict[int, int], int]]:
    """``[(pattern, times)]`` with ``pattern`` as ``{length: pieces}``; no length is used more often than it occurs.

    Times are rounded down, so fewer pieces than the patterns hold are left over. The search ends when the plan is
    proven to be within ``gap`` of the fewest possible sequences, or after ``max_steps`` new patterns; the plan covers
    all pieces after any number of steps, and starts from a greedy one.
    """
    lengths = np.array(sorted(n for n, count in histogram.items() if count > 0), np.int64)
    if len(lengths) == 0:
        return []
    demand = np.array([histogram[int(n)] for n in lengths], float)
    basis, inverse = _greedy_basis(lengths, demand, capacity)
    times = np.maximum((inverse * demand).sum(axis=1), 0)
    least = float(lengths @ demand) / capacity
    steps = 0
    while steps < max_steps and times.sum() > least * (1 + gap):
        value, pattern = _best_pattern(lengths, inverse.sum(axis=0), capacity)
        least = max(least, times.sum() / max(value, 1.0))
        if value <= 1 + 1e-9:
            break
        used = np.flatnonzero(pattern)
        direction = (inverse[:, used] * pattern[used]).sum(axis=1)
        rising = np.flatnonzero(direction > 1e-9)
        leave = rising[(times[rising] / direction[rising]).argmin()]
        step = times[leave] / direction[leave]
        times = np.maximum(times - step * direction, 0)
        times[leave] = step
        basis[:, leave] = pattern
        steps += 1
        row = inverse[leave] / direction[leave]
        inverse -= np.outer(direction, row)
        inverse[leave] = row
    left, plan = demand.astype(np.int64), []
    for k in np.argsort(-times, kind="stable"):
        used = np.flatnonzero(basis[:, k])
        count = min(int(times[k] + 1e-6), int((left[used] // basis[used, k]).min()))
        if count > 0:
            left[used] -= (count * basis[used, k]).astype(np.int64)
            plan.append(({int(lengths[i]): int(basis[i, k]) for i in used[::-1]}, count))
    return plan
