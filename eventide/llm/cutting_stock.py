"""Cutting stock by column generation: which lengths to put together in sequences of one capacity.

The linear program chooses how often to use each pattern (a set of lengths that
fits a sequence). Patterns are not listed up front: the program's shadow prices
say what each length is worth, and a knapsack over the capacity finds the pattern
worth most. The program depends on the number of different lengths only, not on
the number of items.
"""

from __future__ import annotations

import numpy as np

#: Pivots after which the current plan is taken; it is always a valid one.
MAX_PIVOTS = 3000
#: Share of a sequence that a new pattern must save to be worth a pivot.
GAIN = 1e-4


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` (ascending) within ``capacity``, by dynamic programming."""
    worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        worth[room] = worth[room - 1]
        if n := fitting[room]:
            gains = worth[room - sizes[:n]] + values[:n]
            best = int(gains.argmax())
            if gains[best] > worth[room] + 1e-12:
                worth[room], last[room] = gains[best], best
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return float(worth[capacity]), pattern


def _relaxed_plan(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often each is used, in fractions, with the fewest sequences."""
    patterns = np.diag(capacity // sizes).astype(float)
    inverse, used = np.diag(1 / np.diag(patterns)), demand / np.diag(patterns)
    for _ in range(MAX_PIVOTS):
        worth, entering = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if worth <= 1 + GAIN:
            break
        change = (inverse * entering).sum(axis=1)
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        patterns[:, out] = entering
        # The inverse and the uses follow the exchanged column.
        row, step = inverse[out] / change[out], used[out] / change[out]
        inverse -= change[:, None] * row
        used -= change * step
        inverse[out], used[out] = row, step
    return patterns.astype(np.int64), np.maximum(np.linalg.solve(patterns, demand), 0)


def plan_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """(times, count per size) so that every demanded item has exactly one place.

    Whole uses of the relaxed plan are taken as they are. What the fractions
    leave, a few items per pattern, is placed largest first.
    """
    if not len(sizes):
        return []
    patterns, used = _relaxed_plan(sizes, demand.astype(float), capacity)
    times = np.floor(used + 1e-6).astype(np.int64)
    while ((over := patterns @ times - demand) > 0).any():  # rounding noise
        times[np.flatnonzero((patterns[np.argmax(over)] > 0) & (times > 0))[0]] -= 1
    plan = [(int(n), patterns[:, k]) for k, n in enumerate(times) if n]
    left = demand - patterns @ times
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for k in range(len(sizes) - 1, -1, -1):
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        n = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((n, pattern))
        left = left - n * pattern
    return plan
