"""Cut a series into level stretches."""

from __future__ import annotations

import math

import numpy as np

#: Values in a stretch at least.
SHORTEST = 7


def level_cuts(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where a series moves to a new level: the first place of every stretch, 0 included.

    The cuts minimize the squared deviations from each stretch's mean plus a
    fixed price per cut, ``2 * v * ln(n)``, where ``v`` is half the mean squared
    step between neighbours.  Of equally good cuts fewer are taken, then
    earlier ones.  A constant series and one shorter than two stretches stay whole.
    """
    n = len(values)
    steps = np.diff(values)
    noise = float(np.mean(steps ** 2)) / 2 if n > 1 else 0.0
    if n < 2 * shortest or noise == 0:
        return [0]
    price = 2 * noise * math.log(n)
    centred = values - values.mean()
    sums, squares = np.concatenate([[0.0], np.cumsum(centred)]), np.concatenate([[0.0], np.cumsum(centred ** 2)])

    def deviations(start: int, end):
        return squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)

    # From the end on: the best cost of the rest that begins at each place, its cuts and the first of them.
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    for start in range(n - shortest, -1, -1):
        cost[start] = deviations(start, n)
        nexts = np.arange(start + shortest, n - shortest + 1)
        if len(nexts):
            all_costs = deviations(start, nexts) + price + cost[nexts]
            equal = nexts[all_costs <= all_costs.min() + 1e-9 * price]
            best = equal[np.argmin(cuts[equal])]
            if all_costs.min() < cost[start] - 1e-9 * price:
                cost[start], cuts[start], following[start] = all_costs.min(), cuts[best] + 1, best
    places = [0]
    while following[places[-1]] < n:
        places.append(int(following[places[-1]]))
    return places
