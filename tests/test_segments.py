"""Level stretches of a series against all possible cuts."""

import datetime as dt
import math
from itertools import combinations

import numpy as np

from stakelens.operators.segments import level_cuts
from stakelens.plans import history


def best_of_all(values, shortest):
    n, steps = len(values), np.diff(values)
    price = 2 * np.mean(steps ** 2) / 2 * math.log(n)
    found = []
    for count in range(n // shortest):
        for cuts in combinations(range(1, n), count):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) >= shortest:
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + price * count
                found.append((round(cost, 12), count, edges[:-1]))
    return min(found)[2]


def test_equal_to_the_best_of_all_cuts():
    rng = np.random.default_rng(3)
    several = 0
    for trial in range(60):
        values = np.round(np.repeat(rng.normal(0, 3, 4), 4) + rng.normal(0, 0.5, 16), 3)
        assert level_cuts(values, 3) == best_of_all(values, 3)
        several += len(level_cuts(values, 3)) > 2
    assert several > 10


def test_short_and_constant_series_stay_whole():
    assert level_cuts(np.ones(50)) == level_cuts(np.arange(13.0)) == level_cuts(np.array([1.0])) == [0]
    assert level_cuts(np.repeat([0.0, 1.0], 7)) == [0, 7]


def test_a_planted_shift_is_found(spark):
    first = dt.date(2025, 1, 1)
    rng = np.random.default_rng(8)
    level = lambda day: 0.5 if day < 40 else 0.7
    rows = [(1, first + dt.timedelta(days=2 * day), level(day) + float(rng.normal(0, 0.01))) for day in range(90)]
    rows += [(2, first + dt.timedelta(days=day), 0.25) for day in range(90)]
    found = sorted(history.find_levels(spark.createDataFrame(rows, "netuid long, date date, gini double").repartition(4)).collect())
    assert [(row.netuid, row.segment, row.first_date, row.last_date, row.days) for row in found] == [
        (1, 1, rows[0][1], rows[39][1], 40), (1, 2, rows[40][1], rows[89][1], 50), (2, 1, first, rows[-1][1], 90)]
    assert found[0].change is None and abs(found[1].change - 0.2) < 0.01 and found[2].mean_gini == 0.25
