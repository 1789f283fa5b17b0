"""Level shifts against trying every cutting, and against the plain quadratic search on the given charts."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pytest

from conftest import data_root
from wardscreen.operators.level_shifts import best_cuts, vital_level_shifts
from wardscreen.operators.vitals import VITAL_METRICS
from wardscreen.plans import clinical


def _price(values) -> float:
    return 3 * math.log(len(values)) * float(np.mean(np.diff(values) ** 2)) / 2


def _every_cutting(values, least) -> list[int]:
    n, found = len(values), []
    for count in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), count):
            bounds = [0, *cuts, n]
            if min(b - a for a, b in zip(bounds, bounds[1:])) >= least:
                cost = sum(float(np.var(values[a:b]) * (b - a)) for a, b in zip(bounds, bounds[1:]))
                found.append((round(cost + count * _price(values), 7), count, list(cuts)))
    return min(found)[2] if found else []


def _quadratic(values, least) -> list[int]:
    """The same search without dropping any cut."""
    n, price = len(values), _price(values) if len(values) > 1 else 0.0
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (values - values.mean(), (values - values.mean()) ** 2))
    best, last = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -price
    for end in range(least, n + 1):
        starts = np.array([0, *range(least, end - least + 1)])
        total = best[starts] + price + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        near = np.flatnonzero(total <= total.min() + 1e-10 * squares[-1])
        best[end], last[end] = total.min(), starts[near[0]]
    cuts = []
    while n and last[n]:
        n = last[n]
        cuts.append(int(n))
    return cuts[::-1]


@pytest.mark.parametrize("seed", range(40))
def test_every_cutting(seed):
    rng = np.random.default_rng(seed)
    levels = np.repeat(rng.choice([60.0, 80.0, 95.0], 6), rng.integers(1, 5, 6))[:16]
    values = levels + rng.integers(-2, 3, len(levels)) * rng.integers(0, 3)
    assert best_cuts(values, 3) == _every_cutting(values, 3)
    assert best_cuts(values * 1_000, 3) == best_cuts(values, 3)


def test_equal_totals():
    assert best_cuts(np.full(50, 7.0)) == [] and best_cuts(np.zeros(0)) == []
    steps = np.array([0.0] * 5 + [9.0] * 5)
    assert best_cuts(steps) == [5]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_charts(spark, folder):
    folder = os.path.join(data_root(), folder)
    if not os.path.exists(folder):
        pytest.skip("no such tables")
    wide = clinical.vital_pivot(spark, folder)
    expected = []
    for keys, stay in wide.toPandas().groupby(["subject_id", "hadm_id", "stay_id"]):
        stay = stay.sort_values("charttime")
        for metric in VITAL_METRICS:
            series = stay[stay[metric].notna()]
            values = series[metric].to_numpy()
            cuts = _quadratic(values, 5) if len(values) >= 10 and len(set(values)) > 1 else []
            bounds = [0, *cuts, len(values)]
            expected += [(*keys, metric, i, series["charttime"].iloc[cut].to_pydatetime(), round(values[bounds[i - 1]:cut].mean(), 6),
                          round(values[cut:bounds[i + 1]].mean(), 6)) for i, cut in enumerate(cuts, start=1)]
    found = [(*r[:-2], round(r.level_before, 6), round(r.level_after, 6)) for r in vital_level_shifts(wide).collect()]
    assert sorted(found) == sorted(expected)
    assert vital_level_shifts(wide.limit(0)).count() == 0
