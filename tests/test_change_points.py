"""Periods of equal delays against all ways to cut short series, and their sums against the flights."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from tarmac import jobs
from tarmac.operators.change_points import best_starts
from tarmac.plans.current import latest_per_flight


def all_cuts(months: list[list[float]]) -> list[int]:
    every = np.concatenate(months)
    price = 2 * np.log(len(months)) * every.var()
    found = []
    for k in range(len(months)):
        for later in itertools.combinations(range(1, len(months)), k):
            starts = [0, *later]
            parts = [np.concatenate(months[a:b]) for a, b in zip(starts, [*later, len(months)])]
            found.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * len(parts), 6), len(parts), starts))
    return min(found)[2]


def test_equals_all_cuts():
    rng = np.random.default_rng(8)
    several = 0
    for _ in range(150):
        level, months = 0, []
        for _ in range(rng.integers(1, 10)):
            level += rng.choice([0, 0, 25])
            months.append(np.round(level + 8 * rng.standard_normal(rng.integers(1, 6))))
        sums = ([len(m) for m in months], [m.sum() for m in months], [(m**2).sum() for m in months])
        starts = best_starts(*map(np.array, sums))
        assert starts == all_cuts(months)
        several += len(starts) > 1
    assert several > 20
    # All delays equal: every cut costs the same. A symmetric series: the earlier start wins.
    assert best_starts(np.ones(5), 3 * np.ones(5), 9 * np.ones(5)) == [0]
    assert all_cuts([[0.0] * 9, [50.0], [100.0] * 9]) == best_starts(np.array([9, 1, 9]), np.array([0, 50, 900]), np.array([0, 2500, 90000]))


def test_periods_hold_all_flights(spark, odd):
    flights = latest_per_flight(jobs.flights(spark, odd)).where("arr_delay is not null and month between 1 and 12")
    rows = jobs.delay_change_points(spark, odd).collect()
    for factor in ("carrier", "airport"):
        own = sorted((r for r in rows if r.factor == factor), key=lambda r: (r.code, r.first_month))
        assert sum(r.flights for r in own) == flights.count()
        for before, r in zip([None, *own], own):
            if before is None or before.code != r.code:
                assert r.change is None
            else:
                assert before.last_month < r.first_month and r.change == pytest.approx(r.mean_delay - before.mean_delay)
