"""Carrier and airport effects against a direct solution over all rows."""

from __future__ import annotations

import numpy as np

from tarmac import jobs
from tarmac.operators.effects import carrier_airport_effects


def direct(rows):
    """Least squares over one row for each flight, and one for each effect."""
    rows = [(c.strip("".join(map(chr, range(33)))), a, y) for c, a, y in rows if y is not None]
    codes = [("carrier", c) for c in sorted({c for c, _, _ in rows})] + [("airport", str(a)) for a in sorted({a for _, a, _ in rows})]
    place = {code: i + 1 for i, code in enumerate(codes)}
    terms = np.zeros((len(codes) + 1, len(codes) + 1))
    right = np.zeros(len(codes) + 1)
    for c, a, y in rows:
        at = [0, place["carrier", c], place["airport", str(a)]]
        terms[np.ix_(at, at)] += 1
        right[at] += y
    terms[range(1, len(terms)), range(1, len(terms))] += 1
    solved = np.linalg.solve(terms, right)
    return {code: solved[0] + solved[i] for code, i in place.items()}, solved[0]


def test_equals_direct_solution(spark, odd):
    flights = jobs.flights(spark, odd)
    expected, level = direct([tuple(r) for r in flights.select("op_unique_carrier", "origin_airport_id", "arr_delay").collect()])
    got = {(r.factor, r.code): r for r in jobs.carrier_airport_effects(spark, odd).collect()}
    assert got.keys() == expected.keys()
    assert all(np.isclose(got[k].adjusted_delay, v, rtol=1e-9, atol=1e-9) for k, v in expected.items())
    for factor in ("carrier", "airport"):
        own = [r for r in got.values() if r.factor == factor]
        assert abs(sum(r.adjusted_delay - level for r in own)) < 1e-7
        assert sum(r.flights for r in own) == flights.where("arr_delay is not null").count()
    again = {(r.factor, r.code): r.adjusted_delay for r in carrier_airport_effects(flights.repartition(7)).collect()}
    assert all(np.isclose(again[k], v, rtol=1e-9, atol=1e-9) for k, v in expected.items())


def test_without_flights(spark, odd):
    assert carrier_airport_effects(jobs.flights(spark, odd).limit(0)).count() == 0
