"""Late combinations against a count of all combinations."""

from __future__ import annotations

import datetime
import random
from collections import Counter
from itertools import combinations

import pytest

from tarmac import jobs
from tarmac.operators.patterns import TRAITS, late_flight_patterns
from tarmac.plans.current import latest_per_flight


def traits_of(r):
    try:
        weekday = datetime.date(r.year, r.month, r.day_of_month).isoweekday()
    except ValueError:
        weekday = None
    clock = r.crs_dep_time
    hour = clock // 100 % 24 if 0 <= clock <= 2400 and clock % 100 < 60 else None
    carrier = r.op_unique_carrier
    return carrier and carrier.strip("".join(map(chr, range(33)))), r.origin_airport_id, r.dest_airport_id, weekday, hour


def check_against_all_combinations(current, least, lift):
    flights, late, rows = Counter(), Counter(), current.where("arr_delay is not null").collect()
    for r in rows:
        found = [(i, v) for i, v in enumerate(traits_of(r)) if v is not None]
        for size in range(1, 6):
            for chosen in combinations(found, size):
                flights[chosen] += 1
                late[chosen] += r.arr_delay >= 15
    overall = sum(r.arr_delay >= 15 for r in rows) / len(rows)
    out = {c for c, n in flights.items() if n >= least and late[c] and late[c] / n / overall >= lift}
    shortest = {c for c in out if not any(part in out for size in range(1, len(c)) for part in combinations(c, size))}
    expected = {tuple(dict(c).get(i) for i in range(5)): (flights[c], late[c]) for c in shortest}
    got = late_flight_patterns(current, least, lift).collect()
    assert len(got) == len(expected) > 0
    assert {tuple(r[t] for t in TRAITS): (r.flights, r.late) for r in got} == expected
    assert all(r.lift == pytest.approx(r.late / r.flights / overall) for r in got)


@pytest.mark.parametrize(("least", "lift"), [(30, 1.5), (8, 1.2)])
def test_equals_counting_all_combinations(spark, odd, least, lift):
    check_against_all_combinations(latest_per_flight(jobs.flights(spark, odd)), least, lift)


FIELDS = "op_unique_carrier string, origin_airport_id int, dest_airport_id int, year int, month int, day_of_month int, crs_dep_time int, arr_delay double"


@pytest.mark.parametrize("least", [1, 3, 6])
def test_unknown_traits_are_only_left_open(spark, least):
    """Made-up flights, some without a carrier, an airport, a valid date or a valid clock."""
    some = random.Random(least)
    rows = [
        (some.choice(["AA", " AA", "", None]), some.choice([1, 2, None]), some.choice([1, 2, None]), 2015, some.choice([2, 3]), some.choice([1, 2, 30]), some.choice([900, 2400, 975]), some.choice([0.0, 20.0, None]))
        for _ in range(150)
    ]
    check_against_all_combinations(spark.createDataFrame(rows, FIELDS), least, 1.4)


def test_no_flights_have_no_patterns(spark):
    assert late_flight_patterns(spark.createDataFrame([], FIELDS)).count() == 0


def test_flights_are_read_once(spark, sf0001):
    """Comparing the combinations with each other does not count the flights again."""
    found = late_flight_patterns(latest_per_flight(jobs.flights(spark, sf0001)))
    assert "FileScan" not in found._jdf.queryExecution().executedPlan().toString()
