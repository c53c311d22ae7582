"""Delay chains, waits after cancellations, crowding and trailing quantiles against plain loops over all flights."""

from __future__ import annotations

import bisect
import datetime
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tarmac import jobs
from tarmac.operators.knock_on import delay_chains
from tarmac.plans import delay_summaries

EDGE = "".join(map(chr, range(33)))


@pytest.fixture(scope="module", params=["odd", "sf001"])
def tables(request):
    return request.getfixturevalue(request.param)


def minute(r, clock):
    try:
        day = datetime.date(r.year, r.month, r.day_of_month).toordinal()
    except ValueError:
        return None
    return day * 1440 + clock // 100 * 60 + clock % 100 if 0 <= clock <= 2400 and clock % 100 < 60 else None


def current(tables):
    rows = pd.read_parquet(f"{tables}/ontime_flights.parquet").sort_values("loaded_at").drop_duplicates("flight_id", keep="last")
    return [(r, minute(r, r.crs_dep_time)) for r in rows.itertuples()]


def test_delay_chains(spark, tables):
    by_tail = defaultdict(list)
    for r, departs in current(tables):
        arrives = minute(r, r.crs_arr_time)
        if r.cancelled == 0 and isinstance(r.tail_num, str) and departs is not None and arrives is not None:
            by_tail[r.tail_num].append((departs, r.flight_id, arrives + 1440 * (r.crs_arr_time < r.crs_dep_time) + r.arr_delay, r))
    expected = defaultdict(lambda: [0, 0.0])
    for tail, legs in by_tail.items():
        before, root = None, None
        for departs, flight, ready, r in sorted(legs, key=lambda leg: leg[:2]):
            if before and r.dep_delay >= 15 and before[1].arr_delay >= 15 and before[0] > departs - 30:
                expected[root, tail][0] += 1
                expected[root, tail][1] += r.dep_delay
            else:
                root = flight
            before = ready, r
    got = {(r.root_flight_id, r.tail_num): [r.held_up, r.held_minutes] for r in jobs.delay_chains(spark, tables).collect()}
    assert got == dict(expected)


def test_chain_across_midnight(spark, odd):
    """Made-up legs of one aircraft: two are held up by the first, the last had time to recover."""
    legs = [(1, 1, 2200, 2350, 20.0, 40.0), (2, 1, 2400, 130, 25.0, 50.0), (3, 2, 200, 300, 30.0, 20.0), (4, 2, 900, 1000, 45.0, 45.0)]
    rows = [(i, 2019, 5, day, "N1", 0.0, dep, arr, late, arrived) for i, day, dep, arr, late, arrived in legs]
    names = "flight_id long, year int, month int, day_of_month int, tail_num string, cancelled double, crs_dep_time int, crs_arr_time int, dep_delay double, arr_delay double"
    assert [tuple(r) for r in delay_chains(spark.createDataFrame(rows, names)).collect()] == [(1, "N1", 2, 55.0)]


def test_rebooking_wait(spark, tables):
    flown, lost = defaultdict(list), []
    for r, departs in current(tables):
        if departs is not None:
            route, carrier = (r.origin_airport_id, r.dest_airport_id), r.op_unique_carrier.strip(EDGE)
            if r.cancelled == 0:
                flown[route].append(departs)
                flown[route, carrier].append(departs)
            elif r.cancelled == 1:
                lost.append((r.flight_id, carrier, route, departs))
    flown = {k: sorted(v) for k, v in flown.items()}

    def wait(key, departs):
        times = flown.get(key, [])
        at = bisect.bisect_left(times, departs)
        return times[at] - departs if at < len(times) else None

    expected = {(i, carrier, wait((route, carrier), departs), wait(route, departs)) for i, carrier, route, departs in lost}
    got = jobs.cancellation_rebooking_wait(spark, tables).collect()
    assert len(got) == len(lost) > 0 and {tuple(r) for r in got} == expected


def test_crowding(spark, tables):
    airports = defaultdict(list)
    for r, departs in current(tables):
        if departs is not None:
            airports[r.origin_airport_id].append((departs, r.dep_delay))
    got = {r.origin_airport_id: r for r in jobs.crowding_delay_by_airport(spark, tables).collect()}
    seen = 0
    for airport, flights in airports.items():
        times = sorted(t for t, _ in flights)
        crowd = [bisect.bisect_right(times, t + 30) - bisect.bisect_left(times, t - 30) - 1 for t, d in flights if d == d]
        delay = [d for _, d in flights if d == d]
        if delay:
            seen += 1
            r = got[airport]
            assert (r.flights, r.mean_crowd, r.mean_delay) == (len(delay), pytest.approx(np.mean(crowd)), pytest.approx(np.mean(delay)))
            slope = np.polyfit(crowd, delay, 1)[0] if len(set(crowd)) > 1 else None
            assert r.minutes_per_flight == (slope if slope is None else pytest.approx(slope, rel=1e-6, abs=1e-6))
    assert seen == len(got)


def test_trailing_quantiles(spark, tables):
    delays = defaultdict(list)
    for r in pd.read_parquet(f"{tables}/ontime_flights.parquet").itertuples():
        if r.dep_delay == r.dep_delay and 1 <= r.month <= 12:
            delays[r.op_unique_carrier.strip(EDGE), r.year * 12 + r.month - 1].append(r.dep_delay)
    got = {(r.carrier, r.year * 12 + r.month - 1): r for r in jobs.trailing_year_delay_quantiles(spark, tables).collect()}
    assert got.keys() == delays.keys()
    for (carrier, at), r in got.items():
        period = sorted(d for m in range(at - 11, at + 1) for d in delays.get((carrier, m), []))
        assert r.flights == len(period)
        assert [r.p50, r.p90, r.p99] == [period[max(0, int(np.ceil(q * len(period) - 1e-9)) - 1)] for q in (0.5, 0.9, 0.99)]
    assert delay_summaries.trailing_delay_quantiles(spark.createDataFrame([], delay_summaries.SUMMARY)).count() == 0
