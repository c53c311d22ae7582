"""The hand-checked edge rows: null filters come before the sums, the cap is strict, weights count."""

from __future__ import annotations

import pytest

from tarmac.operators import causes, delays, stats
from tarmac.operators.cleaning import drop_unattributed

# Made-up rows for the test: eight flights covering causes, the cap, weights and missing values.
EDGE = [
    (1, 1, "AA", 10, "TX", 20.0, 30.0, 1.0, 20.0, 0.0, 10.0, 0.0),
    (2, 1, "AA", 10, "TX", 70.0, 60.0, 1.0, 60.0, 0.0, 0.0, 0.0),
    (3, 2, "AA", 11, "CA", -5.0, -10.0, 1.0, None, None, None, None),
    (4, 2, "BB", 11, "CA", 50.0, 59.0, 1.0, 0.0, 9.0, 45.0, 5.0),
    (5, 2, "BB", None, None, None, None, 1.0, None, None, None, None),
    (6, 13, "BB", 11, "CA", 10.0, 21.0, 3.0, 21.0, None, 0.0, 0.0),
    (7, 3, "CC", 12, "NY", 15.0, 15.0, 0.0, 0.0, 0.0, 15.0, 0.0),
    (8, 3, "BB", 12, "NY", 40.0, None, 1.0, 0.0, 0.0, 40.0, 0.0),
]
SCHEMA = (
    "flight_id long, month int, op_unique_carrier string, origin_airport_id int, origin_state_nm string, "
    "dep_delay double, arr_delay double, flights double, carrier_delay double, weather_delay double, "
    "nas_delay double, security_delay double"
)


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE, SCHEMA)


def as_dict(df, key="carrier", value="value"):
    return {r[key]: r[value] for r in df.collect()}


def test_attributed_rows(edge):
    assert sorted(r[0] for r in drop_unattributed(edge).select("flight_id").collect()) == [1, 2, 4, 6, 7, 8]


def test_ratios(edge):
    arr = as_dict(delays.avg_arr_delay_by_carrier(edge))
    assert arr["AA"] == pytest.approx(80 / 3) and arr["BB"] == pytest.approx(20.0) and arr["CC"] is None
    dep = as_dict(delays.avg_dep_delay_by_carrier(edge))
    assert dep["AA"] == pytest.approx(85 / 3) and dep["BB"] == pytest.approx(20.0) and dep["CC"] is None
    by_state = as_dict(delays.avg_arr_delay_by_state(edge), key="state")
    assert by_state == {"CA": pytest.approx(14.0), "NY": None, "TX": pytest.approx(45.0)}
    carrier = as_dict(delays.avg_carrier_caused_delay(edge))
    assert carrier["AA"] == pytest.approx(20.0) and carrier["BB"] == pytest.approx(5.25) and carrier["CC"] is None
    nas = as_dict(delays.avg_nas_delay(edge))
    assert nas["AA"] == pytest.approx(5.0) and nas["BB"] == pytest.approx(11.25) and nas["CC"] is None


def test_monthly_trend_and_cause_counts(edge):
    trend = as_dict(delays.monthly_delay_trend(edge), key="month")
    assert trend == {"JAN": pytest.approx(30.0), "FEB": pytest.approx(24.5), "MAR": pytest.approx(15.0), "invalid": pytest.approx(21.0)}
    counts = as_dict(causes.delay_cause_counts(edge), key="cause", value="flights")
    assert counts == {"carrier": 2, "weather": 1, "nas": 4, "security": 1}
    per_carrier = causes.carrier_cause_counts(edge).groupBy("cause").sum("flights").collect()
    assert {r[0]: r[1] for r in per_carrier} == counts


def test_dep_delay_stats_and_airports(edge):
    got = {r["carrier"]: (r["min_delay"], r["max_delay"], r["flights"], r["mean_delay"]) for r in stats.dep_delay_stats(edge).collect()}
    assert got["AA"][:3] == (-5.0, 70.0, 3) and got["AA"][3] == pytest.approx(85 / 3)
    assert got["BB"][:3] == (10.0, 50.0, 3) and got["BB"][3] == pytest.approx(100 / 3)
    assert got["CC"] == (15.0, 15.0, 1, 15.0)
    assert stats.count_airports(edge).first()["airports"] == 4


def test_grid_has_every_code_whatever_its_text(spark):
    flights = spark.createDataFrame([("Ohio", " J7", 4.0), ("Ohio", "j7", 8.0), ("Iowa", "A.B", None)], "origin_state_nm string, op_unique_carrier string, dep_delay double")
    carriers = spark.createDataFrame([("A.B", "x"), ("J7", "y"), ("j7", "z"), ("j7", "again")], "code string, description string")
    from tarmac.operators.stats import state_carrier_grid

    got = {(r.state, r.carrier): r.mean_delay for r in state_carrier_grid(flights, carriers).collect()}
    assert got == {(s, c): {("Ohio", "J7"): 4.0, ("Ohio", "j7"): 8.0}.get((s, c)) for s in ("Ohio", "Iowa") for c in ("A.B", "J7", "j7")}
