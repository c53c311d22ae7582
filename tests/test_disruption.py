"""Connections and disrupted days on flights made up for the test, with answers worked out by hand."""

from __future__ import annotations

from tarmac.operators.disruption import airport_daily_disruption, delay_summary, missed_connections

COLUMNS = (
    "year int, month int, day_of_month int, op_unique_carrier string, origin string, origin_airport_id int, dest_airport_id int, "
    "crs_dep_time int, crs_arr_time int, dep_delay double, arr_delay double, cancelled double, diverted double, carrier_delay double, "
    "weather_delay double, nas_delay double, security_delay double, late_aircraft_delay double"
)


def flight(day, origin, dest, departs, arrives, dep_delay, arr_delay, cancelled=0.0, causes=(None,) * 5, carrier="AA"):
    return (2019, 3, day, carrier, f"A{origin}", origin, dest, departs, arrives, dep_delay, arr_delay, cancelled, 0.0, *causes)


def test_missed_connections(spark):
    flights = [
        flight(1, 1, 2, 2200, 2350, 0.0, 20.0),
        flight(2, 2, 3, 20, 200, 0.0, 0.0, carrier=" AA\t"),  # 30 minutes planned, 10 left: missed
        flight(2, 2, 4, 250, 400, 0.0, 0.0),  # 180 minutes planned: made
        flight(2, 2, 5, 251, 400, 0.0, 0.0),  # planned too late
        flight(2, 2, 1, 100, 300, 0.0, 0.0),  # leads back
        flight(2, 2, 6, 100, 300, None, None, 1.0),  # never left
        flight(2, 2, 7, 100, 300, 0.0, 0.0, carrier="BB"),
        flight(2, 2, 8, 175, 300, 0.0, 0.0),  # no such clock
    ]
    rows = missed_connections(spark.createDataFrame(flights, COLUMNS)).collect()
    assert [tuple(r) for r in rows] == [(2, "AA", 2, 1, 0.5)]


def test_usual_share_covers_the_days_before_only(spark):
    flights = [flight(1, 1, 2, 900, 1000, 20.0, 0.0), flight(2, 1, 2, 900, 1000, 0.0, 0.0), flight(29, 1, 2, 900, 1000, None, None, 1.0)]
    flights += [flight(30, 1, 2, 900, 1000, 15.0, 0.0), flight(30, 1, 2, 900, 1000, None, 0.0), flight(31, 9, 2, 900, 1000, 1.0, 0.0)]
    rows = airport_daily_disruption(spark.createDataFrame(flights, COLUMNS)).orderBy("origin_airport_id", "date").collect()
    assert [(r.origin_airport_id, r.date.day, r.flights, r.disrupted, r.usual_share) for r in rows] == [
        (1, 1, 1, 1, None),
        (1, 2, 1, 0, 1.0),
        (1, 29, 1, 1, 0.5),
        (1, 30, 1, 1, 0.5),
        (9, 31, 1, 0, None),
    ]


def test_each_explained_late_flight_adds_one_to_the_causes(spark):
    flights = [
        flight(1, 1, 2, 900, 1000, 0.0, 40.0, causes=(30.0, 0.0, 10.0, 0.0, 0.0)),
        flight(1, 1, 2, 900, 1000, 0.0, 20.0, causes=(20.0, None, 0.0, 0.0, 0.0)),
        flight(1, 1, 2, 900, 1000, 0.0, 15.0, causes=(0.0,) * 5),
        flight(1, 1, 2, 900, 1000, None, None, 1.0),
    ]
    row = delay_summary(spark.createDataFrame(flights, COLUMNS)).first()
    assert (row.arr_flights, row.arr_del15, row.arr_cancelled, row.arr_delay) == (4, 3, 1, 75)
    assert (row.carrier_ct, row.nas_ct, row.weather_ct, row.carrier_delay, row.nas_delay) == (0.75, 0.25, 0, 30, 10)
