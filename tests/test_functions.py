"""Column expressions: clocks, dates, month labels, key trimming and duration labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tarmac.functions import clock_text, duration_label, flight_date, iso_weekday, month_label, scheduled_departure, scheduled_hour, trim_key


def test_clock_cases(spark):
    rows = [
        (dt.date(2019, 12, 31), 5.0, "00:05:00", dt.datetime(2019, 12, 31, 0, 5)),
        (dt.date(2019, 12, 31), 930.0, "09:30:00", dt.datetime(2019, 12, 31, 9, 30)),
        (dt.date(2019, 12, 31), 2400.0, "00:00:00", dt.datetime(2020, 1, 1, 0, 0)),
        (dt.date(2020, 2, 28), 2400.0, "00:00:00", dt.datetime(2020, 2, 29, 0, 0)),
        (dt.date(2019, 12, 31), None, None, None),
        (dt.date(2019, 12, 31), 1260.0, None, None),
        (dt.date(2019, 12, 31), 2401.0, None, None),
        (dt.date(2019, 12, 31), -5.0, None, None),
        (None, 1200.0, "12:00:00", None),
    ]
    df = spark.createDataFrame([(r[0], r[1]) for r in rows], "d date, hhmm double")
    got = df.select(clock_text("hhmm").alias("c"), scheduled_departure("d", "hhmm").alias("s")).collect()
    for (d, x, clock, sched), row in zip(rows, got):
        assert row["c"] == clock, (x, row)
        assert row["s"] == sched, (d, x, row)


def test_scheduled_hour_and_weekday(spark):
    df = spark.createDataFrame([(2400, 2019, 12, 30), (1259, 2020, 2, 30), (2460, 2020, 3, 1)], "t int, y int, m int, d int")
    got = df.select(scheduled_hour("t").alias("h"), iso_weekday(flight_date("y", "m", "d")).alias("w")).collect()
    assert [(r["h"], r["w"]) for r in got] == [(0, 1), (12, None), (None, 7)]


def test_month_labels(spark):
    df = spark.createDataFrame([(1,), (12,), (13,), (0,), (None,)], "m int")
    assert [r[0] for r in df.select(month_label("m")).collect()] == ["JAN", "DEC", "invalid", "invalid", "invalid"]


def test_trim_key_removes_tabs_and_spaces_only_at_ends(spark):
    df = spark.createDataFrame([(" AA",), ("BB\t",), ("\tC C \n",), (None,)], "k string")
    assert [r[0] for r in df.select(trim_key("k")).collect()] == ["AA", "BB", "C C", None]


def test_duration_label(spark):
    df = spark.createDataFrame([(-60,), (120,), (-10,), (None,)], "m int")
    got = [r[0] for r in df.select(duration_label(F.col("m"))).collect()]
    assert got == ["-1h 0m", " 2h 0m", "-1h50m", None]


def _python_clock(x):
    if x is None or x < 0 or x > 2400 or x - (x // 100) * 100 >= 60:
        return None, None
    hours, minutes = int(x // 100), int(x - (x // 100) * 100)
    return f"{hours % 24:02d}:{minutes:02d}:00", hours * 60 + minutes


def test_clock_rules_hold_for_any_hhmm(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=1, deadline=None)
    @given(st.lists(st.one_of(st.none(), st.integers(-100, 2600)), min_size=50, max_size=200))
    def check(values):
        df = spark.createDataFrame([(dt.date(2020, 2, 28), v) for v in values], "d date, hhmm int")
        got = df.select(clock_text("hhmm"), scheduled_departure("d", "hhmm"), scheduled_hour("hhmm")).collect()
        for v, row in zip(values, got):
            text, minutes = _python_clock(v)
            assert row[0] == text
            expected = None if minutes is None else dt.datetime(2020, 2, 28) + dt.timedelta(minutes=minutes)
            assert row[1] == expected
            assert row[2] == (None if minutes is None else (minutes // 60) % 24)

    check()
