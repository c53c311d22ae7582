"""Streams: results after all input equal the batch reports, whatever the batches, across restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac.operators import causes, delays
from tarmac.schema import EXTRACT_LINES
from tarmac.sources.extracts import parse_extract_lines
from tarmac.streaming import ingest, running, turnarounds


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float):
                assert v == pytest.approx(u, rel=1e-9)
            else:
                assert u == v


def test_running_reports_equal_batch_after_restart(spark, odd):
    src_root = tempfile.mkdtemp(prefix="tarmac-stream-")
    source = os.path.join(src_root, "incoming")
    os.makedirs(source)
    flights = spark.read.parquet(f"{odd}/ontime_flights.parquet")
    tagged = flights.withColumn("_part", F.pmod(F.xxhash64(F.lit(3), *flights.columns), F.lit(4)))
    for i in range(2):
        tagged.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(source)
    folder = os.path.join(src_root, "trend")
    running.run_running_report(spark, "monthly_delay_trend", source, folder, max_files_per_trigger=1)
    # More files arrive after a stop; the restarted query resumes from its checkpoint.
    for i in range(2, 4):
        tagged.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(source)
    final = running.run_running_report(spark, "monthly_delay_trend", source, folder, max_files_per_trigger=1)
    _close(_rows(final), _rows(delays.monthly_delay_trend(flights)))
    again = running.run_running_report(spark, "monthly_delay_trend", source, folder, max_files_per_trigger=1)
    _close(_rows(again), _rows(delays.monthly_delay_trend(flights)))

    counts = running.run_running_report(spark, "cause_counts", source, os.path.join(src_root, "causes"), 1)
    assert _rows(counts) == _rows(causes.delay_cause_counts(flights))
    ratio = running.run_running_report(spark, "carrier_arrival_ratio", source, os.path.join(src_root, "ratio"), 1)
    _close(_rows(ratio), _rows(delays.avg_arr_delay_by_carrier(flights)))


def test_current_flights_stream_equals_upsert(spark, odd):
    root = tempfile.mkdtemp(prefix="tarmac-current-")
    source = os.path.join(root, "incoming")
    flights = spark.read.parquet(f"{odd}/ontime_flights.parquet")
    # Newer deliveries arrive first so older ones must not overwrite them.
    flights.filter(F.col("loaded_at") >= F.lit("2016-01-01")).coalesce(1).write.mode("append").parquet(source)
    flights.filter(F.col("loaded_at") < F.lit("2016-01-01")).coalesce(1).write.mode("append").parquet(source)
    stored = running.run_current_flights(spark, source, os.path.join(root, "state"), max_files_per_trigger=1)
    latest = flights.groupBy("flight_id").agg(F.max("loaded_at").alias("loaded_at"))
    assert _rows(stored.select("flight_id", "loaded_at")) == _rows(latest)


def test_extract_ingest_equals_batch_parse(spark, odd):
    root = tempfile.mkdtemp(prefix="tarmac-ingest-")
    source = os.path.join(root, "incoming")
    lines = spark.read.parquet(f"{odd}/extract_lines.parquet")
    # Data lines arrive before their headers: the last batch carries every line 1.
    lines.filter(F.col("line_no") != 1).filter(F.col("line_id") % 2 == 0).coalesce(1).write.mode("append").parquet(source)
    lines.filter(F.col("line_no") != 1).filter(F.col("line_id") % 2 == 1).coalesce(1).write.mode("append").parquet(source)
    lines.filter(F.col("line_no") == 1).coalesce(1).write.mode("append").parquet(source)
    stored = ingest.run_extract_ingest(spark, source, os.path.join(root, "state"), max_files_per_trigger=1)
    batch = parse_extract_lines(lines).rows
    cols = ["line_id", "extract_file", "year", "month", "op_unique_carrier", "dep_delay", "arr_delay", "carrier_delay"]
    assert stored.count() == stored.select("line_id").distinct().count()
    assert _rows(stored.select(*cols)) == _rows(batch.select(*cols))


def test_ingest_of_a_file_delivered_twice_with_other_columns(spark):
    """Made-up lines: the second delivery's header arrives last, with another column order and a new column."""
    root = tempfile.mkdtemp(prefix="tarmac-twice-")
    first = ["YEAR,MONTH,ARR_DELAY", "2019,1,5", "2019,1,6"]
    second = ["MONTH,ARR_DELAY,YEAR,GATE", "1,7,2019,B4", "1,8,2019"]
    rows = [(10 * d + i, "2019/january_2019.csv", i + 1, line) for d, part in enumerate((first, second)) for i, line in enumerate(part)]
    for ids in ((0, 1, 11), (2, 12), (10,)):
        spark.createDataFrame([r for r in rows if r[0] in ids], EXTRACT_LINES).coalesce(1).write.mode("append").parquet(f"{root}/incoming")
        stored = ingest.run_extract_ingest(spark, f"{root}/incoming", f"{root}/state")
    batch = parse_extract_lines(spark.createDataFrame(rows, EXTRACT_LINES))
    assert stored.columns == batch.rows.columns
    assert _rows(stored.fillna("")) == _rows(batch.rows.fillna("")) and stored.count() == 3
    assert [r.line_id for r in ingest.read_ingested(spark, f"{root}/state", "quarantine").collect()] == [12]


def test_arrivals_and_departures_share_one_search_for_current_flights(spark, odd, monkeypatch):
    find, plans, given = turnarounds.turnarounds_at_risk, [], []

    def watched(current):
        found = find(current)
        given.append(current)
        plans.append(found._jdf.queryExecution().optimizedPlan().toString())
        return found

    monkeypatch.setattr(turnarounds, "turnarounds_at_risk", watched)
    root = tempfile.mkdtemp(prefix="tarmac-turnarounds-")
    turnarounds.run_turnaround_warnings(spark, f"{odd}/ontime_flights.parquet", root)
    assert plans and all(plan.count("InMemoryRelation") == 2 for plan in plans)
    # Nothing is kept after the batch.
    assert not any(current.storageLevel.useDisk for current in given)


def test_flights_without_planned_times_cause_no_warnings(spark):
    """Made-up flights of one aircraft: each arrival is late for the departure from airport 2."""
    fields = "flight_id long, loaded_at timestamp, year int, month int, day_of_month int, tail_num string, cancelled double, origin_airport_id int, dest_airport_id int, crs_dep_time int, crs_arr_time int, arr_delay double"
    arrival = lambda number, tail="N1", day=1, cancelled=0.0, clock=900: (number, None, 2019, 2, day, tail, cancelled, 1, 2, 800, clock, 40.0)
    rows = [
        arrival(1), arrival(2, tail=None), arrival(3, day=30), arrival(4, cancelled=1.0), arrival(5, cancelled=None), arrival(6, clock=875), arrival(7, clock=None),
        (8, None, 2019, 2, 1, "N1", 0.0, 2, 3, 930, 1100, None), (9, None, 2019, 2, 1, None, 0.0, 2, 3, 930, 1100, None),
    ]
    found = turnarounds.turnarounds_at_risk(turnarounds.planned_minutes(spark.createDataFrame(rows, fields)))
    assert [tuple(r) for r in found.collect()] == [(1, 8, "N1", 2, -10.0)]
    assert turnarounds.turnarounds_at_risk(turnarounds.planned_minutes(spark.createDataFrame([], fields))).count() == 0


def test_warnings_are_withdrawn_by_later_deliveries(spark, odd):
    root = tempfile.mkdtemp(prefix="tarmac-turnarounds-")
    source = f"{root}/incoming"
    schema = spark.read.parquet(f"{odd}/ontime_flights.parquet").schema

    def deliver(*flights):
        made_up = spark.createDataFrame(flights, "flight_id long, tail_num string, origin_airport_id int, dest_airport_id int, crs_dep_time int, crs_arr_time int, arr_delay double, loaded string")
        fixed = {"year": 2019, "month": 5, "day_of_month": 31, "cancelled": 0.0}
        made_up = made_up.withColumns({**{k: F.lit(v) for k, v in fixed.items()}, "loaded_at": F.to_timestamp("loaded")})
        row = [(F.col(f.name) if f.name in made_up.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
        made_up.select(*row).coalesce(1).write.mode("append").parquet(source)
        found = turnarounds.run_turnaround_warnings(spark, source, f"{root}/state")
        return sorted((r.arriving_flight_id, r.departing_flight_id, r.ground_minutes) for r in found.collect())

    assert deliver((2, "N1", 7, 8, 2400, 130, 0.0, "2019-06-01")) == []
    assert deliver((1, "N1", 6, 7, 2200, 2310, 25.0, "2019-06-01"), (3, "N2", 6, 7, 2200, 2310, 90.0, "2019-06-01")) == [(1, 2, 25.0)]
    # The departure is given to another aircraft, which is late as well.
    assert deliver((2, "N2", 7, 8, 2400, 130, 0.0, "2019-06-02")) == [(3, 2, -40.0)]
    assert deliver((3, "N2", 6, 7, 2200, 2310, 3.0, "2019-06-03")) == []
