"""Stored tables: the flight table build and month load, current records, dedupe, exports, bins."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.operators import causes, quality
from tarmac.plans import current, exports, flight_table
from tarmac.schema import FLIGHT_TABLE, FLIGHTS


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=f"tarmac-{prefix}-")


def _rows(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_build_flight_table_is_idempotent(spark, odd):
    target = os.path.join(_fresh("build"), "table")
    source = f"{odd}/ontime_flights.parquet"
    first = flight_table.build_flight_table(spark, source, target)
    assert first.columns == [f.name for f in FLIGHT_TABLE.fields]
    attributed = spark.read.parquet(source).filter(F.col("carrier_delay").isNotNull()).count()
    assert first.count() == attributed
    snapshot = _rows(first)
    again = flight_table.build_flight_table(spark, source, target)
    assert _rows(again) == snapshot
    with pytest.raises(ValueError):
        flight_table.build_flight_table(spark, odd, f"{odd}/out")


def test_build_flight_table_values(spark, sf0001):
    table = jobs.build_flight_table(spark, sf0001)
    sample = table.filter(F.col("crs_dep_time").isNotNull()).select("date", "crs_dep_time", "dep_time").limit(50).collect()
    for r in sample:
        assert r["crs_dep_time"].date() in (r["date"], r["date"] + pd.Timedelta(days=1).to_pytimedelta())
        assert r["dep_time"] is None or (len(r["dep_time"]) == 8 and r["dep_time"].endswith(":00"))


def test_load_month_replaces_only_its_partition(spark, odd):
    folder = _fresh("load")
    target = os.path.join(folder, "table")
    delivered = spark.read.parquet(f"{odd}/ontime_flights.parquet")
    year, month = flight_table.latest_period(delivered)
    others = delivered.filter(~((F.col("year") == year) & (F.col("month") == month)))
    flight_table.write_flight_table(flight_table.clean_flights(others), target)
    before = {p: sorted(os.listdir(os.path.join(target, p))) for p in os.listdir(target) if p.startswith("year=")}
    # A load that stopped part-way left stale rows of the month behind.
    stale = flight_table.clean_flights(delivered.filter((F.col("year") == year) & (F.col("month") == month))).limit(3)
    stale.drop("year", "month").write.mode("overwrite").parquet(flight_table.partition_path(target, year, month))
    loaded = flight_table.load_month_extract(spark, delivered, target, year, month)
    expected = flight_table.clean_flights(delivered.filter((F.col("year") == year) & (F.col("month") == month)))
    assert _rows(loaded) == _rows(expected)
    again = flight_table.load_month_extract(spark, delivered, target, year, month)
    assert _rows(again) == _rows(expected)
    after = {p: sorted(os.listdir(os.path.join(target, p))) for p in os.listdir(target) if p.startswith("year=")}
    for p, files in before.items():
        if p != f"year={year}":
            assert after[p] == files
    assert flight_table.load_log(spark, target).filter((F.col("year") == year) & (F.col("month") == month)).count() == 1


def _latest_by_pandas(path):
    pdf = pd.read_parquet(path)
    pdf = pdf.sort_values(["flight_id", "loaded_at"]).drop_duplicates("flight_id", keep="last")
    return {(r.flight_id, r.loaded_at.value // 1000) for r in pdf.itertuples()}


def _keys(df):
    return {(r[0], int(r[1].timestamp() * 1_000_000)) for r in df.select("flight_id", "loaded_at").collect()}


def test_upsert_in_batches_any_order(spark, odd):
    path = f"{odd}/ontime_flights.parquet"
    flights = spark.read.parquet(path)
    want = _latest_by_pandas(path)
    folder = _fresh("upsert")
    table = os.path.join(folder, "table")
    # Newest deliveries first, then the older ones: older rows must not replace newer ones.
    newer = flights.filter(F.col("loaded_at") >= F.lit("2016-01-01"))
    older = flights.filter(F.col("loaded_at") < F.lit("2016-01-01"))
    current.add_versions(spark, newer, table)
    current.add_versions(spark, older, table)
    current.add_versions(spark, older, table)
    stored = current.read_current(spark, table)
    assert stored.count() == len(want)
    assert _keys(stored) == want
    full = stored.join(flights, ["flight_id", "loaded_at"], "left_anti").count()
    assert full == 0


def _history_by_loop(path):
    """Versions of each flight in order of loading, from plain rows."""
    found = {}
    for r in pd.read_parquet(path, columns=["flight_id", "loaded_at", "arr_delay"]).itertuples():
        found.setdefault(r.flight_id, {})[r.loaded_at] = r.arr_delay
    rows = set()
    for flight, versions in found.items():
        times = sorted(versions)
        for i, at in enumerate(times):
            change = versions[at] - versions[times[i - 1]] if i else None
            rows.add((flight, i + 1, at.timestamp(), times[i + 1].timestamp() if at != times[-1] else None, None if change != change else change))
    return rows


def test_history_from_batches_in_any_order(spark, odd):
    path = f"{odd}/ontime_flights.parquet"
    flights = spark.read.parquet(path)
    want = _history_by_loop(path)
    assert any(version > 1 for _, version, *_ in want)
    part = F.pmod(F.xxhash64("flight_id", "loaded_at"), F.lit(3))
    second = lambda t: t.timestamp() if t else None
    for order in ([0, 1, 2, 1], [2, 1, 0]):
        table = os.path.join(_fresh("history"), "versions")
        for i in order:
            current.add_versions(spark, flights.where(part == i), table)
        stored = current.read_versions(spark, table)
        history = current.revision_history(stored).collect()
        assert len(history) == len(want)
        assert {(r.flight_id, r.version, second(r.valid_from), second(r.valid_to), r.arr_change) for r in history} == want
        assert stored.drop("load_year").exceptAll(flights.distinct()).isEmpty()
    moment = datetime(2016, 1, 1, tzinfo=timezone.utc)
    then = current.revision_history(stored, moment).collect()
    known = {flight for flight, _, start, *_ in want if start <= moment.timestamp()}
    assert len(then) == len(known) and {r.flight_id for r in then} == known
    assert all(r.valid_from <= moment.replace(tzinfo=None) for r in then)


def test_versions_after_a_stop_part_way(spark, odd):
    """Some files of a batch were stored when it stopped; adding the batch again completes it."""
    flights = spark.read.parquet(f"{odd}/ontime_flights.parquet")
    whole, cut = (os.path.join(_fresh("stop"), "versions") for _ in range(2))
    current.add_versions(spark, flights, whole)
    years = sorted(m for m in os.listdir(whole) if m.startswith("load_year="))
    for year in years[::2]:
        shutil.copytree(os.path.join(whole, year), os.path.join(cut, year))
    current.add_versions(spark, flights, cut)
    assert _rows(current.read_versions(spark, cut)) == _rows(current.read_versions(spark, whole))


def test_versions_are_stored_without_sorting_whole_records(spark, odd, monkeypatch):
    """The plan of the same write, as an insert, shows the sort by folder that Spark adds where it has to."""
    plans = []
    table = os.path.join(_fresh("unsorted"), "planned")
    spark.sql(f"CREATE TABLE planned_versions (flight_id long, load_year int) USING parquet PARTITIONED BY (load_year) LOCATION '{table}'")

    def insert_plan(writer, path, *args, **kwargs):
        writer._df.select("flight_id", "load_year").createOrReplaceTempView("written_versions")
        plans.append(spark.sql("EXPLAIN INSERT INTO planned_versions SELECT * FROM written_versions").first()[0])

    try:
        monkeypatch.setattr(DataFrameWriter, "parquet", insert_plan)
        current.add_versions(spark, spark.read.parquet(f"{odd}/ontime_flights.parquet"), f"{table}-stored")
    finally:
        spark.sql("DROP TABLE planned_versions")
    assert len(plans) == 1 and "WriteFiles" in plans[0] and "Sort [load_year" not in plans[0]


def test_dedupe_and_report(spark, odd):
    path = f"{odd}/ontime_flights.parquet"
    out = jobs.dedupe_repeated_rows(spark, odd)
    pdf = pd.read_parquet(path)
    assert out.count() == len(pdf.drop_duplicates())
    assert out.columns == [f.name for f in FLIGHTS.fields]


def test_export_round_trip(spark, odd):
    flights = spark.read.parquet(f"{odd}/ontime_flights.parquet")
    back = exports.export_flights_csv(spark, flights, os.path.join(_fresh("export"), "csv"))
    assert _rows(back) == _rows(flights)


def test_cause_bins_equal_cause_counts(spark, odd):
    flights = spark.read.parquet(f"{odd}/ontime_flights.parquet")
    binned, counts = exports.split_by_delay_cause(spark, flights, os.path.join(_fresh("bins"), "bins"))
    stored = {r["cause"]: r["count"] for r in binned.groupBy("cause").count().collect()}
    expected = {r["cause"]: r["flights"] for r in causes.delay_cause_counts(flights).collect()}
    assert counts == expected
    assert {k: stored.get(k, 0) for k in expected} == expected
    assert len(binned.columns) == len(flights.columns) + 1


def test_validation_rules_against_pandas(spark, odd):
    flights = spark.read.parquet(f"{odd}/ontime_flights.parquet")
    airports = spark.read.parquet(f"{odd}/airport_codes.parquet")
    carriers = spark.read.parquet(f"{odd}/carrier_codes.parquet")
    got = Counter(r["rule"] for r in quality.validate_flight_rows(flights, airports, carriers).collect())
    pdf = pd.read_parquet(f"{odd}/ontime_flights.parquet")
    known_airports = set(pd.read_parquet(f"{odd}/airport_codes.parquet").code)
    known_carriers = set(pd.read_parquet(f"{odd}/carrier_codes.parquet").code)
    edge = "".join(chr(c) for c in range(33))
    trimmed = pdf.op_unique_carrier.str.strip(edge)
    assert got["unknown_airport"] == (~pdf.origin_airport_id.isin(known_airports)).sum()
    assert got["unknown_carrier"] == (~trimmed.isin(known_carriers)).sum()
    assert got["padded_carrier"] == (trimmed != pdf.op_unique_carrier).sum()
    assert got["bad_month"] == (~pdf.month.between(1, 12)).sum()
    missing = (pdf.arr_delay >= 15) & (pdf.cancelled != 1) & (pdf.diverted != 1) & pdf.carrier_delay.isna()
    assert got["causes_missing"] == missing.sum()
    five = pdf[["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]]
    mismatch = five.notna().all(axis=1) & (five.sum(axis=1) != pdf.arr_delay)
    assert got["cause_sum"] == mismatch.sum()


def test_month_load_job_reruns_to_the_same_month(spark, sf001):
    first = _rows(jobs.load_month_extract(spark, sf001))
    second = _rows(jobs.load_month_extract(spark, sf001))
    assert first == second and sum(first.values()) > 0
    flights = spark.read.parquet(f"{sf001}/ontime_flights.parquet")
    year, month = flight_table.latest_period(flights)
    expected = flight_table.clean_flights(flights.filter((F.col("year") == year) & (F.col("month") == month)))
    assert first == _rows(expected)


def test_only_repeated_keys_are_set_apart(spark):
    """Records delivered once need not be compared with others; copies, null keys that repeat and known ones must be."""
    rows = spark.createDataFrame([(i, "x") for i in range(1_000)] + [(5, "y"), (None, "x"), (None, "y")], "id long, text string")
    known = spark.createDataFrame([(7,)], "id long")
    single, others = current.split_repeated(rows, ["id"], known)
    kept, apart = ({(r.id, r.text) for r in part.collect()} for part in (single, others))
    assert apart >= {(5, "x"), (5, "y"), (None, "x"), (None, "y"), (7, "x")}
    assert len(kept) + len(apart) == 1_003 and len(apart) < 20


def test_rows_with_unrelated_keys_stay_single_in_large_tables(spark):
    """300,000 of 2,000,000 keys repeat; few other rows may be taken for repeated ones."""
    rows = spark.range(2_000_000).unionByName(spark.range(300_000))
    single, others = current.split_repeated(rows, ["id"])
    assert 600_000 <= others.count() <= 620_000
    assert single.where("id < 300000").isEmpty()
