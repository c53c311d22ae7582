"""CSV extracts read by column name, reports and period folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac.sources import csv_io
from tarmac.operators import delays
from tarmac.operators.cleaning import drop_short_rows
from tarmac.operators.sampling import sort_by_key
from tarmac.plans.extract_merge import merge_csv_extracts, read_merged_year
from tarmac.plans.flight_table import write_by_period
from tarmac.schema import FLIGHTS
from tarmac.sources.csv_io import read_csv_folder, read_flights_csv, read_report, write_report
from tarmac.sources.lookups import clean_carrier_lookup
from tarmac.schema import struct


def _write(path, text):
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def test_folder_of_extracts_binds_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="tarmac-csv-")
    # Made-up extract files for the test: columns in different orders, one column missing,
    # a byte-order mark, quoted commas and quotes, junk numbers and padded codes.
    _write(
        os.path.join(folder, "a.csv"),
        '\ufeff"YEAR","MONTH","OP_UNIQUE_CARRIER","ORIGIN_CITY_NAME","CRS_DEP_TIME","DEP_DELAY",\n'
        '2019,12," AA\t","Town, ST","0930",12.00,\n'
        '2019,12,BB,"Say ""hi""",930.0,NaN,\n',
    )
    _write(
        os.path.join(folder, "b.csv"),
        '"DEP_DELAY","OP_UNIQUE_CARRIER","YEAR","MONTH"\n'
        "0.0,CC,2020,1\n"
        ",DD,2020,n/a\n",
    )
    _write(os.path.join(folder, "notes.txt"), "not an extract\n")
    df = read_csv_folder(spark, folder, FLIGHTS)
    rows = {r["op_unique_carrier"]: r for r in df.collect()}
    assert set(rows) == {" AA\t", "BB", "CC", "DD"}
    assert rows[" AA\t"]["origin_city_name"] == "Town, ST" and rows[" AA\t"]["crs_dep_time"] == 930
    assert rows["BB"]["origin_city_name"] == 'Say "hi"' and rows["BB"]["crs_dep_time"] == 930
    assert rows["BB"]["dep_delay"] is None and rows[" AA\t"]["dep_delay"] == 12.0
    assert rows["CC"]["dep_delay"] == 0.0 and rows["CC"]["origin_city_name"] is None
    assert rows["DD"]["month"] is None and rows["DD"]["dep_delay"] is None
    assert df.columns[: len(FLIGHTS.fields)] == [f.name for f in FLIGHTS.fields]
    single = read_flights_csv(spark, os.path.join(folder, "b.csv"), FLIGHTS)
    assert single.count() == 2


def test_merged_extracts_by_year(spark):
    folder = tempfile.mkdtemp(prefix="tarmac-merge-")
    deliveries, target = os.path.join(folder, "in"), os.path.join(folder, "merged")
    os.makedirs(os.path.join(deliveries, "2014"))
    # Made-up deliveries: other column orders, a column of another year, a repeated header, odd text.
    _write(
        os.path.join(deliveries, "2014", "may.csv"),
        "YEAR,TAIL_NUM,CARRIER_DELAY,FLIGHT_ID,NOTE\n"
        '2014,"N,1 ""x""\n y",0,9007199254740993,a\n2014,NA,,2,b\n2015, N3 ,4.0,3,c\n2014,N1,5,4,\n2014,N1,5,4,\n',
    )
    _write(
        os.path.join(deliveries, "june.csv"),
        'carrier_delay,flight_id,year,arr_delay\n7,5,2015,NaN\ncarrier_delay,flight_id,year,arr_delay\n8,6,2015,-3\n,7,2015,1\n',
    )
    _write(os.path.join(deliveries, "empty.csv"), "")
    expected = [(2014, 4, "N1", 5.0, None), (2014, 4, "N1", 5.0, None), (2014, 9007199254740993, 'N,1 "x"\n y', 0.0, None)]
    expected += [(2015, 3, " N3 ", 4.0, None), (2015, 5, None, 7.0, None), (2015, 6, None, 8.0, -3.0)]
    columns = ["year", "flight_id", "tail_num", "carrier_delay", "arr_delay"]
    for _ in range(2):
        merged = merge_csv_extracts(spark, deliveries, target)
        assert merged.columns == [f.name for f in FLIGHTS.fields]
        assert sorted(tuple(r) for r in merged.select(columns).collect()) == expected
    assert sorted(r.flight_id for r in read_merged_year(spark, target, 2015).collect()) == [3, 5, 6]
    with pytest.raises(ValueError):
        merge_csv_extracts(spark, deliveries, os.path.join(deliveries, "merged"))


def test_report_is_one_sorted_headerless_file(spark, sf0001):
    flights = spark.read.parquet(f"{sf0001}/ontime_flights.parquet")
    path = os.path.join(tempfile.mkdtemp(prefix="tarmac-report-"), "report")
    trend = delays.monthly_delay_trend(flights)
    write_report(trend, path, "month")
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as handle:
        keys = [line.split("\t")[0] for line in handle.read().splitlines()]
    assert keys == sorted(keys) and keys[:3] == ["APR", "AUG", "DEC"]
    back = read_report(spark, path, struct("month string, value double"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in trend.collect())
    assert [r[0] for r in sort_by_key(trend, "month").collect()] == keys


def test_lookup_keeps_greatest_description(spark):
    # Made-up lookup rows for the test: one code twice, one row repeated.
    lookup = spark.createDataFrame(
        [("AA", "Alpha"), ("AA", "Beta"), ("BB", "Gamma"), ("BB", "Gamma")], "code string, description string"
    )
    assert sorted(tuple(r) for r in clean_carrier_lookup(lookup).collect()) == [("AA", "Beta"), ("BB", "Gamma")]


def test_short_rows_and_period_folders(spark, sf0001):
    lines = spark.createDataFrame([("a,b,c,,,",), ("a,b,c,d",), ("",)], "line string")
    assert [r[0] for r in drop_short_rows(lines, 3).collect()] == ["a,b,c,d"]
    flights = spark.read.parquet(f"{sf0001}/ontime_flights.parquet").filter(F.col("year") == 2015)
    target = os.path.join(tempfile.mkdtemp(prefix="tarmac-periods-"), "t")
    write_by_period(flights, target)
    write_by_period(flights.filter(F.col("month") == 1), target)
    assert spark.read.parquet(target).count() == flights.count()
    assert sorted(os.listdir(os.path.join(target, "year=2015"))) == [f"month={m}" for m in sorted(range(1, 13), key=str)]


def test_total_by_carrier(spark):
    df = spark.createDataFrame([(" A", 1.0, 2.0), ("A", 0.0, 5.0), ("B", None, 1.0)], "op_unique_carrier string, w double, m double")
    got = {r[0]: r[1] for r in delays.total_by_carrier(df, "m", ["w"]).collect()}
    assert got == {"A": 2.0, "B": 1.0}


def test_positional_reader_and_lookup_file(spark):
    folder = tempfile.mkdtemp(prefix="tarmac-positional-")
    # Made-up lines for the test: a header, a short line and a line with trailing commas.
    _write(os.path.join(folder, "x.csv"), "A,ARR_DELAY_NEW,C,D\n1,2,3,4,,\n5,6\n7,8,9,\n")
    from tarmac.sources.extracts import read_positional_csv
    from tarmac.sources.lookups import read_lookup

    got = read_positional_csv(spark, folder, {"first": 0, "fourth": 3}, header_token="ARR_DELAY_NEW", min_fields=2).collect()
    assert sorted(tuple(r) for r in got) == [("1", "4"), ("7", None)]
    _write(os.path.join(folder, "lookup.txt"), 'Code,Description\n"AA","Alpha, Inc."\nAA,Beta\nBB,Gamma\n')
    lookup = read_lookup(spark, os.path.join(folder, "lookup.txt"))
    assert sorted(tuple(r) for r in lookup.collect()) == [("AA", "Beta"), ("BB", "Gamma")]


def test_key_and_label_helpers(spark):
    from tarmac.functions import trim_keys, with_duration_label, with_month_label

    df = spark.createDataFrame([(" A\t", 3, -10)], "k string, month int, m int")
    row = with_duration_label(with_month_label(trim_keys(df, ["k"])), "m").first()
    assert (row["k"], row["month_label"], row["label"]) == ("A", "MAR", "-1h50m")


def test_files_of_several_layouts_are_read_in_one_pass(spark):
    folder = tempfile.mkdtemp(prefix="tarmac-layouts-")
    # Made-up files for the test: three months in one layout, one in another column order.
    for i in range(3):
        _write(os.path.join(folder, f"m{i}.csv"), f'"YEAR","MONTH","DEP_DELAY"\n2019,{i + 1},{i}.0\n')
    _write(os.path.join(folder, "m9.csv"), '"MONTH","YEAR","DEP_DELAY"\n12,2019,9.0\n')
    df = read_csv_folder(spark, folder, FLIGHTS)
    assert sorted((r["year"], r["month"], r["dep_delay"]) for r in df.collect()) == [
        (2019, 1, 0.0), (2019, 2, 1.0), (2019, 3, 2.0), (2019, 12, 9.0)
    ]
    scans = df._jdf.queryExecution().executedPlan().toString().count("FileScan csv")
    assert scans == 1


def test_records_without_a_needed_field_are_left_out(spark, tmp_path):
    # Made-up files for the test: an empty field, a quoted empty one, and a file without the column.
    _write(tmp_path / "a.csv", 'YEAR,CARRIER_DELAY\n2014,0\n2015,\n2016,""\n2017,NA\n')
    _write(tmp_path / "b.csv", "YEAR\n2018\n")
    read = read_csv_folder(spark, str(tmp_path), FLIGHTS, filled=["carrier_delay"])
    assert sorted((r.year, r.carrier_delay) for r in read.collect()) == [(2014, 0.0), (2017, None)]


def test_large_tables_are_written_as_several_files(spark, tmp_path, monkeypatch):
    """A file is read by one task, so its records are bounded; every file has the header."""
    monkeypatch.setattr(csv_io, "RECORDS_PER_FILE", 40)
    rows = spark.range(100).coalesce(1).selectExpr("id", "concat('line\n', id) AS text")
    csv_io.write_csv(rows, f"{tmp_path}/out")
    assert len(list((tmp_path / "out").glob("*.csv"))) == 3
    back = csv_io.read_csv(spark, f"{tmp_path}/out", rows.schema)
    assert sorted(back.collect()) == sorted(rows.collect())
