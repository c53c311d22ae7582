"""Reports from raw lines against values worked out by hand and a plain loop over parsed rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tarmac import jobs
from tarmac.functions import MONTH_ABBREVIATIONS
from tarmac.operators.text_reports import line_reports
from tarmac.sources.csv_io import read_report
from tarmac.sources.extracts import parse_extract_lines
from tarmac.schema import struct
from tarmac.session import job_dir

HEADER = "MONTH,OP_UNIQUE_CARRIER,ORIGIN_STATE_NM,DEP_DELAY,ARR_DELAY,FLIGHTS,CARRIER_DELAY,NAS_DELAY"


def lines_table(spark, lines):
    return spark.createDataFrame([(i, "a.csv", i, x) for i, x in enumerate(lines, start=1)], "line_id long, extract_file string, line_no int, line string")


def test_each_report_drops_its_own_lines(spark):
    # Made-up lines: each of the second to fifth has one number that cannot be read.
    lines = [
        HEADER,
        "1, AA ,Ohio,10,20,1,5,7",
        "1,AA,Ohio,n/a,30,1,1,1",
        "1,AA,Ohio,2,40,1,x,3",
        "2,AA,,4,50,1,3,NaN",
        "13,BB,Ohio,6,,1,9,9",
        "2,BB,Utah,8,70,1,2,2",
        "2,,Utah,1,10,0,4,4",
        "2,BB",
    ]
    found = {(r.report, r.fate, r.key): (r.lines, r.value) for r in line_reports(parse_extract_lines(lines_table(spark, lines)).rows).collect()}
    assert found == {
        ("arr_by_carrier", "used", "AA"): (4, 35.0),
        ("arr_by_carrier", "used", "BB"): (1, 70.0),
        ("arr_by_carrier", "used", None): (1, None),
        ("arr_by_carrier", "unreadable", None): (1, None),
        ("dep_by_carrier", "used", "AA"): (3, 16 / 3),
        ("dep_by_carrier", "used", "BB"): (2, 7.0),
        ("dep_by_carrier", "used", None): (1, None),
        ("dep_by_carrier", "unreadable", None): (1, None),
        ("carrier_caused", "used", "AA"): (3, 3.0),
        ("carrier_caused", "used", None): (1, None),
        ("carrier_caused", "unreadable", None): (2, None),
        ("carrier_caused", "over_cap", None): (1, None),
        ("nas_caused", "used", "AA"): (3, 11 / 3),
        ("nas_caused", "used", "BB"): (1, 2.0),
        ("nas_caused", "used", None): (1, None),
        ("nas_caused", "unreadable", None): (2, None),
        ("arr_by_state", "used", "Ohio"): (3, 30.0),
        ("arr_by_state", "used", "Utah"): (2, 80.0),
        ("arr_by_state", "used", None): (1, 50.0),
        ("arr_by_state", "unreadable", None): (1, None),
        ("monthly_trend", "used", "JAN"): (3, 30.0),
        ("monthly_trend", "used", "FEB"): (2, 30.0),
        ("monthly_trend", "unreadable", None): (1, None),
        ("monthly_trend", "over_cap", None): (1, None),
    }


def test_equals_a_loop_over_parsed_rows(spark, odd, sf001):
    edge = "".join(map(chr, range(33)))
    for tables in (odd, sf001):
        sums = defaultdict(lambda: [0, 0.0, 0.0])
        for r in parse_extract_lines(jobs.extract_lines(spark, tables)).rows.collect():
            carrier, state = (v if v is None else v.strip(edge) for v in (r.op_unique_carrier, r.origin_state_nm))
            arr, dep, flights = r.arr_delay, r.dep_delay, r.flights
            month = MONTH_ABBREVIATIONS[r.month - 1] if r.month and 1 <= r.month <= 12 else "invalid"
            entries = [("arr_by_carrier", carrier, arr, flights), ("dep_by_carrier", carrier, dep, flights), ("arr_by_state", state, arr, flights)]
            if arr is not None:
                entries.append(("nas_caused", carrier, r.nas_delay, flights))
                if arr < 60:
                    entries += [("carrier_caused", carrier, r.carrier_delay, flights), ("monthly_trend", month, arr, 1.0)]
            for report, key, minutes, weight in entries:
                if minutes is not None and weight is not None:
                    found = sums[report, key]
                    found[:] = found[0] + 1, found[1] + minutes, found[2] + weight
        expected = {k: (n, m / w if w else None) for k, (n, m, w) in sums.items()}
        result = jobs.reports_from_text_lines(spark, tables)
        assert result.columns == ["report", "key", "lines", "value"]
        got = {(r.report, r.key): (r.lines, r.value) for r in result.collect()}
        assert got.keys() == expected.keys() and len(got) > 20
        for k, (n, value) in expected.items():
            assert got[k] == (n, pytest.approx(value, rel=1e-9))
        folder = job_dir(spark, "reports_from_text_lines", tables)
        trend = read_report(spark, f"{folder}/monthly_trend", struct("key string, value double")).collect()
        assert [r.key for r in trend] == sorted(k for report, k in expected if report == "monthly_trend")


def test_without_lines(spark):
    assert line_reports(parse_extract_lines(lines_table(spark, [HEADER])).rows).count() == 0
    assert line_reports(parse_extract_lines(lines_table(spark, [HEADER]).limit(0)).rows).count() == 0
