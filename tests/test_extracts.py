"""Raw extract lines: header-driven parsing and the positional split, against a plain reader."""

from __future__ import annotations

import csv
import math

import pyarrow.parquet as pq
import pytest

from tarmac.schema import FLIGHTS
from tarmac.sources.extracts import parse_extract_lines, positional_extract_fields

TYPES = {f.name: f.dataType.simpleString() for f in FLIGHTS.fields}


def _typed(text, name):
    kind = TYPES.get(name, "string")
    if kind == "string":
        return text if text != "" else None
    try:
        x = float(text)
    except ValueError:
        return None
    if math.isnan(x) or math.isinf(x):
        return None
    return int(math.floor(x)) if kind in ("int", "bigint") else x


def brute_force_parse(path):
    """Rows a careful reader gets: each file's line 1 is its header; later header copies, blank
    lines and lines with fewer fields than the header are not rows."""
    table = pq.read_table(path).to_pylist()
    headers = {}
    for r in table:
        if r["line_no"] == 1:
            headers[r["extract_file"]] = (r["line_id"], r["line"].lstrip("\ufeff"))
    out = {}
    for r in table:
        text = r["line"].lstrip("\ufeff").rstrip("\r")
        head = headers.get(r["extract_file"])
        if head is None or r["line_id"] == head[0] or text.strip() == "" or text == head[1]:
            continue
        names = [n.strip().lower() for n in next(csv.reader([head[1]]))]
        fields = next(csv.reader([text]))
        if len(fields) < len(names):
            continue
        out[r["line_id"]] = {n: _typed(v, n) for n, v in zip(names, fields) if n}
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_matches_plain_reader(spark, request, folder):
    tables = request.getfixturevalue(folder)
    path = f"{tables}/extract_lines.parquet"
    parsed = parse_extract_lines(spark.read.parquet(path))
    got = {r["line_id"]: r.asDict() for r in parsed.rows.collect()}
    want = brute_force_parse(path)
    assert set(got) == set(want)
    for line_id, values in want.items():
        for name, value in values.items():
            assert got[line_id][name] == value, (line_id, name, got[line_id][name], value)
    assert len(parsed.columns) == 47


def test_parse_edge_lines(spark):
    # Made-up lines for the test: a byte-order mark, a repeated header, quotes, junk numbers.
    header = '\ufeff"YEAR","MONTH","OP_UNIQUE_CARRIER","ORIGIN_CITY_NAME","CRS_DEP_TIME","DEP_DELAY",'
    lines = [
        (1, "a.csv", 1, header),
        (2, "a.csv", 2, '2019,12," AA\t","Town, ST","0930",12.00,'),
        (3, "a.csv", 3, '2019,12,BB,"Say ""hi""",930.0,NaN,'),
        (4, "a.csv", 4, header.lstrip("\ufeff")),
        (5, "a.csv", 5, ""),
        (6, "a.csv", 6, "2019,12,CC"),
        (7, "a.csv", 7, "2019,n/a,DD,X,2400,,"),
    ]
    df = spark.createDataFrame(lines, "line_id long, extract_file string, line_no int, line string")
    parsed = parse_extract_lines(df)
    rows = {r["line_id"]: r for r in parsed.rows.collect()}
    assert set(rows) == {2, 3, 7}
    assert rows[2]["op_unique_carrier"] == " AA\t" and rows[2]["origin_city_name"] == "Town, ST"
    assert rows[2]["crs_dep_time"] == 930 and rows[2]["dep_delay"] == 12.0
    assert rows[3]["origin_city_name"] == 'Say "hi"' and rows[3]["crs_dep_time"] == 930 and rows[3]["dep_delay"] is None
    assert rows[7]["month"] is None and rows[7]["crs_dep_time"] == 2400 and rows[7]["dep_delay"] is None
    quarantine = {r["line_id"]: r["reason_code"] for r in parsed.quarantine.collect()}
    assert quarantine == {6: "short"}


def test_any_number_of_header_layouts(spark):
    # Made-up files for the test: each has a column of its own place, and one name of its own.
    lines = []
    for i in range(1_001):
        names = ["MONTH", '"Dep_Delay"', f"NOTE {i % 7}", "ORIGIN"]
        values = ["3", str(i), '"a, b"', "ABC"]
        turn = i % 4
        extra = "," * (i // 4 % 300)
        lines.append((2 * i, f"{i}.csv", 1, ",".join(names[turn:] + names[:turn]) + extra))
        lines.append((2 * i + 1, f"{i}.csv", 2, ",".join(values[turn:] + values[:turn]) + extra))
    parsed = parse_extract_lines(spark.createDataFrame(lines, "line_id long, extract_file string, line_no int, line string"))
    assert sorted(parsed.columns) == ["dep_delay", "month", *[f"note {i}" for i in range(7)], "origin"]
    rows = parsed.rows.collect()
    assert len(rows) == 1_001
    for r in rows:
        i = r["line_id"] // 2
        assert (r["month"], r["dep_delay"], r["origin"]) == (3, i, "ABC")
        assert [r[f"note {k}"] for k in range(7)] == ["a, b" if k == i % 7 else None for k in range(7)]


def brute_force_positional(path):
    out = {}
    for r in pq.read_table(path).to_pylist():
        line = r["line"]
        if "ARR_DELAY_NEW" in line:
            continue
        parts = line.rstrip(",").split(",")
        if len(parts) <= 23:
            continue

        def num(i):
            if i >= len(parts):
                return None
            try:
                x = float(parts[i])
            except ValueError:
                return None
            return None if math.isnan(x) else x

        def text(i):
            return parts[i].strip("".join(chr(c) for c in range(33))) if i < len(parts) else None

        out[r["line_id"]] = (
            parts[1], text(3), text(12), num(23), num(28), num(36), num(38), num(39), num(40), num(41)
        )
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_positional_matches_plain_split(spark, request, folder):
    path = f"{request.getfixturevalue(folder)}/extract_lines.parquet"
    got = {r[0]: tuple(r[1:]) for r in positional_extract_fields(spark.read.parquet(path)).collect()}
    assert got == brute_force_positional(path)
