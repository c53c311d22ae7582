"""Raw monthly extract lines: parsing by header names, and a positional split by field index.

``extract_lines`` holds one row per text line of a delivered CSV file (``line_id``,
``extract_file``, ``line_no``, ``line``). Line 1 of a file is its header. A file name can be
delivered again later; each delivery's header covers the lines from its own ``line_id`` up to the
next delivery's header.

Parsing stays inside Spark: ``from_csv`` splits each line once (CSV quoting, doubled quotes), and
every output column picks its field by the position its name has in the line's own header. Only
the distinct header texts (a handful of layouts) reach the driver, to resolve names to positions.
Headers (one row per delivered file) join map-side to the lines, after a size check, so the lines
are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import trim_key
from tarmac.operators.cleaning import drop_header_rows, drop_short_rows
from tarmac.schema import FLIGHTS

_BOM = "\ufeff"
_QUOTED = r'"(?:[^"]|"")*"'
_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FLIGHT_TYPES = {f.name: f.dataType for f in FLIGHTS.fields}


def _text() -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(F.col("line"), f"^{_BOM}", ""), "\r$", "")


def field_count(text: Column) -> Column:
    """Number of CSV fields in a line: commas outside quoted sections, plus one."""
    return F.size(F.split(F.regexp_replace(text, _QUOTED, ""), ",", -1))


def _csv_struct(text: Column, width: int) -> Column:
    """The line split into ``width`` text fields ``_c0``, ``_c1``, ... (CSV quoting honoured)."""
    ddl = ", ".join(f"_c{i} string" for i in range(width))
    return F.from_csv(text, ddl, _CSV_OPTIONS)


def extract_headers(lines: DataFrame) -> DataFrame:
    """One row per delivered file: its header text and the ``line_id`` range it covers.

    The window runs over header rows only (one per delivery), never over data lines.
    """
    heads = lines.filter(F.col("line_no") == 1).select(
        "extract_file", F.col("line_id").alias("header_line_id"), _text().alias("header_text")
    )
    nxt = F.lead("header_line_id").over(Window.partitionBy("extract_file").orderBy("header_line_id"))
    return heads.withColumn("next_header_line_id", nxt)


def header_names(text: Column) -> Column:
    """Column names of a header line in lower case, by position; an unnamed field is ''."""
    # With a comma before the first field, each match takes one comma and the field after it.
    fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({_QUOTED}|[^,]*)"), F.lit(1))
    plain = lambda f: F.replace(F.regexp_replace(f, '^"|"$', ""), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda f: F.lower(F.trim(plain(f))))


def header_columns(headers: DataFrame) -> tuple[list[str], int]:
    """All column names of the headers, by their first position, and the most fields a header has.

    Only the distinct names reach the driver; they become the columns of the parsed rows.
    """
    fields = headers.select("header_text").distinct().select(F.posexplode(header_names(F.col("header_text"))).alias("at", "name"))
    found = fields.groupBy("name").agg(F.min("at").alias("first"), F.max("at").alias("last")).collect()
    named = sorted((r["first"], r["name"]) for r in found if r["name"])
    return [name for _, name in named], max((r["last"] + 1 for r in found), default=1)


def typed_value(raw: Column, name: str) -> Column:
    """Cast one text field to the column's flight-table type.

    Empty text, ``NaN`` and text that is not a number give null; ``930.0`` in an integer column
    gives 930. Text columns keep their characters, padding included.
    """
    target = _FLIGHT_TYPES.get(name, T.StringType())
    if isinstance(target, T.StringType):
        return F.nullif(raw, F.lit(""))
    as_double = F.nanvl(raw.try_cast(T.DoubleType()), F.lit(None).cast(T.DoubleType()))
    if isinstance(target, (T.IntegerType, T.LongType)):
        return F.floor(as_double).try_cast(target)
    return as_double.try_cast(target)


@dataclass
class ParsedExtract:
    rows: DataFrame
    quarantine: DataFrame
    columns: list[str]


def classify_lines(lines: DataFrame, headers: DataFrame, columns: list[str]) -> DataFrame:
    """Attach each line's header and classify the line as header, blank, short, orphan or data.

    ``positions`` holds the place of each of ``columns`` in the line's own header, from 1, or 0 if it is not there.
    """
    names = header_names(F.col("header_text"))
    heads = headers.select(
        F.col("extract_file").alias("_file"),
        "header_line_id",
        "next_header_line_id",
        "header_text",
        names.alias("names"),
    )
    places = F.transform(F.lit(columns), lambda name: F.array_position("names", name).cast("int"))
    heads = heads.withColumns({"header_fields": F.size("names"), "positions": places}).drop("names")
    base = lines.select("line_id", "extract_file", "line_no", _text().alias("text"))
    in_range = (
        (base["extract_file"] == heads["_file"])
        & (base["line_id"] >= heads["header_line_id"])
        & (heads["next_header_line_id"].isNull() | (base["line_id"] < heads["next_header_line_id"]))
    )
    joined = base.join(heads, in_range, "left")
    kind = (
        F.when(F.col("line_id") == F.col("header_line_id"), F.lit("header"))
        .when(F.trim(F.col("text")) == "", F.lit("blank"))
        .when(F.col("header_line_id").isNull(), F.lit("orphan"))
        .when(F.col("text") == F.col("header_text"), F.lit("header"))
        .when(field_count(F.col("text")) < F.col("header_fields"), F.lit("short"))
        .otherwise(F.lit("data"))
    )
    return joined.withColumn("kind", kind)


def parse_classified(classified: DataFrame, columns: list[str], width: int, keep: list[str] | None = None) -> ParsedExtract:
    """Typed rows of the data lines and the quarantine of short and orphan lines.

    Each line is split once and its fields are put in the order of ``columns``, whatever its header's order.
    Columns of ``classified`` named in ``keep`` follow in both.
    """
    data = classified.filter(F.col("kind") == "data").withColumn("_p", _csv_struct(F.col("text"), width))
    data = data.withColumn("_fields", F.array(*[F.col(f"_p._c{i}") for i in range(width)]))
    data = data.withColumn("_values", F.transform("positions", lambda at: F.get("_fields", at - 1)))
    out = [F.col("line_id"), F.col("extract_file")]
    out += [typed_value(F.get("_values", i), name).alias(name) for i, name in enumerate(columns)]
    rows = data.select(*out, *(keep or []))
    reason = F.when(F.col("kind") == "short", F.lit("fewer fields than the header")).otherwise(
        F.lit("no header for this line")
    )
    quarantine = classified.filter(F.col("kind").isin("short", "orphan")).select(
        "line_id", "extract_file", "line_no", F.col("text").alias("line"), F.col("kind").alias("reason_code"), reason.alias("reason"), *(keep or [])
    )
    return ParsedExtract(rows=rows, quarantine=quarantine, columns=columns)


def parse_extract_lines(lines: DataFrame) -> ParsedExtract:
    """Parse raw lines by their file's header into typed flight rows plus a quarantine.

    Header lines (first or repeated), blank lines and lines with fewer fields than the header are
    not rows. Columns are named by the header in lower case; a trailing unnamed column is dropped.
    """
    headers = extract_headers(lines)
    columns, width = header_columns(headers)
    return parse_classified(classify_lines(lines, headers, columns), columns, width)


# Zero-based field positions read from a comma-split extract line (quotes ignored), by output name.
POSITIONAL_FIELDS = {
    "dep_delay": 23,
    "arr_delay": 28,
    "flights": 36,
    "carrier_delay": 38,
    "weather_delay": 39,
    "nas_delay": 40,
    "security_delay": 41,
}


def _number(raw: Column) -> Column:
    d = raw.try_cast(T.DoubleType())
    return F.when(~F.isnan(d), d)


def positional_extract_fields(
    lines: DataFrame, header_token: str = "ARR_DELAY_NEW", min_fields: int = 23
) -> DataFrame:
    """Split every line on each comma, quotes ignored, and pick fields by position.

    Lines containing ``header_token`` are dropped, trailing commas removed, and lines with
    ``min_fields`` or fewer fields dropped. A field past the end of a line is null.
    """
    parts = F.split(F.regexp_replace(F.col("line"), ",+$", ""), ",", -1)
    kept = drop_short_rows(drop_header_rows(lines, header_token), min_fields)
    kept = kept.select("line_id", parts.alias("_p"))
    return kept.select(
        "line_id",
        F.get("_p", 1).alias("month"),
        trim_key(F.get("_p", 3)).alias("carrier"),
        trim_key(F.get("_p", 12)).alias("state"),
        *[_number(F.get("_p", i)).alias(name) for name, i in POSITIONAL_FIELDS.items()],
    )


def read_positional_csv(spark, path: str, fields: dict[str, int], header_token: str | None = None, min_fields: int = 0) -> DataFrame:
    """Read text files and pick comma-split fields by zero-based position (quotes ignored).

    ``fields`` maps output names to positions; lines holding ``header_token`` and lines with
    ``min_fields`` or fewer fields (trailing commas not counted) are dropped. A position past the
    end of a line gives null. Values stay text.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    if header_token:
        lines = drop_header_rows(lines, header_token)
    if min_fields:
        lines = drop_short_rows(lines, min_fields)
    parts = F.split(F.regexp_replace(F.col("line"), ",+$", ""), ",", -1)
    return lines.select(parts.alias("_p")).select(*[F.get("_p", i).alias(name) for name, i in fields.items()])


# Reference SQL (DuckDB dialect): the positional split, stated on the raw lines.

POSITIONAL_EXTRACT_FIELDS_SQL = r"""
WITH kept AS (
  SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS p
  FROM extract_lines WHERE NOT contains(line, 'ARR_DELAY_NEW')
),
n AS (
  SELECT line_id, p,
         TRY_CAST(p[24] AS DOUBLE) AS f23, TRY_CAST(p[29] AS DOUBLE) AS f28, TRY_CAST(p[37] AS DOUBLE) AS f36,
         TRY_CAST(p[39] AS DOUBLE) AS f38, TRY_CAST(p[40] AS DOUBLE) AS f39, TRY_CAST(p[41] AS DOUBLE) AS f40,
         TRY_CAST(p[42] AS DOUBLE) AS f41
  FROM kept WHERE len(p) > 23
)
SELECT line_id, p[2] AS month,
       regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
       regexp_replace(p[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state,
       CASE WHEN NOT isnan(f23) THEN f23 END AS dep_delay, CASE WHEN NOT isnan(f28) THEN f28 END AS arr_delay,
       CASE WHEN NOT isnan(f36) THEN f36 END AS flights, CASE WHEN NOT isnan(f38) THEN f38 END AS carrier_delay,
       CASE WHEN NOT isnan(f39) THEN f39 END AS weather_delay, CASE WHEN NOT isnan(f40) THEN f40 END AS nas_delay,
       CASE WHEN NOT isnan(f41) THEN f41 END AS security_delay
FROM n
"""
