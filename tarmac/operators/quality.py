"""Data quality: rule checks with a quarantine, misfiled deliveries and report reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import flight_date, hhmm_valid, trim_key

CLOCKS = ["crs_dep_time", "dep_time", "crs_arr_time", "arr_time"]
CAUSE_MINUTES = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]

# Rule names, in the order violations are listed.
RULES = [
    "bad_month",
    "bad_date",
    "bad_clock",
    "cause_sum",
    "causes_missing",
    "unknown_airport",
    "unknown_carrier",
    "padded_carrier",
]


def _rule(name: str, violated: Column, detail: Column) -> Column:
    return F.when(F.coalesce(violated, F.lit(False)), F.struct(F.lit(name).alias("rule"), detail.alias("detail")))


def annotate_violations(flights: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add ``violations``: an array of (rule, detail) structs, empty for a clean row.

    The lookups join map-side (broadcast after a size check), so flight rows are not shuffled.
    """
    airport_ids = airports.select(F.col("code").alias("_airport")).distinct()
    carrier_ids = carriers.select(F.col("code").alias("_carrier_code")).distinct()
    df = flights.withColumn("_trimmed", trim_key("op_unique_carrier"))
    df = df.join(airport_ids, df["origin_airport_id"] == airport_ids["_airport"], "left")
    df = df.join(carrier_ids, df["_trimmed"] == carrier_ids["_carrier_code"], "left")

    bad_clocks = F.array_compact(
        F.array(*[F.when(F.col(c).isNotNull() & ~hhmm_valid(c), F.lit(c)) for c in CLOCKS])
    )
    cause_total = None
    for c in CAUSE_MINUTES:
        cause_total = F.col(c) if cause_total is None else cause_total + F.col(c)
    all_causes = F.lit(True)
    for c in CAUSE_MINUTES:
        all_causes = all_causes & F.col(c).isNotNull()

    checks = [
        _rule("bad_month", ~F.col("month").between(1, 12) | F.col("month").isNull(), F.concat(F.lit("month="), F.col("month").cast("string"))),
        _rule(
            "bad_date",
            flight_date("year", "month", "day_of_month").isNull(),
            F.concat_ws("-", F.col("year").cast("string"), F.col("month").cast("string"), F.col("day_of_month").cast("string")),
        ),
        _rule("bad_clock", F.size(bad_clocks) > 0, F.array_join(bad_clocks, ",")),
        _rule(
            "cause_sum",
            # A breakdown with no arrival delay to add up to counts as differing.
            all_causes & ~cause_total.eqNullSafe(F.col("arr_delay")),
            F.format_string("causes=%s arr_delay=%s", cause_total.cast("string"), F.col("arr_delay").cast("string")),
        ),
        _rule(
            "causes_missing",
            (F.col("arr_delay") >= 15)
            & ~F.col("cancelled").eqNullSafe(1.0)
            & ~F.col("diverted").eqNullSafe(1.0)
            & F.col("carrier_delay").isNull(),
            F.concat(F.lit("arr_delay="), F.col("arr_delay").cast("string")),
        ),
        _rule("unknown_airport", F.col("_airport").isNull(), F.col("origin_airport_id").cast("string")),
        _rule("unknown_carrier", F.col("_carrier_code").isNull(), F.col("_trimmed")),
        _rule("padded_carrier", F.col("op_unique_carrier") != F.col("_trimmed"), F.to_json(F.array(F.col("op_unique_carrier")))),
    ]
    return df.withColumn("violations", F.array_compact(F.array(*checks))).drop("_airport", "_carrier_code", "_trimmed")


def validate_flight_rows(flights: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """One row per (flight row, violated rule); rows that pass give nothing."""
    annotated = annotate_violations(flights, airports, carriers)
    return annotated.select("flight_id", "loaded_at", F.inline("violations"))


def clean_rows(flights: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """The rows that break no rule, with their columns unchanged."""
    annotated = annotate_violations(flights, airports, carriers)
    return annotated.filter(F.size("violations") == 0).drop("violations")


# Lower-case English month names as extract file names spell them, January first.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

_EXTRACT_NAME = r"^([0-9]{4})/([a-z]+)_([0-9]{4})\.csv$"


def extract_file_period(column: str = "extract_file") -> tuple[Column, Column, Column]:
    """(folder_year, file_year, file_month) of ``FOLDER/monthname_YEAR.csv``; nulls otherwise."""
    pairs = []
    for number, name in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(name), F.lit(number)]
    c = F.col(column)
    month = F.try_element_at(F.create_map(*pairs), F.regexp_extract(c, _EXTRACT_NAME, 2))
    ok = c.rlike(_EXTRACT_NAME) & month.isNotNull()
    folder_year = F.when(ok, F.regexp_extract(c, _EXTRACT_NAME, 1).cast("int"))
    file_year = F.when(ok, F.regexp_extract(c, _EXTRACT_NAME, 3).cast("int"))
    return folder_year, file_year, F.when(ok, month).cast("int")


def late_and_misfiled_rows(flights: DataFrame) -> DataFrame:
    """Rows delivered in another period's extract or filed under another year's folder."""
    folder_year, file_year, file_month = extract_file_period()
    df = flights.select(
        "flight_id",
        "loaded_at",
        "year",
        "month",
        "extract_file",
        folder_year.alias("folder_year"),
        file_year.alias("file_year"),
        file_month.alias("file_month"),
    )
    months_late = (F.lit(12) * (F.col("file_year") - F.col("year")) + F.col("file_month") - F.col("month")).cast("int")
    df = df.withColumn("months_late", months_late)
    listed = (
        F.col("months_late").isNull()
        | (F.col("months_late") != 0)
        | ~F.col("folder_year").eqNullSafe(F.col("file_year"))
    )
    return df.filter(listed)


def summary_flight_reconciliation(flights: DataFrame, summary: DataFrame, late: float = 15) -> DataFrame:
    """Monthly (carrier, airport) counts from the flight rows against the delay reports.

    Both sides are aggregated before the full outer join, so only per-key rows are shuffled.
    """
    keys = ["year", "month", "carrier", "airport"]
    from_flights = flights.groupBy(
        "year", "month", trim_key("op_unique_carrier").alias("carrier"), F.col("origin").alias("airport")
    ).agg(F.count(F.lit(1)).alias("flight_rows"), F.count_if(F.col("arr_delay") >= late).alias("flight_late"))
    from_reports = summary.groupBy("year", "month", trim_key("carrier").alias("carrier"), "airport").agg(
        F.sum("arr_flights").alias("report_flights"), F.sum("arr_del15").alias("report_late")
    )
    joined = from_flights.join(from_reports, keys, "full")
    return joined.select(
        *keys,
        F.coalesce(F.col("flight_rows"), F.lit(0)).cast("bigint").alias("flight_rows"),
        F.coalesce(F.col("flight_late"), F.lit(0)).cast("bigint").alias("flight_late"),
        "report_flights",
        "report_late",
    ).withColumn("difference", F.col("flight_rows") - F.col("report_flights"))


# Reference SQL (DuckDB dialect) over the raw tables, stating each result independently of Spark.

LATE_AND_MISFILED_ROWS_SQL = r"""
WITH parsed AS (
  SELECT flight_id, loaded_at, year, month, extract_file,
         regexp_matches(extract_file, '^([0-9]{4})/([a-z]+)_([0-9]{4})\.csv$') AS shaped,
         CASE regexp_extract(extract_file, '^([0-9]{4})/([a-z]+)_([0-9]{4})\.csv$', 2)
           WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4
           WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8
           WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12
         END AS m
  FROM ontime_flights
),
periods AS (
  SELECT flight_id, loaded_at, year, month, extract_file,
         CASE WHEN shaped AND m IS NOT NULL THEN CAST(regexp_extract(extract_file, '^([0-9]{4})/', 1) AS INTEGER) END AS folder_year,
         CASE WHEN shaped AND m IS NOT NULL THEN CAST(regexp_extract(extract_file, '_([0-9]{4})\.csv$', 1) AS INTEGER) END AS file_year,
         CASE WHEN shaped THEN CAST(m AS INTEGER) END AS file_month
  FROM parsed
)
SELECT *, CAST(12 * (file_year - year) + file_month - month AS INTEGER) AS months_late
FROM periods
WHERE months_late IS NULL OR months_late <> 0 OR folder_year IS DISTINCT FROM file_year
"""

SUMMARY_FLIGHT_RECONCILIATION_SQL = r"""
WITH f AS (
  SELECT year, month, regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
         origin AS airport, count(*) AS flight_rows, count(*) FILTER (WHERE arr_delay >= 15) AS flight_late
  FROM ontime_flights GROUP BY 1, 2, 3, 4
),
r AS (
  SELECT year, month, regexp_replace(carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier, airport,
         sum(arr_flights) AS report_flights, sum(arr_del15) AS report_late
  FROM delay_summary GROUP BY 1, 2, 3, 4
)
SELECT coalesce(f.year, r.year) AS year, coalesce(f.month, r.month) AS month,
       coalesce(f.carrier, r.carrier) AS carrier, coalesce(f.airport, r.airport) AS airport,
       CAST(coalesce(f.flight_rows, 0) AS BIGINT) AS flight_rows, CAST(coalesce(f.flight_late, 0) AS BIGINT) AS flight_late,
       r.report_flights, r.report_late, coalesce(f.flight_rows, 0) - r.report_flights AS difference
FROM f FULL OUTER JOIN r
  ON f.year = r.year AND f.month = r.month AND f.carrier = r.carrier AND f.airport = r.airport
"""
