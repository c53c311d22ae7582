"""The cleaned, attributed flight table, stored as Parquet partitioned by year and month.

The build keeps the flights that carry a cause breakdown, normalises dates and clocks, drops the
columns that are empty after that filter, and writes one partition per (year, month). Reports over
a period then read only that period's files (partition pruning), and a newly delivered month is
loaded by replacing its partition alone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import schema as S
from tarmac.functions import clock_text, flight_date, scheduled_departure
from tarmac.operators.cleaning import drop_empty_columns, drop_unattributed, rename_day
from tarmac.sources.tables import conform

PARTITION_COLUMNS = ["year", "month"]
CLOCK_TEXT_COLUMNS = ["dep_time", "crs_arr_time", "arr_time"]


def with_flight_date(df: DataFrame) -> DataFrame:
    return df.withColumn("date", flight_date("year", "month", "day"))


def with_scheduled_departure(df: DataFrame) -> DataFrame:
    return df.withColumn("crs_dep_time", scheduled_departure("date", "crs_dep_time"))


def with_clock_times(df: DataFrame, columns: list[str] = CLOCK_TEXT_COLUMNS) -> DataFrame:
    return df.withColumns({c: clock_text(c) for c in columns})


def clean_flights(df: DataFrame, attributed_only: bool = True) -> DataFrame:
    """The whole row-level preparation, as chained transforms over conformed flight rows.

    With ``attributed_only`` (the default) rows without a carrier delay are dropped and the
    columns left empty by that filter are removed, so every month has one schema.
    """
    out = conform(df, S.FLIGHTS)
    if attributed_only:
        out = out.transform(drop_unattributed)
    out = (
        out.transform(rename_day)
        .transform(with_flight_date)
        .transform(with_scheduled_departure)
        .transform(with_clock_times)
    )
    if attributed_only:
        out = drop_empty_columns(out, S.EMPTY_AFTER_ATTRIBUTION)
    declared = [f.name for f in S.FLIGHT_TABLE.fields]
    extra = [c for c in out.columns if c not in declared]
    return out.select(*[c for c in declared if c in out.columns], *extra)


def ensure_apart(source: str, target: str) -> None:
    a, b = source.rstrip("/") + "/", target.rstrip("/") + "/"
    if a.startswith(b) or b.startswith(a):
        raise ValueError(f"input {source} and output {target} must not contain each other")


def write_flight_table(df: DataFrame, target: str) -> None:
    """Replace the whole stored table with ``df`` (static overwrite: stale months vanish), a few files for each month."""
    (
        df.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(target)
    )


def write_by_period(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Store rows one folder per (year, month), replacing only the periods present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .format(fmt)
        .save(target)
    )


def read_flight_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The stored table with its columns in declared order (partition columns put back in place).

    A table without rows can only be read with its ``schema``.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    declared = [f.name for f in S.FLIGHT_TABLE.fields]
    extra = [c for c in df.columns if c not in declared]
    return df.select(*[c for c in declared if c in df.columns], *extra)


def build_flight_table(spark: SparkSession, source: str, target: str, attributed_only: bool = True) -> DataFrame:
    """Read the delivered flight rows at ``source`` (Parquet), clean them and store them at
    ``target`` partitioned by year and month. Re-running over the same input rewrites the same
    table. Returns the stored table."""
    ensure_apart(source, target)
    cleaned = clean_flights(spark.read.parquet(source), attributed_only=attributed_only)
    write_flight_table(cleaned, target)
    return read_flight_table(spark, target, cleaned.schema)


def partition_path(target: str, year: int, month: int) -> str:
    return f"{target.rstrip('/')}/year={int(year)}/month={int(month)}"


def latest_period(flights: DataFrame) -> tuple[int, int]:
    """The greatest (year, month) present: one aggregate, a single row to the driver."""
    row = flights.agg(F.max(F.struct("year", "month")).alias("p")).first()
    if row is None or row["p"] is None:
        raise ValueError("no rows to take a period from")
    return int(row["p"]["year"]), int(row["p"]["month"])


def load_month_extract(
    spark: SparkSession, delivered: DataFrame, target: str, year: int | None = None, month: int | None = None
) -> DataFrame:
    """Add or replace one (year, month) of the stored table from newly delivered rows.

    The month's cleaned rows overwrite exactly that partition's folder; other partitions are
    not touched. Output files are committed only when the write job succeeds, so a load that
    stops part-way leaves nothing a reader sees as data, and loading again gives the same table.
    The load is recorded in the table's ``_loads`` log. Returns the stored rows of the month.
    """
    if year is None or month is None:
        year, month = latest_period(delivered)
    rows = delivered.filter((F.col("year") == year) & (F.col("month") == month))
    cleaned = clean_flights(rows).drop(*PARTITION_COLUMNS)
    observation = Observation("month_load")
    cleaned = cleaned.observe(observation, F.count(F.lit(1)).alias("rows"))
    cleaned.write.mode("overwrite").parquet(partition_path(target, year, month))
    loaded = observation.get.get("rows", 0)
    log = spark.createDataFrame(
        [(int(year), int(month), int(loaded), datetime.now(timezone.utc))],
        "year int, month int, rows bigint, loaded_at timestamp",
    )
    log.coalesce(1).write.mode("overwrite").parquet(f"{target.rstrip('/')}/_loads/period={int(year)}-{int(month):02d}")
    stored = read_flight_table(spark, target)
    return stored.filter((F.col("year") == year) & (F.col("month") == month))


def load_log(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target.rstrip('/')}/_loads")


# Reference SQL (DuckDB dialect): the stored table as the build defines it, row for row.

_CLOCK_SQL = (
    "CASE WHEN {c} >= 0 AND {c} <= 2400 AND {c} - floor({c} / 100) * 100 < 60 "
    "THEN printf('%02d:%02d:00', CAST(floor({c} / 100) AS INTEGER) % 24, CAST(floor({c} - floor({c} / 100) * 100) AS INTEGER)) END"
)

BUILD_FLIGHT_TABLE_SQL = r"""
WITH a AS (
  SELECT *, CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day_of_month), '%Y-%m-%d') AS DATE) AS d
  FROM ontime_flights WHERE carrier_delay IS NOT NULL
)
SELECT flight_id, year, month, day_of_week, day_of_month AS day, d AS date,
       op_unique_carrier, op_carrier_airline_id, op_carrier, tail_num, op_carrier_fl_num,
       origin_airport_id, origin, origin_city_name, origin_state_abr, origin_state_nm,
       dest_airport_id, dest, dest_city_name, dest_state_abr, dest_state_nm,
       CASE WHEN d IS NOT NULL AND crs_dep_time >= 0 AND crs_dep_time <= 2400 AND crs_dep_time % 100 < 60
            THEN CAST(d AS TIMESTAMP) + to_minutes(CAST((crs_dep_time // 100) * 60 + crs_dep_time % 100 AS BIGINT)) END AS crs_dep_time,
       """ + _CLOCK_SQL.format(c="dep_time") + r""" AS dep_time,
       dep_delay, dep_delay_new, dep_del15,
       """ + _CLOCK_SQL.format(c="crs_arr_time") + r""" AS crs_arr_time,
       """ + _CLOCK_SQL.format(c="arr_time") + r""" AS arr_time,
       arr_delay, arr_delay_new, arr_del15, cancelled, diverted, crs_elapsed_time, actual_elapsed_time,
       air_time, flights, distance, distance_group, carrier_delay, weather_delay, nas_delay, security_delay,
       late_aircraft_delay, div_airport_landings, extract_file, loaded_at
FROM a
"""

LOAD_MONTH_EXTRACT_SQL = (
    "SELECT * FROM (" + BUILD_FLIGHT_TABLE_SQL + ") AS built "
    "WHERE (year, month) = (SELECT (year, month) FROM ontime_flights ORDER BY year DESC, month DESC LIMIT 1)"
)
