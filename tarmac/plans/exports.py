"""Exports: round-trippable CSV and the per-cause bins of flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac import schema as S
from tarmac.operators.causes import with_cause
from tarmac.sources.csv_io import read_csv, write_csv


def export_flights_csv(spark: SparkSession, flights: DataFrame, folder: str) -> DataFrame:
    """Write the rows (repeats included) as header-bearing CSV into a new ``folder`` and read
    them back with the declared flight schema; the result equals the input as a multiset."""
    write_csv(flights, folder, mode="errorifexists")
    return read_csv(spark, folder, S.FLIGHTS)


def split_by_delay_cause(spark: SparkSession, flights: DataFrame, folder: str) -> tuple[DataFrame, dict]:
    """Copy each whole row into one folder per cause with positive minutes (``cause=<name>``).

    The written bins are returned with their sizes, which the files state without their rows being read.
    """
    binned = with_cause(flights)
    binned.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("cause").parquet(folder)
    stored = spark.read.schema(binned.schema).parquet(folder)
    counts = {cause: 0 for cause, _ in S.CAUSES} | {r["cause"]: r["count"] for r in stored.groupBy("cause").count().collect()}
    return stored, counts


# Reference SQL (DuckDB dialect): what the exports hold.

EXPORT_FLIGHTS_CSV_SQL = r"""
SELECT * FROM ontime_flights
"""

SPLIT_BY_DELAY_CAUSE_SQL = r"""
WITH f AS (
  SELECT * FROM ontime_flights
  WHERE carrier_delay IS NOT NULL AND weather_delay IS NOT NULL AND nas_delay IS NOT NULL AND security_delay IS NOT NULL
)
SELECT 'carrier' AS cause, flight_id, year, month, op_unique_carrier, carrier_delay, weather_delay, nas_delay, security_delay FROM f WHERE carrier_delay > 0
UNION ALL SELECT 'weather', flight_id, year, month, op_unique_carrier, carrier_delay, weather_delay, nas_delay, security_delay FROM f WHERE weather_delay > 0
UNION ALL SELECT 'nas', flight_id, year, month, op_unique_carrier, carrier_delay, weather_delay, nas_delay, security_delay FROM f WHERE nas_delay > 0
UNION ALL SELECT 'security', flight_id, year, month, op_unique_carrier, carrier_delay, weather_delay, nas_delay, security_delay FROM f WHERE security_delay > 0
"""
