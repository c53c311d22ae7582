"""Warnings of departures whose aircraft comes in too late to be turned around, kept up to date as records arrive.

Each micro-batch adds its records to the stored versions of all flights and works out the warnings again for the aircraft
it concerns: those that its flights are flown with, and those that they were flown with in earlier deliveries. An
aircraft's warnings are the ones of the last batch that concerned it, so a later delivery can withdraw a warning. All
output of a batch overwrites a folder named after it, so a batch that is replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import flight_date, hhmm_valid
from tarmac.operators.reports import LATE_MINUTES
from tarmac.plans.current import add_versions, latest_per_flight, path_exists, read_versions
from tarmac.streaming.running import flight_stream, run_to_completion

_WARNINGS = "arriving_flight_id long, departing_flight_id long, tail_num string, airport_id int, ground_minutes double"


def planned_minutes(flights: DataFrame) -> DataFrame:
    """What turnarounds are found from, with the minutes that each flight is planned to depart and arrive at.

    They are null if the flight is cancelled or has an invalid date or clock.
    """
    date = flight_date("year", "month", "day_of_month")
    to_minute = lambda clock: F.unix_date(date) * F.lit(1440) + F.col(clock) - F.floor(F.col(clock) / 100) * 40
    next_day = F.when(F.col("crs_arr_time") < F.col("crs_dep_time"), 1440).otherwise(0)
    flown = (F.col("cancelled") == 0) & hhmm_valid("crs_dep_time") & hhmm_valid("crs_arr_time")
    return flights.select(
        "flight_id", "loaded_at", "tail_num", "origin_airport_id", "dest_airport_id", "arr_delay",
        F.when(flown, to_minute("crs_dep_time")).alias("departs"), F.when(flown, to_minute("crs_arr_time") + next_day).alias("arrives"),
    )


def turnarounds_at_risk(current: DataFrame, longest: int = 180, needed: int = 30) -> DataFrame:
    """Turnarounds of at most ``longest`` planned minutes with under ``needed`` minutes left after a late arrival.

    Pass one record per flight, with its ``planned_minutes``. Arrivals meet departures by aircraft, airport and a time slot
    as long as the longest turnaround, so only flights within two slots are compared.
    """
    flown = current.where("tail_num is not null and departs is not null")
    width = longest + 1
    arrivals = flown.where(F.col("arr_delay") >= LATE_MINUTES).select(
        F.col("flight_id").alias("arriving_flight_id"), "tail_num", F.col("dest_airport_id").alias("airport_id"), "arrives", "arr_delay"
    )
    slot = F.floor(F.col("arrives") / width)
    arrivals = arrivals.withColumn("slot", F.explode(F.array(slot, slot + 1)))
    departures = flown.select(
        F.col("flight_id").alias("departing_flight_id"), "tail_num", F.col("origin_airport_id").alias("airport_id"), "departs"
    ).withColumn("slot", F.floor(F.col("departs") / width))
    planned = F.col("departs") - F.col("arrives")
    left = (planned - F.col("arr_delay")).cast("double")
    pairs = arrivals.join(departures, ["tail_num", "airport_id", "slot"])
    at_risk = pairs.where(planned.between(0, longest) & (left < needed) & (F.col("arriving_flight_id") != F.col("departing_flight_id")))
    return at_risk.select("arriving_flight_id", "departing_flight_id", "tail_num", "airport_id", left.alias("ground_minutes"))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str) -> None:
    """Add one micro-batch of flight records and renew the warnings of the aircraft it concerns."""
    add_versions(spark, batch, f"{folder}/versions")
    versions = planned_minutes(read_versions(spark, f"{folder}/versions"))
    concerned = versions.join(batch.select("flight_id"), "flight_id", "left_semi").where("tail_num is not null").select("tail_num").distinct()
    concerned.write.mode("overwrite").parquet(f"{folder}/aircraft/batch={batch_id}")
    aircraft = spark.read.schema("tail_num string").parquet(f"{folder}/aircraft/batch={batch_id}")
    # Flights that any delivery gives to these aircraft, each with all of its versions.
    flights = versions.join(aircraft, "tail_num", "left_semi").select("flight_id")
    current = latest_per_flight(versions.join(flights, "flight_id", "left_semi")).join(aircraft, "tail_num", "left_semi")
    # Arrivals and departures are both taken from these flights.
    current = current.persist(StorageLevel.DISK_ONLY)
    turnarounds_at_risk(current).write.mode("overwrite").parquet(f"{folder}/warnings/batch={batch_id}")
    current.unpersist()


def read_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """The warnings in force: for each aircraft those of the last batch that concerned it."""
    if not path_exists(spark, f"{folder}/warnings"):
        return spark.createDataFrame([], _WARNINGS)
    last = spark.read.schema("tail_num string, batch long").parquet(f"{folder}/aircraft").groupBy("tail_num").agg(F.max("batch").alias("batch"))
    found = spark.read.schema(f"{_WARNINGS}, batch long").parquet(f"{folder}/warnings")
    return found.join(last, ["tail_num", "batch"], "left_semi").select("arriving_flight_id", "departing_flight_id", "tail_num", "airport_id", "ground_minutes")


def run_turnaround_warnings(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the warnings under ``folder`` up to date with the flight records at ``source``; returns those in force."""
    stream = flight_stream(spark, source, max_files_per_trigger)
    run_to_completion(stream, lambda batch, batch_id: process_batch(batch.sparkSession, batch, batch_id, folder), f"{folder}/checkpoint", "append")
    return read_warnings(spark, folder)


# Reference SQL (DuckDB dialect) over the delivered flight records.

TURNAROUNDS_AT_RISK_SQL = r"""
WITH cur AS (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS date FROM ontime_flights
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC) = 1
),
f AS (
  SELECT *, CAST(date AS TIMESTAMP) + to_minutes(crs_dep_time // 100 * 60 + crs_dep_time % 100) AS departs,
         CAST(date AS TIMESTAMP) + to_minutes(crs_arr_time // 100 * 60 + crs_arr_time % 100 + CASE WHEN crs_arr_time < crs_dep_time THEN 1440 ELSE 0 END) AS arrives
  FROM cur
  WHERE cancelled = 0 AND tail_num IS NOT NULL AND date IS NOT NULL
    AND crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60 AND crs_arr_time BETWEEN 0 AND 2400 AND crs_arr_time % 100 < 60
)
SELECT a.flight_id AS arriving_flight_id, b.flight_id AS departing_flight_id, a.tail_num, a.dest_airport_id AS airport_id,
       date_diff('minute', a.arrives, b.departs) - a.arr_delay AS ground_minutes
FROM f a JOIN f b ON a.tail_num = b.tail_num AND a.dest_airport_id = b.origin_airport_id AND a.flight_id <> b.flight_id
WHERE a.arr_delay >= 15 AND date_diff('minute', a.arrives, b.departs) BETWEEN 0 AND 180
  AND date_diff('minute', a.arrives, b.departs) - a.arr_delay < 30
"""
