"""The monthly delay report as it stood after each month of deliveries, and every figure that changed.

A flight counts for a report from the load month of its first delivery. If a later load month revises it, its old
figures leave their report and its new ones enter theirs. These changes are stored per load month; the corrections and the current
report are their running totals. So adding a load month reads its own flights' earlier versions and the small
table of changes, and adding it again replaces its own changes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import trim_key, utc_date
from tarmac.operators.reports import LATE_MINUTES
from tarmac.plans.current import LOAD_YEAR, add_versions, latest_per_flight, read_versions

REPORT = ["year", "month", "carrier", "airport"]
FIGURES = ["arr_flights", "arr_del15", "arr_delay"]


def _load_month():
    return F.trunc(utc_date("loaded_at"), "month").alias("load_month")


def monthly_changes(versions: DataFrame, since: date | None = None) -> DataFrame:
    """What each load month adds to the figures of every report it touches, from ``since`` on."""
    late = F.coalesce(F.col("arr_delay") >= LATE_MINUTES, F.lit(False))
    figures = F.struct(
        "year", "month", trim_key("op_unique_carrier").alias("carrier"), F.col("origin").alias("airport"),
        F.lit(1.0).alias("arr_flights"), late.cast("double").alias("arr_del15"), F.when(late, F.col("arr_delay")).otherwise(0.0).alias("arr_delay"),
    )
    told = versions.select("flight_id", "loaded_at", _load_month(), figures.alias("now"))
    if since is not None:
        touched = told.where(F.col("load_month") >= since)
        told = touched.unionByName(told.where(F.col("load_month") < since).join(touched.select("flight_id"), "flight_id", "left_semi"))
    # Both steps go through a flight's versions in order, so these are brought together once.
    last = latest_per_flight(told.repartition("flight_id"), key="load_month", within=["flight_id"])
    before = F.lag("now").over(Window.partitionBy("flight_id").orderBy("load_month"))
    steps = last.withColumn("before", before)
    if since is not None:
        steps = steps.where(F.col("load_month") >= since)
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("of")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("of")))
    changes = steps.select("load_month", F.inline(sides)).where("of is not null").select("load_month", "sign", "of.*")
    return changes.groupBy("load_month", *REPORT).agg(*[F.sum(F.col("sign") * F.col(f)).alias(f) for f in FIGURES])


def corrections(changes: DataFrame) -> DataFrame:
    """One row per load month and report with a changed figure: the new figures and the number of the revision."""
    order = Window.partitionBy(*REPORT).orderBy("load_month")
    changed = changes.where(" or ".join(f"{f} != 0" for f in FIGURES))
    totals = [F.sum(f).over(order).alias(f) for f in FIGURES]
    return changed.select("load_month", *REPORT, F.row_number().over(order).alias("revision"), *totals)


def current_report(changes: DataFrame) -> DataFrame:
    """The figures after the last load month, for every report that has flights."""
    return changes.groupBy(*REPORT).agg(*[F.sum(f).alias(f) for f in FIGURES]).where("arr_flights > 0")


def add_deliveries(spark: SparkSession, batch: DataFrame, folder: str) -> DataFrame:
    """Bring the stored report and corrections under ``folder`` up to date with ``batch``; returns the corrections.

    ``batch`` holds whole load months or parts of them, in any order; months after it are worked out again. A batch
    added twice changes nothing. The current report is the table ``report``.
    """
    add_versions(spark, batch, f"{folder}/versions")
    since = batch.agg(F.min(_load_month())).first()[0]
    changes = monthly_changes(read_versions(spark, f"{folder}/versions").drop(LOAD_YEAR), since)
    # Every month with deliveries has rows here, so all months from ``since`` on are replaced.
    changes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_month").parquet(f"{folder}/changes")
    stored = spark.read.schema(changes.schema).parquet(f"{folder}/changes")
    listed = corrections(stored)
    listed.write.mode("overwrite").parquet(f"{folder}/corrections")
    current_report(stored).write.mode("overwrite").parquet(f"{folder}/report")
    return spark.read.schema(listed.schema).parquet(f"{folder}/corrections")


# Reference SQL (DuckDB dialect): the whole report as of every load month, each compared with the one before.

REPORT_CORRECTIONS_SQL = r"""
WITH v AS (
  SELECT DISTINCT flight_id, loaded_at, CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) AS load_month, year, month,
         regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier, origin AS airport, arr_delay
  FROM ontime_flights
),
m AS (SELECT load_month, row_number() OVER (ORDER BY load_month) AS n FROM (SELECT DISTINCT load_month FROM v)),
known AS (
  SELECT m.n, v.* EXCLUDE (load_month) FROM m JOIN v ON v.load_month <= m.load_month
  QUALIFY row_number() OVER (PARTITION BY m.n, flight_id ORDER BY loaded_at DESC) = 1
),
report AS (
  SELECT n, year, month, carrier, airport, CAST(count(*) AS DOUBLE) AS arr_flights,
         CAST(count(*) FILTER (WHERE arr_delay >= 15) AS DOUBLE) AS arr_del15,
         coalesce(sum(arr_delay) FILTER (WHERE arr_delay >= 15), 0) AS arr_delay
  FROM known GROUP BY ALL
),
compared AS (
  SELECT coalesce(a.n, b.n + 1) AS n, coalesce(a.year, b.year) AS year, coalesce(a.month, b.month) AS month,
         coalesce(a.carrier, b.carrier) AS carrier, coalesce(a.airport, b.airport) AS airport,
         coalesce(a.arr_flights, 0) AS arr_flights, coalesce(a.arr_del15, 0) AS arr_del15, coalesce(a.arr_delay, 0) AS arr_delay,
         coalesce(b.arr_flights, 0) AS f, coalesce(b.arr_del15, 0) AS l, coalesce(b.arr_delay, 0) AS d
  FROM report a FULL JOIN report b
    ON a.n = b.n + 1 AND a.year = b.year AND a.month = b.month AND a.carrier = b.carrier AND a.airport = b.airport
)
SELECT load_month, year, month, carrier, airport,
       CAST(row_number() OVER (PARTITION BY year, month, carrier, airport ORDER BY load_month) AS INTEGER) AS revision,
       arr_flights, arr_del15, arr_delay
FROM compared JOIN m USING (n)
WHERE arr_flights <> f OR arr_del15 <> l OR arr_delay <> d
"""
