"""Monthly delay reports, days on which an airport broke down, and broken onward connections.

All three describe current flights: pass one record per flight (``plans.current.latest_per_flight``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import flight_date, hhmm_valid, trim_key
from tarmac.operators.reports import LATE_MINUTES, SUMMARY_CAUSES


def delay_summary(current: DataFrame, late: float = LATE_MINUTES) -> DataFrame:
    """Flights, late flights, cancellations and delay minutes per month, carrier and origin airport.

    A late flight with all five cause minutes and a sum above 0 counts for each cause by the cause's
    share of its minutes, so that it adds 1 in total. Sums over no flights are 0.
    """
    is_late = F.col("arr_delay") >= late
    # Null if any cause is missing.
    minutes = sum((F.col(column) for _, column in SUMMARY_CAUSES), F.lit(0.0))
    explained = is_late & (minutes > 0)

    def total(value, when):
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0.0))

    def count(when):
        return F.count_if(when).cast("double")

    return current.groupBy("year", "month", trim_key("op_unique_carrier").alias("carrier"), F.col("origin").alias("airport")).agg(
        F.count("*").cast("double").alias("arr_flights"),
        count(is_late).alias("arr_del15"),
        *[total(F.col(column) / F.nullif(minutes, F.lit(0.0)), explained).alias(f"{cause}_ct") for cause, column in SUMMARY_CAUSES],
        count(F.col("cancelled") == 1).alias("arr_cancelled"),
        count(F.col("diverted") == 1).alias("arr_diverted"),
        total(F.col("arr_delay"), is_late).alias("arr_delay"),
        *[total(F.col(column), explained).alias(column) for _, column in SUMMARY_CAUSES],
    )


def airport_daily_disruption(current: DataFrame, late: float = LATE_MINUTES, days: int = 28) -> DataFrame:
    """Share of cancelled or late departures per origin airport and day, against its ``days`` days before.

    Flights without a valid date, and flown ones without a departure delay, are left out. The window runs
    over one row per airport and day.
    """
    cancelled = F.coalesce(F.col("cancelled") == 1, F.lit(False))
    counted = current.withColumn("date", flight_date("year", "month", "day_of_month")).where(
        F.col("date").isNotNull() & (cancelled | F.col("dep_delay").isNotNull())
    )
    daily = counted.groupBy("origin_airport_id", "date").agg(
        F.count("*").alias("flights"), F.count_if(cancelled | (F.col("dep_delay") >= late)).alias("disrupted")
    )
    before = Window.partitionBy("origin_airport_id").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    share = F.col("disrupted") / F.col("flights")
    usual = F.sum("disrupted").over(before) / F.sum("flights").over(before)
    return daily.withColumns({"share": share, "usual_share": usual}).withColumn("excess", F.col("share") - F.col("usual_share"))


def missed_connections(current: DataFrame, shortest: int = 30, longest: int = 180) -> DataFrame:
    """Planned onward connections per airport and carrier, and the share of them that was missed.

    A connection is an arrival and a later departure of one carrier at one airport, planned ``shortest`` to
    ``longest`` minutes apart, that does not lead back. It is missed if less than ``shortest`` minutes remained.
    Arrivals meet departures by carrier, airport and a time slot as long as the range of layovers, so that
    only flights within two slots of each other are compared, however many flights an airport has.
    """
    date = flight_date("year", "month", "day_of_month")
    to_minute = lambda clock: F.unix_date(date) * F.lit(1440) + F.col(clock) - F.floor(F.col(clock) / 100) * 40
    next_day = F.when(F.col("crs_arr_time") < F.col("crs_dep_time"), 1440).otherwise(0)
    width = longest - shortest + 1
    timed = current.where(date.isNotNull() & hhmm_valid("crs_dep_time") & hhmm_valid("crs_arr_time")).withColumn(
        "carrier", trim_key("op_unique_carrier")
    )
    arrivals = timed.where("arr_delay is not null").select(
        "carrier",
        F.col("dest_airport_id").alias("airport_id"),
        F.col("origin_airport_id").alias("came_from"),
        (to_minute("crs_arr_time") + next_day).alias("arrives"),
        "arr_delay",
    )
    first_slot = F.floor((F.col("arrives") + shortest) / width)
    arrivals = arrivals.withColumn("slot", F.explode(F.array(first_slot, first_slot + 1)))
    departures = timed.where("dep_delay is not null").select(
        "carrier",
        F.col("origin_airport_id").alias("airport_id"),
        F.col("dest_airport_id").alias("goes_to"),
        to_minute("crs_dep_time").alias("departs"),
        "dep_delay",
    )
    departures = departures.withColumn("slot", F.floor(F.col("departs") / width))
    layover = F.col("departs") - F.col("arrives")
    pairs = arrivals.join(departures, ["carrier", "airport_id", "slot"]).where(layover.between(shortest, longest) & (F.col("goes_to") != F.col("came_from")))
    missed = F.count_if(layover - F.col("arr_delay") + F.col("dep_delay") < shortest)
    per = pairs.groupBy("airport_id", "carrier").agg(F.count("*").alias("connections"), missed.alias("missed"))
    return per.withColumn("missed_share", F.col("missed") / F.col("connections"))


# Reference SQL (DuckDB dialect) over the delivered flight records.

_CURRENT = r"""
WITH cur AS (
  SELECT *, regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS code,
         TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS date
  FROM ontime_flights
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC) = 1
)"""

DELAY_SUMMARY_SQL = (
    _CURRENT
    + r""",
f AS (
  SELECT *, carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay AS m FROM cur
),
c AS (SELECT *, coalesce(arr_delay >= 15 AND m > 0, false) AS x FROM f)
SELECT year, month, code AS carrier, origin AS airport, CAST(count(*) AS DOUBLE) AS arr_flights,
       CAST(count(*) FILTER (WHERE arr_delay >= 15) AS DOUBLE) AS arr_del15,
       coalesce(sum(carrier_delay / m) FILTER (WHERE x), 0) AS carrier_ct,
       coalesce(sum(weather_delay / m) FILTER (WHERE x), 0) AS weather_ct,
       coalesce(sum(nas_delay / m) FILTER (WHERE x), 0) AS nas_ct,
       coalesce(sum(security_delay / m) FILTER (WHERE x), 0) AS security_ct,
       coalesce(sum(late_aircraft_delay / m) FILTER (WHERE x), 0) AS late_aircraft_ct,
       CAST(count(*) FILTER (WHERE cancelled = 1) AS DOUBLE) AS arr_cancelled,
       CAST(count(*) FILTER (WHERE diverted = 1) AS DOUBLE) AS arr_diverted,
       coalesce(sum(c.arr_delay) FILTER (WHERE c.arr_delay >= 15), 0) AS arr_delay,
       coalesce(sum(c.carrier_delay) FILTER (WHERE x), 0) AS carrier_delay,
       coalesce(sum(c.weather_delay) FILTER (WHERE x), 0) AS weather_delay,
       coalesce(sum(c.nas_delay) FILTER (WHERE x), 0) AS nas_delay,
       coalesce(sum(c.security_delay) FILTER (WHERE x), 0) AS security_delay,
       coalesce(sum(c.late_aircraft_delay) FILTER (WHERE x), 0) AS late_aircraft_delay
FROM c GROUP BY year, month, code, origin
"""
)

AIRPORT_DAILY_DISRUPTION_SQL = (
    _CURRENT
    + r""",
daily AS (
  SELECT origin_airport_id, date, count(*) AS flights, count(*) FILTER (WHERE cancelled = 1 OR dep_delay >= 15) AS disrupted
  FROM cur WHERE date IS NOT NULL AND (cancelled = 1 OR dep_delay IS NOT NULL) GROUP BY ALL
)
SELECT d.origin_airport_id, d.date, d.flights, d.disrupted, d.disrupted / d.flights AS share,
       sum(p.disrupted) / sum(p.flights) AS usual_share, share - usual_share AS excess
FROM daily d LEFT JOIN daily p ON p.origin_airport_id = d.origin_airport_id AND p.date BETWEEN d.date - 28 AND d.date - 1
GROUP BY d.origin_airport_id, d.date, d.flights, d.disrupted
"""
)

MISSED_CONNECTIONS_SQL = (
    _CURRENT
    + r""",
t AS (
  SELECT *, date_diff('day', DATE '2000-01-01', date) * 1440 AS day_minute,
         day_minute + crs_dep_time // 100 * 60 + crs_dep_time % 100 AS departs,
         day_minute + crs_arr_time // 100 * 60 + crs_arr_time % 100
           + CASE WHEN crs_arr_time < crs_dep_time THEN 1440 ELSE 0 END AS arrives
  FROM cur
  WHERE date IS NOT NULL AND crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
    AND crs_arr_time BETWEEN 0 AND 2400 AND crs_arr_time % 100 < 60
)
SELECT a.dest_airport_id AS airport_id, a.code AS carrier, count(*) AS connections,
       count(*) FILTER (WHERE b.departs - a.arrives - a.arr_delay + b.dep_delay < 30) AS missed,
       missed / connections AS missed_share
FROM t a JOIN t b ON b.code = a.code AND b.origin_airport_id = a.dest_airport_id
  AND b.departs BETWEEN a.arrives + 30 AND a.arrives + 180 AND b.dest_airport_id <> a.origin_airport_id
WHERE a.arr_delay IS NOT NULL AND b.dep_delay IS NOT NULL
GROUP BY 1, 2
"""
)
