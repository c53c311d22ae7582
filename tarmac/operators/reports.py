"""Further punctuality reports: cancellations, airports, routes, yearly trends and fits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import hhmm_valid, trim_key
from tarmac.operators.lookups import with_airport_names

LATE_MINUTES = 15


def _carrier() -> Column:
    return trim_key("op_unique_carrier").alias("carrier")


def cancellations_by_reason(df: DataFrame) -> DataFrame:
    """Cancelled rows per (carrier, reason) and their share of all the carrier's rows.

    One aggregate keyed by (carrier, cancelled?, reason) gives both the cancelled counts and, summed
    over the carrier's few groups, its total; the flight rows are scanned and shuffled once.
    """
    is_cancelled = F.col("cancelled") == 1
    per = df.groupBy(
        _carrier(),
        F.coalesce(is_cancelled, F.lit(False)).alias("_cancelled"),
        F.when(is_cancelled, F.col("cancellation_code")).alias("reason"),
    ).agg(F.count(F.lit(1)).alias("_rows"))
    carrier_rows = F.sum("_rows").over(Window.partitionBy("carrier"))
    return (
        per.withColumn("_all", carrier_rows)
        .filter(F.col("_cancelled"))
        .select("carrier", "reason", F.col("_rows").alias("cancellations"), (F.col("_rows") / F.col("_all")).alias("rate"))
    )


def top_cancelling_carrier_by_month(df: DataFrame) -> DataFrame:
    """The carrier with most cancelled rows per (year, month); ties go to the smaller code."""
    per = (
        df.filter(F.col("cancelled") == 1)
        .groupBy("year", "month", _carrier())
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = per.groupBy("year", "month").agg(
        F.min_by(F.struct("carrier", "n"), F.struct((-F.col("n")).alias("neg"), F.col("carrier"))).alias("top"),
        F.sum("n").alias("_total"),
    )
    return best.select(
        "year",
        "month",
        F.col("top.carrier").alias("carrier"),
        F.col("top.n").alias("cancellations"),
        (F.col("top.n") / F.col("_total")).alias("share"),
    )


def busiest_airports(df: DataFrame, airports: DataFrame, k: int = 20, late: float = LATE_MINUTES) -> DataFrame:
    """The ``k`` origin airports with most departures, with their late-departure share."""
    per = df.groupBy("origin_airport_id").agg(
        F.count(F.lit(1)).alias("departures"),
        F.try_divide(F.count_if(F.col("dep_delay") >= late), F.count("dep_delay")).alias("late_share"),
    )
    top = per.orderBy(F.col("departures").desc(), F.col("origin_airport_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("departures").desc(), F.col("origin_airport_id").asc()))
    )
    named = with_airport_names(ranked, airports)
    return named.select(F.col("rank").cast("int"), "origin_airport_id", "origin_name", "departures", "late_share")


def route_delay_stats(df: DataFrame) -> DataFrame:
    """Flights, cancellations, mean delays and distance for every (origin, destination) pair."""
    return df.groupBy("origin_airport_id", "dest_airport_id").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled"),
        F.avg("dep_delay").alias("mean_dep"),
        F.avg("arr_delay").alias("mean_arr"),
        F.max("distance").alias("distance"),
    )


def carrier_late_rate_by_year(df: DataFrame, late: float = LATE_MINUTES) -> DataFrame:
    """Yearly late-arrival rate per carrier and its change from the previous year with data."""
    per = (
        df.filter(F.col("arr_delay").isNotNull())
        .groupBy(_carrier(), "year")
        .agg((F.count_if(F.col("arr_delay") >= late) / F.count(F.lit(1))).alias("late_rate"))
    )
    previous = F.lag("late_rate").over(Window.partitionBy("carrier").orderBy("year"))
    return per.withColumn("change", F.col("late_rate") - previous)


def arr_vs_dep_delay_fit(df: DataFrame) -> DataFrame:
    """Least-squares line of arrival on departure delay per carrier, with r squared."""
    rows = df.filter(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
    per = rows.groupBy(_carrier()).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("arr_delay", "dep_delay").alias("_slope"),
        F.regr_intercept("arr_delay", "dep_delay").alias("_intercept"),
        F.covar_pop("arr_delay", "dep_delay").alias("_cov"),
        F.var_pop("dep_delay").alias("_vx"),
        F.var_pop("arr_delay").alias("_vy"),
    )
    varies = (F.col("_vx") > 0) & (F.col("_vy") > 0)
    r2 = F.col("_cov") * F.col("_cov") / (F.col("_vx") * F.col("_vy"))
    return per.select(
        "carrier",
        "n",
        F.when(varies, F.col("_slope")).alias("slope"),
        F.when(varies, F.col("_intercept")).alias("intercept"),
        F.when(varies, r2).alias("r2"),
    )


# Delay causes as the monthly reports split late minutes, with their minute columns.
SUMMARY_CAUSES = [
    ("carrier", "carrier_delay"),
    ("weather", "weather_delay"),
    ("nas", "nas_delay"),
    ("security", "security_delay"),
    ("late_aircraft", "late_aircraft_delay"),
]


def summary_cause_minutes_by_carrier(summary: DataFrame) -> DataFrame:
    """Each carrier's reported late minutes per cause and that cause's share of the five."""
    complete = F.lit(True)
    for _, column in SUMMARY_CAUSES:
        complete = complete & F.col(column).isNotNull()
    per = summary.filter(complete).groupBy(trim_key("carrier").alias("carrier")).agg(
        *[F.sum(column).alias(f"_m_{cause}") for cause, column in SUMMARY_CAUSES]
    )
    total = None
    for cause, _ in SUMMARY_CAUSES:
        total = F.col(f"_m_{cause}") if total is None else total + F.col(f"_m_{cause}")
    cells = F.array(
        *[F.struct(F.lit(cause).alias("cause"), F.col(f"_m_{cause}").alias("minutes")) for cause, _ in SUMMARY_CAUSES]
    )
    long = per.select("carrier", total.alias("_total"), F.inline(cells))
    return long.select("carrier", "cause", "minutes", F.try_divide(F.col("minutes"), F.col("_total")).alias("share"))


def aircraft_rotation_ripple(current: DataFrame) -> DataFrame:
    """Each leg of an aircraft's day with the previous leg's flight and arrival delay.

    ``current`` holds one row per flight. A tail's day is a handful of legs, so the window
    partitions by (tail, date) spread evenly over the cluster.
    """
    legs = current.filter(F.col("tail_num").isNotNull() & hhmm_valid("crs_dep_time"))
    day = Window.partitionBy("tail_num", "year", "month", "day_of_month").orderBy("crs_dep_time", "flight_id")
    return legs.select(
        "flight_id",
        "tail_num",
        F.row_number().over(day).cast("int").alias("leg"),
        F.lag("flight_id").over(day).alias("prev_flight_id"),
        F.lag("arr_delay").over(day).alias("prev_arr_delay"),
        "dep_delay",
    )


def approx_airports_per_carrier(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct origins and destinations per carrier (exact carrier set)."""
    return df.groupBy(_carrier()).agg(
        F.approx_count_distinct("origin_airport_id", rsd).alias("origins"),
        F.approx_count_distinct("dest_airport_id", rsd).alias("dests"),
    )


def approx_delay_quantiles_by_carrier(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th departure-delay percentiles per carrier (exact count)."""
    qs = F.percentile_approx("dep_delay", [0.5, 0.9, 0.99], accuracy)
    per = df.filter(F.col("dep_delay").isNotNull()).groupBy(_carrier()).agg(
        F.count(F.lit(1)).alias("flights"), qs.alias("_q")
    )
    return per.select(
        "carrier", "flights", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


# Reference SQL (DuckDB dialect) over the raw tables, stating each report independently of Spark.

CANCELLATIONS_BY_REASON_SQL = r"""
WITH f AS (
  SELECT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier, *
  FROM ontime_flights
),
totals AS (SELECT carrier, count(*) AS all_rows FROM f GROUP BY carrier)
SELECT f.carrier, cancellation_code AS reason, CAST(count(*) AS BIGINT) AS cancellations,
       count(*) / any_value(totals.all_rows) AS rate
FROM f JOIN totals ON totals.carrier = f.carrier
WHERE cancelled = 1
GROUP BY f.carrier, cancellation_code
"""

TOP_CANCELLING_CARRIER_BY_MONTH_SQL = r"""
WITH per AS (
  SELECT year, month, regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
         count(*) AS n
  FROM ontime_flights WHERE cancelled = 1 GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY n DESC, carrier) AS r,
         sum(n) OVER (PARTITION BY year, month) AS total
  FROM per
)
SELECT year, month, carrier, CAST(n AS BIGINT) AS cancellations, n / total AS share FROM ranked WHERE r = 1
"""

BUSIEST_AIRPORTS_SQL = r"""
WITH a AS (SELECT code, max(description) AS description FROM airport_codes GROUP BY code),
per AS (
  SELECT origin_airport_id, CAST(count(*) AS BIGINT) AS departures,
         count(*) FILTER (WHERE dep_delay >= 15) / nullif(count(dep_delay), 0) AS late_share
  FROM ontime_flights GROUP BY 1
),
ranked AS (SELECT *, row_number() OVER (ORDER BY departures DESC, origin_airport_id) AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS rank, ranked.origin_airport_id,
       coalesce(a.description, CAST(ranked.origin_airport_id AS VARCHAR)) AS origin_name, departures, late_share
FROM ranked LEFT JOIN a ON a.code = ranked.origin_airport_id
WHERE rank <= 20
"""

ROUTE_DELAY_STATS_SQL = r"""
SELECT origin_airport_id, dest_airport_id, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS cancelled,
       avg(dep_delay) AS mean_dep, avg(arr_delay) AS mean_arr, max(distance) AS distance
FROM ontime_flights GROUP BY 1, 2
"""

CARRIER_LATE_RATE_BY_YEAR_SQL = r"""
WITH per AS (
  SELECT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier, year,
         count(*) FILTER (WHERE arr_delay >= 15) / count(*) AS late_rate
  FROM ontime_flights WHERE arr_delay IS NOT NULL GROUP BY 1, 2
)
SELECT carrier, year, late_rate, late_rate - lag(late_rate) OVER (PARTITION BY carrier ORDER BY year) AS change
FROM per
"""

ARR_VS_DEP_DELAY_FIT_SQL = r"""
SELECT carrier, n,
       CASE WHEN vx > 0 AND vy > 0 THEN slope END AS slope,
       CASE WHEN vx > 0 AND vy > 0 THEN intercept END AS intercept,
       CASE WHEN vx > 0 AND vy > 0 THEN cov * cov / (vx * vy) END AS r2
FROM (
  SELECT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
         CAST(count(*) AS BIGINT) AS n, regr_slope(arr_delay, dep_delay) AS slope,
         regr_intercept(arr_delay, dep_delay) AS intercept, covar_pop(arr_delay, dep_delay) AS cov,
         var_pop(dep_delay) AS vx, var_pop(arr_delay) AS vy
  FROM ontime_flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL GROUP BY 1
)
"""

SUMMARY_CAUSE_MINUTES_BY_CARRIER_SQL = r"""
WITH per AS (
  SELECT regexp_replace(carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
         sum(carrier_delay) AS c1, sum(weather_delay) AS c2, sum(nas_delay) AS c3,
         sum(security_delay) AS c4, sum(late_aircraft_delay) AS c5
  FROM delay_summary
  WHERE carrier_delay IS NOT NULL AND weather_delay IS NOT NULL AND nas_delay IS NOT NULL
    AND security_delay IS NOT NULL AND late_aircraft_delay IS NOT NULL
  GROUP BY 1
),
long AS (
  SELECT carrier, 'carrier' AS cause, c1 AS minutes, c1 + c2 + c3 + c4 + c5 AS total FROM per
  UNION ALL SELECT carrier, 'weather', c2, c1 + c2 + c3 + c4 + c5 FROM per
  UNION ALL SELECT carrier, 'nas', c3, c1 + c2 + c3 + c4 + c5 FROM per
  UNION ALL SELECT carrier, 'security', c4, c1 + c2 + c3 + c4 + c5 FROM per
  UNION ALL SELECT carrier, 'late_aircraft', c5, c1 + c2 + c3 + c4 + c5 FROM per
)
SELECT carrier, cause, minutes, minutes / nullif(total, 0) AS share FROM long
"""

AIRCRAFT_ROTATION_RIPPLE_SQL = r"""
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC) AS rn FROM ontime_flights
  ) WHERE rn = 1
),
legs AS (
  SELECT * FROM cur
  WHERE tail_num IS NOT NULL AND crs_dep_time >= 0 AND crs_dep_time <= 2400 AND crs_dep_time % 100 < 60
)
SELECT flight_id, tail_num,
       CAST(row_number() OVER w AS INTEGER) AS leg,
       lag(flight_id) OVER w AS prev_flight_id, lag(arr_delay) OVER w AS prev_arr_delay, dep_delay
FROM legs
WINDOW w AS (PARTITION BY tail_num, year, month, day_of_month ORDER BY crs_dep_time, flight_id)
"""


def on_time_rate_by_carrier_month(current: DataFrame, late: float = LATE_MINUTES) -> DataFrame:
    """Monthly punctuality per carrier over current flight records (one row per flight).

    flights = records; arrivals = records with an arrival delay; on_time = arrivals less than
    ``late`` minutes late; on_time_pct = 100 * on_time / arrivals; cancelled and cancel_pct likewise
    over all records.
    """
    per = current.groupBy(_carrier(), "year", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("arr_delay").alias("arrivals"),
        F.count_if(F.col("arr_delay") < late).alias("on_time"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled"),
    )
    return per.select(
        "carrier",
        "year",
        "month",
        "flights",
        "arrivals",
        "on_time",
        F.try_divide(F.col("on_time") * F.lit(100.0), F.col("arrivals")).alias("on_time_pct"),
        "cancelled",
        (F.col("cancelled") * F.lit(100.0) / F.col("flights")).alias("cancel_pct"),
    )


def cause_minutes_by_carrier(current: DataFrame) -> DataFrame:
    """Each carrier's late minutes per cause, from flight records with all five causes reported,
    and that cause's share of the five (to set beside the monthly reports' split)."""
    complete = F.lit(True)
    for _, column in SUMMARY_CAUSES:
        complete = complete & F.col(column).isNotNull()
    per = current.filter(complete).groupBy(_carrier()).agg(
        *[F.sum(column).alias(f"_m_{cause}") for cause, column in SUMMARY_CAUSES]
    )
    total = None
    for cause, _ in SUMMARY_CAUSES:
        total = F.col(f"_m_{cause}") if total is None else total + F.col(f"_m_{cause}")
    cells = F.array(
        *[F.struct(F.lit(cause).alias("cause"), F.col(f"_m_{cause}").alias("minutes")) for cause, _ in SUMMARY_CAUSES]
    )
    long = per.select("carrier", total.alias("_total"), F.inline(cells))
    return long.select("carrier", "cause", "minutes", F.try_divide(F.col("minutes"), F.col("_total")).alias("share"))


ON_TIME_RATE_BY_CARRIER_MONTH_SQL = r"""
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC) AS rn FROM ontime_flights
  ) WHERE rn = 1
)
SELECT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier, year, month,
       CAST(count(*) AS BIGINT) AS flights, CAST(count(arr_delay) AS BIGINT) AS arrivals,
       CAST(count(*) FILTER (WHERE arr_delay < 15) AS BIGINT) AS on_time,
       100.0 * count(*) FILTER (WHERE arr_delay < 15) / nullif(count(arr_delay), 0) AS on_time_pct,
       CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS cancelled,
       100.0 * count(*) FILTER (WHERE cancelled = 1) / count(*) AS cancel_pct
FROM cur GROUP BY 1, 2, 3
"""

CAUSE_MINUTES_BY_CARRIER_SQL = r"""
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC) AS rn FROM ontime_flights
  ) WHERE rn = 1
),
per AS (
  SELECT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
         sum(carrier_delay) AS c1, sum(weather_delay) AS c2, sum(nas_delay) AS c3,
         sum(security_delay) AS c4, sum(late_aircraft_delay) AS c5
  FROM cur
  WHERE carrier_delay IS NOT NULL AND weather_delay IS NOT NULL AND nas_delay IS NOT NULL
    AND security_delay IS NOT NULL AND late_aircraft_delay IS NOT NULL
  GROUP BY 1
),
long AS (
  SELECT carrier, 'carrier' AS cause, c1 AS minutes, c1 + c2 + c3 + c4 + c5 AS total FROM per
  UNION ALL SELECT carrier, 'weather', c2, c1 + c2 + c3 + c4 + c5 FROM per
  UNION ALL SELECT carrier, 'nas', c3, c1 + c2 + c3 + c4 + c5 FROM per
  UNION ALL SELECT carrier, 'security', c4, c1 + c2 + c3 + c4 + c5 FROM per
  UNION ALL SELECT carrier, 'late_aircraft', c5, c1 + c2 + c3 + c4 + c5 FROM per
)
SELECT carrier, cause, minutes, minutes / nullif(total, 0) AS share FROM long
"""


def cancellation_rate_by_month_and_reason(df: DataFrame) -> DataFrame:
    """Cancelled rows per calendar-month label and reason, all years pooled, with their share of
    the month's rows. One aggregate keyed by (month, cancelled?, reason); month totals are summed
    over those few aggregated rows."""
    from tarmac.functions import month_label

    is_cancelled = F.col("cancelled") == 1
    per = df.groupBy(
        month_label("month").alias("month"),
        F.coalesce(is_cancelled, F.lit(False)).alias("_cancelled"),
        F.when(is_cancelled, F.col("cancellation_code")).alias("reason"),
    ).agg(F.count(F.lit(1)).alias("_rows"))
    month_rows = F.sum("_rows").over(Window.partitionBy("month"))
    return (
        per.withColumn("_all", month_rows)
        .filter(F.col("_cancelled"))
        .select("month", "reason", F.col("_rows").alias("cancellations"), (F.col("_rows") / F.col("_all")).alias("rate"))
    )


CANCELLATION_RATE_BY_MONTH_AND_REASON_SQL = r"""
WITH f AS (
  SELECT CASE month WHEN 1 THEN 'JAN' WHEN 2 THEN 'FEB' WHEN 3 THEN 'MAR' WHEN 4 THEN 'APR'
                    WHEN 5 THEN 'MAY' WHEN 6 THEN 'JUN' WHEN 7 THEN 'JUL' WHEN 8 THEN 'AUG'
                    WHEN 9 THEN 'SEP' WHEN 10 THEN 'OCT' WHEN 11 THEN 'NOV' WHEN 12 THEN 'DEC'
                    ELSE 'invalid' END AS label, *
  FROM ontime_flights
),
totals AS (SELECT label, count(*) AS all_rows FROM f GROUP BY label)
SELECT f.label AS month, cancellation_code AS reason, CAST(count(*) AS BIGINT) AS cancellations,
       count(*) / any_value(totals.all_rows) AS rate
FROM f JOIN totals ON totals.label = f.label
WHERE cancelled = 1
GROUP BY f.label, cancellation_code
"""
