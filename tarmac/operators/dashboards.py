"""Tables behind the punctuality dashboards: delays by airport, state, route, time and carrier.

Definitions here are tarmac's own and stated in each function. "Late" means
a delay of at least ``late`` (15) minutes. Rates leave out rows whose delay is null. Measures
that need different rows share one scan by conditioning both numerator and denominator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import flight_date, iso_weekday, scheduled_hour, trim_key
from tarmac.operators.delays import conditional_ratio
from tarmac.operators.lookups import with_airport_names, with_carrier_names

LATE_MINUTES = 15


def _carrier() -> Column:
    return trim_key("op_unique_carrier").alias("carrier")


def _delay_by_origin(df: DataFrame, airports: DataFrame, column: str) -> DataFrame:
    per = df.groupBy("origin_airport_id").agg(
        F.count(column).alias("flights"), F.sum(column).alias("total_delay")
    )
    per = per.withColumn("mean_delay", F.try_divide(F.col("total_delay"), F.col("flights")))
    named = with_airport_names(per, airports)
    return named.select("origin_airport_id", "origin_name", "flights", "total_delay", "mean_delay")


def dep_delay_by_origin(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Count, total and mean departure delay per origin airport, with the airport's name."""
    return _delay_by_origin(df, airports, "dep_delay")


def arr_delay_by_origin(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Count, total and mean arrival delay per origin airport, with the airport's name."""
    return _delay_by_origin(df, airports, "arr_delay")


def delay_by_state_and_airport(df: DataFrame) -> DataFrame:
    """Flights and mean delays per (state, airport), per state and overall, in one rollup."""
    rolled = df.rollup(F.col("origin_state_nm").alias("state"), "origin_airport_id").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("flights"),
        F.avg("dep_delay").alias("mean_dep"),
        F.avg("arr_delay").alias("mean_arr"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "state", "origin_airport_id", "flights", "mean_dep", "mean_arr")


def usually_delayed_routes(df: DataFrame, min_flights: int = 5, min_rate: float = 0.5, late: float = LATE_MINUTES) -> DataFrame:
    """(carrier, origin, destination) groups with enough arrivals and a high late rate."""
    per = df.groupBy(_carrier(), "origin_airport_id", "dest_airport_id").agg(
        F.count("arr_delay").alias("arrivals"),
        F.count_if(F.col("arr_delay") >= late).alias("late"),
    )
    per = per.withColumn("late_rate", F.try_divide(F.col("late"), F.col("arrivals")))
    return per.filter((F.col("arrivals") >= min_flights) & (F.col("late_rate") >= min_rate))


# Grouping-set bit patterns: grouping_id() marks every column left out of the set with a 1 bit.
_GRAINS = [("year", 0b0111), ("month", 0b1011), ("weekday", 0b1101), ("hour", 0b1110)]


def temporal_variability(df: DataFrame) -> DataFrame:
    """Departure delay count, mean and sample deviation by year, month, weekday and hour.

    One grouping-sets aggregate: the rows are scanned once and partially aggregated per grain.
    """
    base = df.select(
        "year",
        "month",
        iso_weekday(flight_date("year", "month", "day_of_month")).alias("weekday"),
        scheduled_hour("crs_dep_time").alias("hour"),
        "dep_delay",
    )
    grouped = base.groupingSets([["year"], ["month"], ["weekday"], ["hour"]], "year", "month", "weekday", "hour").agg(
        F.grouping_id().alias("_gid"),
        F.count("dep_delay").alias("flights"),
        F.avg("dep_delay").alias("mean_delay"),
        F.stddev_samp("dep_delay").alias("sd_delay"),
    )
    grain = F.lit(None).cast("string")
    bucket = F.lit(None).cast("int")
    for name, gid in reversed(_GRAINS):
        grain = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(grain)
        bucket = F.when(F.col("_gid") == gid, F.col(name).cast("int")).otherwise(bucket)
    return grouped.select(grain.alias("grain"), bucket.alias("bucket"), "flights", "mean_delay", "sd_delay")


def best_carriers(df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Carriers ranked by mean arrival delay (lowest first), with the departure mean and name."""
    arr_ok = F.col("arr_delay").isNotNull() & F.col("flights").isNotNull()
    dep_ok = F.col("dep_delay").isNotNull() & F.col("flights").isNotNull()
    per = df.groupBy(_carrier()).agg(
        conditional_ratio("arr_delay", "flights", arr_ok).alias("arr_mean"),
        conditional_ratio("dep_delay", "flights", dep_ok).alias("dep_mean"),
    )
    # One row per carrier: the window without a partition key sees only the carriers.
    ranked = per.withColumn("rank", F.rank().over(Window.orderBy(F.col("arr_mean").asc_nulls_last())))
    named = with_carrier_names(ranked, carriers, name="name")
    return named.select(F.col("rank").cast("int"), "carrier", "name", "arr_mean", "dep_mean")


def carrier_vs_nas(df: DataFrame, cap: float = 60) -> DataFrame:
    """Carrier-caused against air-system minutes per carrier for flights under ``cap``."""
    counted = df.filter(F.col("arr_delay").isNotNull() & (F.col("arr_delay") < F.lit(cap)))
    has_w = F.col("flights").isNotNull()
    per = counted.groupBy(_carrier()).agg(
        conditional_ratio("carrier_delay", "flights", F.col("carrier_delay").isNotNull() & has_w).alias("carrier_mean"),
        conditional_ratio("nas_delay", "flights", F.col("nas_delay").isNotNull() & has_w).alias("nas_mean"),
    )
    return per.withColumn("difference", F.col("carrier_mean") - F.col("nas_mean"))


def _late_rates(late: float) -> list[Column]:
    arr_known = F.col("arr_delay").isNotNull()
    is_late = F.col("arr_delay") >= late
    late_dep = F.col("dep_delay") >= late
    return [
        F.count(F.lit(1)).alias("flights"),
        F.try_divide(F.count_if(is_late), F.count_if(arr_known)).alias("p_late"),
        F.try_divide(F.count_if(late_dep & is_late), F.count_if(late_dep & arr_known)).alias("p_late_after_late_dep"),
    ]


def delay_probability_heatmap(df: DataFrame, late: float = LATE_MINUTES) -> DataFrame:
    """Late-arrival chance by ISO weekday and scheduled hour, overall and after a late departure."""
    weekday = iso_weekday(flight_date("year", "month", "day_of_month")).alias("weekday")
    hour = scheduled_hour("crs_dep_time").alias("hour")
    return df.groupBy(weekday, hour).agg(*_late_rates(late))


def delay_probability_by_state(df: DataFrame, late: float = LATE_MINUTES) -> DataFrame:
    """Late-arrival chance per origin state, overall and after a late departure."""
    return df.groupBy(F.col("origin_state_nm").alias("state")).agg(*_late_rates(late))


def airtime_by_distance_group(df: DataFrame) -> DataFrame:
    """Mean air time and its population correlation with distance, per group and overall."""
    rows = df.filter(F.col("air_time").isNotNull() & F.col("distance").isNotNull())
    rolled = rows.rollup("distance_group").agg(
        F.grouping_id().alias("level"),
        F.count(F.lit(1)).alias("flights"),
        F.avg("air_time").alias("mean_air_time"),
        F.try_divide(
            F.covar_pop("air_time", "distance"), F.stddev_pop("air_time") * F.stddev_pop("distance")
        ).alias("correlation"),
    )
    return rolled.select(F.col("level").cast("int"), "distance_group", "flights", "mean_air_time", "correlation")


def delay_forecast_by_carrier(df: DataFrame, horizon: int = 3, base_year: int = 2010) -> DataFrame:
    """Least-squares line through each carrier's monthly mean arrival delay, ``horizon`` months on.

    Two aggregates: a mean per (carrier, month index), then the fit per carrier over those means.
    """
    t = (F.lit(12) * (F.col("year") - F.lit(base_year)) + F.col("month") - F.lit(1)).cast("int")
    monthly = (
        df.filter(F.col("arr_delay").isNotNull())
        .groupBy(_carrier(), t.alias("t"))
        .agg(F.avg("arr_delay").alias("m"))
    )
    fit = monthly.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("_points"),
        F.max("t").alias("_last"),
        F.regr_slope("m", "t").alias("slope"),
        F.regr_intercept("m", "t").alias("intercept"),
    ).filter(F.col("_points") >= 2)
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    future_t = F.col("_last") + F.col("step")
    return steps.select(
        "carrier",
        F.col("step").cast("int"),
        (F.lit(base_year) + F.floor(future_t / 12)).cast("int").alias("year"),
        (F.pmod(future_t, F.lit(12)) + 1).cast("int").alias("month"),
        (F.col("intercept") + F.col("slope") * future_t).alias("predicted"),
        "slope",
        "intercept",
    )


# Reference SQL (DuckDB dialect) over the raw tables, stating each table independently of Spark.

DEP_DELAY_BY_ORIGIN_SQL = r"""
WITH a AS (SELECT code, max(description) AS description FROM airport_codes GROUP BY code),
per AS (
  SELECT origin_airport_id, CAST(count(dep_delay) AS BIGINT) AS flights, sum(dep_delay) AS total_delay
  FROM ontime_flights GROUP BY 1
)
SELECT per.origin_airport_id, coalesce(a.description, CAST(per.origin_airport_id AS VARCHAR)) AS origin_name,
       flights, total_delay, total_delay / nullif(flights, 0) AS mean_delay
FROM per LEFT JOIN a ON a.code = per.origin_airport_id
"""

ARR_DELAY_BY_ORIGIN_SQL = r"""
WITH a AS (SELECT code, max(description) AS description FROM airport_codes GROUP BY code),
per AS (
  SELECT origin_airport_id, CAST(count(arr_delay) AS BIGINT) AS flights, sum(arr_delay) AS total_delay
  FROM ontime_flights GROUP BY 1
)
SELECT per.origin_airport_id, coalesce(a.description, CAST(per.origin_airport_id AS VARCHAR)) AS origin_name,
       flights, total_delay, total_delay / nullif(flights, 0) AS mean_delay
FROM per LEFT JOIN a ON a.code = per.origin_airport_id
"""

DELAY_BY_STATE_AND_AIRPORT_SQL = r"""
SELECT CAST(CASE grouping(origin_state_nm, origin_airport_id) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       origin_state_nm AS state, origin_airport_id, CAST(count(*) AS BIGINT) AS flights,
       avg(dep_delay) AS mean_dep, avg(arr_delay) AS mean_arr
FROM ontime_flights
GROUP BY ROLLUP (origin_state_nm, origin_airport_id)
"""

USUALLY_DELAYED_ROUTES_SQL = r"""
SELECT * FROM (
  SELECT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
         origin_airport_id, dest_airport_id,
         CAST(count(arr_delay) AS BIGINT) AS arrivals,
         CAST(count(*) FILTER (WHERE arr_delay >= 15) AS BIGINT) AS late,
         count(*) FILTER (WHERE arr_delay >= 15) / nullif(count(arr_delay), 0) AS late_rate
  FROM ontime_flights GROUP BY 1, 2, 3
) WHERE arrivals >= 5 AND late_rate >= 0.5
"""

TEMPORAL_VARIABILITY_SQL = r"""
WITH base AS (
  SELECT year, month, dep_delay,
         CAST(isodow(try_strptime(printf('%04d-%02d-%02d', year, month, day_of_month), '%Y-%m-%d')) AS INTEGER) AS weekday,
         CASE WHEN crs_dep_time >= 0 AND crs_dep_time <= 2400 AND crs_dep_time % 100 < 60
              THEN CAST((crs_dep_time // 100) % 24 AS INTEGER) END AS hour
  FROM ontime_flights
)
SELECT 'year' AS grain, year AS bucket, CAST(count(dep_delay) AS BIGINT) AS flights, avg(dep_delay) AS mean_delay, stddev_samp(dep_delay) AS sd_delay FROM base GROUP BY year
UNION ALL SELECT 'month', month, CAST(count(dep_delay) AS BIGINT), avg(dep_delay), stddev_samp(dep_delay) FROM base GROUP BY month
UNION ALL SELECT 'weekday', weekday, CAST(count(dep_delay) AS BIGINT), avg(dep_delay), stddev_samp(dep_delay) FROM base GROUP BY weekday
UNION ALL SELECT 'hour', hour, CAST(count(dep_delay) AS BIGINT), avg(dep_delay), stddev_samp(dep_delay) FROM base GROUP BY hour
"""

BEST_CARRIERS_SQL = r"""
WITH per AS (
  SELECT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
         sum(arr_delay) FILTER (WHERE arr_delay IS NOT NULL AND flights IS NOT NULL)
           / nullif(sum(flights) FILTER (WHERE arr_delay IS NOT NULL AND flights IS NOT NULL), 0) AS arr_mean,
         sum(dep_delay) FILTER (WHERE dep_delay IS NOT NULL AND flights IS NOT NULL)
           / nullif(sum(flights) FILTER (WHERE dep_delay IS NOT NULL AND flights IS NOT NULL), 0) AS dep_mean
  FROM ontime_flights GROUP BY 1
),
c AS (SELECT code, max(description) AS description FROM carrier_codes GROUP BY code)
SELECT CAST(rank() OVER (ORDER BY arr_mean ASC NULLS LAST) AS INTEGER) AS rank, carrier,
       coalesce(c.description, carrier) AS name, arr_mean, dep_mean
FROM per LEFT JOIN c ON c.code = per.carrier
"""

CARRIER_VS_NAS_SQL = r"""
SELECT carrier, carrier_mean, nas_mean, carrier_mean - nas_mean AS difference FROM (
  SELECT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
         sum(carrier_delay) FILTER (WHERE carrier_delay IS NOT NULL AND flights IS NOT NULL)
           / nullif(sum(flights) FILTER (WHERE carrier_delay IS NOT NULL AND flights IS NOT NULL), 0) AS carrier_mean,
         sum(nas_delay) FILTER (WHERE nas_delay IS NOT NULL AND flights IS NOT NULL)
           / nullif(sum(flights) FILTER (WHERE nas_delay IS NOT NULL AND flights IS NOT NULL), 0) AS nas_mean
  FROM ontime_flights WHERE arr_delay IS NOT NULL AND arr_delay < 60 GROUP BY 1
)
"""

DELAY_PROBABILITY_HEATMAP_SQL = r"""
SELECT CAST(isodow(try_strptime(printf('%04d-%02d-%02d', year, month, day_of_month), '%Y-%m-%d')) AS INTEGER) AS weekday,
       CASE WHEN crs_dep_time >= 0 AND crs_dep_time <= 2400 AND crs_dep_time % 100 < 60
            THEN CAST((crs_dep_time // 100) % 24 AS INTEGER) END AS hour,
       CAST(count(*) AS BIGINT) AS flights,
       count(*) FILTER (WHERE arr_delay >= 15) / nullif(count(arr_delay), 0) AS p_late,
       count(*) FILTER (WHERE dep_delay >= 15 AND arr_delay >= 15)
         / nullif(count(arr_delay) FILTER (WHERE dep_delay >= 15), 0) AS p_late_after_late_dep
FROM ontime_flights GROUP BY 1, 2
"""

DELAY_PROBABILITY_BY_STATE_SQL = r"""
SELECT origin_state_nm AS state, CAST(count(*) AS BIGINT) AS flights,
       count(*) FILTER (WHERE arr_delay >= 15) / nullif(count(arr_delay), 0) AS p_late,
       count(*) FILTER (WHERE dep_delay >= 15 AND arr_delay >= 15)
         / nullif(count(arr_delay) FILTER (WHERE dep_delay >= 15), 0) AS p_late_after_late_dep
FROM ontime_flights GROUP BY 1
"""

AIRTIME_BY_DISTANCE_GROUP_SQL = r"""
SELECT CAST(grouping(distance_group) AS INTEGER) AS level, distance_group, CAST(count(*) AS BIGINT) AS flights,
       avg(air_time) AS mean_air_time,
       covar_pop(air_time, distance) / nullif(stddev_pop(air_time) * stddev_pop(distance), 0) AS correlation
FROM ontime_flights WHERE air_time IS NOT NULL AND distance IS NOT NULL
GROUP BY ROLLUP (distance_group)
"""

DELAY_FORECAST_BY_CARRIER_SQL = r"""
WITH monthly AS (
  SELECT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
         12 * (year - 2010) + month - 1 AS t, avg(arr_delay) AS m
  FROM ontime_flights WHERE arr_delay IS NOT NULL GROUP BY 1, 2
),
fit AS (
  SELECT carrier, count(*) AS points, max(t) AS last_t, regr_slope(m, t) AS slope, regr_intercept(m, t) AS intercept
  FROM monthly GROUP BY carrier HAVING count(*) >= 2
)
SELECT carrier, CAST(step AS INTEGER) AS step,
       CAST(2010 + (last_t + step) // 12 AS INTEGER) AS year, CAST((last_t + step) % 12 + 1 AS INTEGER) AS month,
       intercept + slope * (last_t + step) AS predicted, slope, intercept
FROM fit CROSS JOIN range(1, 4) AS steps(step)
"""
