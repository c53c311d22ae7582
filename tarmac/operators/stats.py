"""Descriptive statistics of departure and arrival delays per carrier, state and airport.

These describe the attributed flight records (those with a cause breakdown). Each statistic is one
``groupBy``; shares and positions are windows over the already-aggregated rows (one row per
carrier), never over flight rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import duration_label, trim_key
from tarmac.operators.lookups import known_carriers_only


def _carrier():
    return trim_key("op_unique_carrier").alias("carrier")


def delay_stats_columns(column: str = "dep_delay"):
    """min, max, non-null count and mean of one delay column."""
    return [
        F.min(column).alias("min_delay"),
        F.max(column).alias("max_delay"),
        F.count(column).alias("flights"),
        F.avg(column).alias("mean_delay"),
    ]


def dep_delay_stats(df: DataFrame, by=None) -> DataFrame:
    """Departure delay statistics per carrier (or per the given key columns)."""
    keys = by if by is not None else [_carrier()]
    return df.groupBy(*keys).agg(*delay_stats_columns("dep_delay"))


def sort_by_measure(df: DataFrame, measure: str, key: str, position: str = "position") -> DataFrame:
    """Number rows by ``measure`` ascending (nulls last), ties by ``key``.

    Meant for aggregated rows (one per carrier or per column): the window has no partition key.
    """
    w = Window.orderBy(F.col(measure).asc_nulls_last(), F.col(key).asc())
    return df.withColumn(position, F.row_number().over(w))


def dep_delay_stats_by_carrier(df: DataFrame) -> DataFrame:
    stats = dep_delay_stats(df)
    return sort_by_measure(stats, "flights", "carrier")


def dep_vs_arr_by_carrier(df: DataFrame) -> DataFrame:
    """Mean departure and mean arrival delay per carrier, each skipping only its own nulls."""
    return df.groupBy(_carrier()).agg(F.avg("dep_delay").alias("mean_dep"), F.avg("arr_delay").alias("mean_arr"))


def count_airports(df: DataFrame, column: str = "origin_airport_id") -> DataFrame:
    """Distinct origin airports; a null id counts as one more value."""
    return df.select(column).distinct().agg(F.count(F.lit(1)).alias("airports"))


def airports_per_carrier(df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Distinct origin airports per lookup carrier; 0 for carriers without flights."""
    flown = df.groupBy(_carrier()).agg(F.count_distinct("origin_airport_id").alias("airports"))
    codes = carriers.select(F.col("code").alias("carrier"))
    return codes.join(flown, "carrier", "left").select(
        "carrier", F.coalesce(F.col("airports"), F.lit(0)).cast("bigint").alias("airports")
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def distinct_carrier_codes(df: DataFrame) -> DataFrame:
    """Each carrier code as written (padding matters), its trimmed form and its row count."""
    return df.groupBy(F.col("op_unique_carrier").alias("raw_code")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_code", trim_key("raw_code").alias("carrier"), "rows"
    )


def _known_state_rows(df: DataFrame, carriers: DataFrame) -> DataFrame:
    base = df.filter(F.col("origin_state_nm").isNotNull()).select(
        F.col("origin_state_nm").alias("state"), _carrier(), "dep_delay"
    )
    return known_carriers_only(base, carriers)


def state_carrier_stats(df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Departure delay statistics per (origin state, lookup carrier) with flights."""
    return _known_state_rows(df, carriers).groupBy("state", "carrier").agg(*delay_stats_columns("dep_delay"))


def lookup_codes(carriers: DataFrame) -> list[str]:
    """The lookup's carrier codes in code point order (a fixed, small reference list)."""
    return [r["code"] for r in carriers.select("code").distinct().orderBy("code").collect()]


def state_carrier_matrix(df: DataFrame, carriers: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Mean departure delay: one row per origin state, one column per lookup carrier (by code)."""
    codes = lookup_codes(carriers) if codes is None else codes
    rows = df.filter(F.col("origin_state_nm").isNotNull()).select(
        F.col("origin_state_nm").alias("state"), _carrier(), "dep_delay"
    )
    matrix = rows.groupBy("state").pivot("carrier", codes).agg(F.avg("dep_delay"))
    # Pivot names columns after the values; rename positionally so any code text is safe.
    return matrix.toDF("state", *codes)


def state_carrier_grid(df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Every (observed state, lookup carrier) pair with its mean departure delay, null if none.

    Flights are averaged first; the pairs are as many as the result has rows.
    """
    rows = df.filter(F.col("origin_state_nm").isNotNull()).select(F.col("origin_state_nm").alias("state"), _carrier(), "dep_delay")
    means = rows.groupBy("state", "carrier").agg(F.avg("dep_delay").alias("mean_delay"))
    pairs = means.select("state").distinct().crossJoin(carriers.select(F.col("code").alias("carrier")).distinct())
    return pairs.join(means, ["state", "carrier"], "left")


def heatmap_slice(df: DataFrame, carriers: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` states of the matrix, carrier columns labelled ``code: name``."""
    codes = lookup_codes(carriers)
    names = dict(carriers.select("code", "description").filter(F.col("code").isin(codes)).collect())
    matrix = state_carrier_matrix(df, carriers, codes).orderBy("state").limit(n)
    labels = [f"{code}: {names.get(code, code)}" for code in codes]
    return matrix.toDF("state", *labels)


def delay_distribution(df: DataFrame, width: int = 60) -> DataFrame:
    """Flights per carrier and ``width``-minute departure delay bucket, with a readable label."""
    bucket = F.floor(F.col("dep_delay") / F.lit(width)).cast("bigint")
    counted = (
        df.filter(F.col("dep_delay").isNotNull())
        .groupBy(_carrier(), bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    return counted.select("carrier", "bucket", duration_label(F.col("bucket") * F.lit(width)).alias("label"), "flights")


def flight_share_by_carrier(df: DataFrame) -> DataFrame:
    """Each carrier's percentage of the flights with a recorded departure delay."""
    per = df.groupBy(_carrier()).agg(F.count("dep_delay").alias("flights"))
    total = F.sum("flights").over(Window.partitionBy())
    return per.withColumn("share_pct", F.try_divide(F.col("flights") * F.lit(100.0), total))


def mean_delay_share(df: DataFrame) -> DataFrame:
    """Mean departure delay floored at zero, as a percentage of the sum of those means."""
    per = df.groupBy(_carrier()).agg(F.avg("dep_delay").alias("mean_delay"))
    floored = F.when(F.col("mean_delay") < 0, F.lit(0.0)).otherwise(F.col("mean_delay"))
    per = per.withColumn("floored", floored)
    total = F.sum("floored").over(Window.partitionBy())
    return per.withColumn("share_pct", F.try_divide(F.col("floored") * F.lit(100.0), total))


__all__ = [
    "airports_per_carrier",
    "count_airports",
    "delay_distribution",
    "dep_delay_stats",
    "dep_delay_stats_by_carrier",
    "dep_vs_arr_by_carrier",
    "distinct_carrier_codes",
    "distinct_values",
    "flight_share_by_carrier",
    "heatmap_slice",
    "mean_delay_share",
    "sort_by_measure",
    "state_carrier_grid",
    "state_carrier_matrix",
    "state_carrier_stats",
]


# Reference SQL (DuckDB dialect) over the raw tables, stating each report independently of Spark.

DEP_DELAY_STATS_BY_CARRIER_SQL = r"""
WITH per AS (
  SELECT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
         min(dep_delay) AS min_delay, max(dep_delay) AS max_delay,
         CAST(count(dep_delay) AS BIGINT) AS flights, avg(dep_delay) AS mean_delay
  FROM ontime_flights WHERE carrier_delay IS NOT NULL GROUP BY 1
)
SELECT *, CAST(row_number() OVER (ORDER BY flights, carrier) AS INTEGER) AS position FROM per
"""

DEP_VS_ARR_BY_CARRIER_SQL = r"""
SELECT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
       avg(dep_delay) AS mean_dep, avg(arr_delay) AS mean_arr
FROM ontime_flights WHERE carrier_delay IS NOT NULL GROUP BY 1
"""

COUNT_AIRPORTS_SQL = r"""
SELECT CAST(count(*) AS BIGINT) AS airports
FROM (SELECT DISTINCT origin_airport_id FROM ontime_flights WHERE carrier_delay IS NOT NULL)
"""

AIRPORTS_PER_CARRIER_SQL = r"""
WITH lookup AS (SELECT code FROM carrier_codes GROUP BY code),
flown AS (
  SELECT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
         count(DISTINCT origin_airport_id) AS airports
  FROM ontime_flights WHERE carrier_delay IS NOT NULL GROUP BY 1
)
SELECT lookup.code AS carrier, CAST(coalesce(flown.airports, 0) AS BIGINT) AS airports
FROM lookup LEFT JOIN flown ON flown.carrier = lookup.code
"""

DISTINCT_CARRIER_CODES_SQL = r"""
SELECT op_unique_carrier AS raw_code,
       regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
       CAST(count(*) AS BIGINT) AS rows
FROM ontime_flights GROUP BY op_unique_carrier
"""

STATE_CARRIER_STATS_SQL = r"""
SELECT origin_state_nm AS state, carrier,
       min(dep_delay) AS min_delay, max(dep_delay) AS max_delay,
       CAST(count(dep_delay) AS BIGINT) AS flights, avg(dep_delay) AS mean_delay
FROM (
  SELECT *, regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier
  FROM ontime_flights WHERE carrier_delay IS NOT NULL AND origin_state_nm IS NOT NULL
)
WHERE carrier IN (SELECT code FROM carrier_codes)
GROUP BY 1, 2
"""

STATE_CARRIER_GRID_SQL = r"""
WITH rows AS (
  SELECT origin_state_nm AS state,
         regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier, dep_delay
  FROM ontime_flights WHERE carrier_delay IS NOT NULL AND origin_state_nm IS NOT NULL
),
states AS (SELECT DISTINCT state FROM rows),
codes AS (SELECT DISTINCT code FROM carrier_codes),
means AS (SELECT state, carrier, avg(dep_delay) AS mean_delay FROM rows GROUP BY 1, 2)
SELECT states.state, codes.code AS carrier, means.mean_delay
FROM states CROSS JOIN codes
LEFT JOIN means ON means.state = states.state AND means.carrier = codes.code
"""

DELAY_DISTRIBUTION_SQL = r"""
SELECT carrier, bucket, printf('%2dh%2dm', bucket, 0) AS label, CAST(count(*) AS BIGINT) AS flights
FROM (
  SELECT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
         CAST(floor(dep_delay / 60) AS BIGINT) AS bucket
  FROM ontime_flights WHERE carrier_delay IS NOT NULL AND dep_delay IS NOT NULL
)
GROUP BY 1, 2
"""

FLIGHT_SHARE_BY_CARRIER_SQL = r"""
WITH per AS (
  SELECT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
         CAST(count(dep_delay) AS BIGINT) AS flights
  FROM ontime_flights WHERE carrier_delay IS NOT NULL GROUP BY 1
)
SELECT carrier, flights, 100.0 * flights / nullif(sum(flights) OVER (), 0) AS share_pct FROM per
"""

MEAN_DELAY_SHARE_SQL = r"""
WITH per AS (
  SELECT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
         avg(dep_delay) AS mean_delay
  FROM ontime_flights WHERE carrier_delay IS NOT NULL GROUP BY 1
),
floored AS (SELECT *, CASE WHEN mean_delay < 0 THEN 0.0 ELSE mean_delay END AS floored FROM per)
SELECT carrier, mean_delay, floored, 100.0 * floored / nullif(sum(floored) OVER (), 0) AS share_pct FROM floored
"""
