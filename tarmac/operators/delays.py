"""Delay ratios per carrier, state and month.

Most reports share one definition, the **ratio** of a measure over flight weight: keep the rows
where every required column is non-null (and under the cap, if any), then divide the sum of the
measure by the sum of the weight. The null filter comes first, so a flight without a delay value
adds to neither sum. A zero weight sum gives null.

Each ratio is a single ``groupBy`` with two ``sum`` buffers, so Spark aggregates partially on the
map side and shuffles one small row per key and task; a hot carrier costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import month_label, trim_key
from tarmac.operators.cleaning import drop_zero_rows


def carrier_key(column: str = "op_unique_carrier") -> Column:
    return trim_key(column).alias("carrier")


def ratio_condition(required: list[str], cap_column: str | None = None, cap: float | None = None) -> Column:
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    if cap is not None:
        cond = cond & (F.col(cap_column) < F.lit(cap))
    return cond


def conditional_ratio(measure: str, weight: str, cond: Column) -> Column:
    """sum(measure) / sum(weight) over the rows meeting ``cond``; null for a zero weight sum."""
    return F.try_divide(
        F.sum(F.when(cond, F.col(measure))), F.sum(F.when(cond, F.col(weight)))
    )


def weighted_ratio(
    df: DataFrame,
    key: Column,
    measure: str,
    weight: str = "flights",
    required: list[str] | None = None,
    cap_column: str | None = None,
    cap: float | None = None,
) -> DataFrame:
    """Ratio of ``measure`` over ``weight`` per key, over rows with all ``required`` non-null.

    Groups with no row left after the filter have no output row.
    """
    required = list(dict.fromkeys([measure, weight] + (required or []) + ([cap_column] if cap is not None else [])))
    cond = ratio_condition(required, cap_column, cap)
    return (
        df.filter(cond)
        .groupBy(key)
        .agg(F.try_divide(F.sum(measure), F.sum(weight)).alias("value"))
    )


def avg_arr_delay_by_carrier(df: DataFrame, cap: float | None = None) -> DataFrame:
    """Arrival delay minutes over flight weight per carrier."""
    return weighted_ratio(df, carrier_key(), "arr_delay", cap_column="arr_delay", cap=cap)


def avg_dep_delay_by_carrier(df: DataFrame, cap: float | None = None) -> DataFrame:
    """Departure delay minutes over flight weight per carrier; the arrival delay is not needed."""
    return weighted_ratio(df, carrier_key(), "dep_delay", cap_column="dep_delay", cap=cap)


def avg_carrier_caused_delay(df: DataFrame, cap: float | None = 60) -> DataFrame:
    """Carrier-caused minutes over flight weight, for flights arriving under ``cap`` minutes late."""
    return weighted_ratio(df, carrier_key(), "carrier_delay", required=["arr_delay"], cap_column="arr_delay", cap=cap)


def avg_nas_delay(df: DataFrame, cap: float | None = None) -> DataFrame:
    """Air-system (NAS) minutes over flight weight; rows need a reported arrival delay."""
    return weighted_ratio(df, carrier_key(), "nas_delay", required=["arr_delay"], cap_column="arr_delay", cap=cap)


def avg_arr_delay_by_state(df: DataFrame, state: str = "origin_state_nm") -> DataFrame:
    """Arrival delay over flight weight per origin state; a null state is a group of its own."""
    return weighted_ratio(df, trim_key(state).alias("state"), "arr_delay")


def avg_delay_from_summary(summary: DataFrame) -> DataFrame:
    """Late minutes per reported flight by carrier, from the monthly delay reports.

    Reports with zero flights or zero delay minutes are left out first.
    """
    kept = drop_zero_rows(summary, ["arr_flights", "arr_delay"])
    return weighted_ratio(kept, trim_key("carrier").alias("carrier"), "arr_delay", weight="arr_flights")


def total_by_carrier(df: DataFrame, measure: str, nonzero: list[str] | None = None, carrier: str = "op_unique_carrier") -> DataFrame:
    """Sum of one named measure per carrier, after dropping rows where a ``nonzero`` column is 0.

    Rows with a null measure add nothing; a carrier whose measure is always null sums to null.
    """
    kept = drop_zero_rows(df, nonzero) if nonzero else df
    return kept.groupBy(trim_key(carrier).alias("carrier")).agg(F.sum(measure).alias(measure))


SUMMARY_TOTALS = ["arr_flights", "arr_del15", "arr_cancelled", "arr_diverted", "arr_delay"]


def summary_totals_by_carrier(summary: DataFrame) -> DataFrame:
    """Per-carrier sums of flights, late flights, cancellations, diversions and late minutes."""
    kept = drop_zero_rows(summary, ["arr_flights", "arr_delay"])
    return kept.groupBy(trim_key("carrier").alias("carrier")).agg(*[F.sum(c).alias(c) for c in SUMMARY_TOTALS])


def monthly_cancellations(df: DataFrame, measure: str = "cancelled") -> DataFrame:
    """Cancelled rows and all rows per calendar-month label, all years pooled."""
    return df.groupBy(month_label("month").alias("month")).agg(
        F.count_if(F.col(measure) == 1).alias("cancellations"),
        F.count(F.lit(1)).alias("flights"),
    )


def monthly_delay_trend(df: DataFrame, cap: float | None = 60) -> DataFrame:
    """Plain mean arrival delay per month label over flights arriving under ``cap`` minutes late."""
    kept = df.filter(F.col("arr_delay").isNotNull())
    if cap is not None:
        kept = kept.filter(F.col("arr_delay") < F.lit(cap))
    return kept.groupBy(month_label("month").alias("month")).agg(F.avg("arr_delay").alias("value"))


# Reference SQL (DuckDB dialect) over the raw tables, stating each report independently of Spark.

AVG_ARR_DELAY_BY_CARRIER_SQL = r"""
SELECT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
       CASE WHEN sum(flights) = 0 THEN NULL ELSE sum(arr_delay) / sum(flights) END AS value
FROM ontime_flights
WHERE arr_delay IS NOT NULL AND flights IS NOT NULL
GROUP BY 1
"""

AVG_DEP_DELAY_BY_CARRIER_SQL = r"""
SELECT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
       CASE WHEN sum(flights) = 0 THEN NULL ELSE sum(dep_delay) / sum(flights) END AS value
FROM ontime_flights
WHERE dep_delay IS NOT NULL AND flights IS NOT NULL
GROUP BY 1
"""

AVG_CARRIER_CAUSED_DELAY_SQL = r"""
SELECT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
       CASE WHEN sum(flights) = 0 THEN NULL ELSE sum(carrier_delay) / sum(flights) END AS value
FROM ontime_flights
WHERE carrier_delay IS NOT NULL AND flights IS NOT NULL AND arr_delay IS NOT NULL AND arr_delay < 60
GROUP BY 1
"""

AVG_NAS_DELAY_SQL = r"""
SELECT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
       CASE WHEN sum(flights) = 0 THEN NULL ELSE sum(nas_delay) / sum(flights) END AS value
FROM ontime_flights
WHERE nas_delay IS NOT NULL AND flights IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY 1
"""

AVG_ARR_DELAY_BY_STATE_SQL = r"""
SELECT regexp_replace(origin_state_nm, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state,
       CASE WHEN sum(flights) = 0 THEN NULL ELSE sum(arr_delay) / sum(flights) END AS value
FROM ontime_flights
WHERE arr_delay IS NOT NULL AND flights IS NOT NULL
GROUP BY 1
"""

AVG_DELAY_FROM_SUMMARY_SQL = r"""
SELECT regexp_replace(carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
       CASE WHEN sum(arr_flights) = 0 THEN NULL ELSE sum(arr_delay) / sum(arr_flights) END AS value
FROM delay_summary
WHERE arr_flights IS NOT NULL AND arr_delay IS NOT NULL AND arr_flights <> 0 AND arr_delay <> 0
GROUP BY 1
"""

SUMMARY_TOTALS_BY_CARRIER_SQL = r"""
SELECT regexp_replace(carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
       sum(arr_flights) AS arr_flights, sum(arr_del15) AS arr_del15, sum(arr_cancelled) AS arr_cancelled,
       sum(arr_diverted) AS arr_diverted, sum(arr_delay) AS arr_delay
FROM delay_summary
WHERE coalesce(arr_flights <> 0, true) AND coalesce(arr_delay <> 0, true)
GROUP BY 1
"""

MONTHLY_CANCELLATIONS_SQL = r"""
SELECT CASE month WHEN 1 THEN 'JAN' WHEN 2 THEN 'FEB' WHEN 3 THEN 'MAR' WHEN 4 THEN 'APR'
                  WHEN 5 THEN 'MAY' WHEN 6 THEN 'JUN' WHEN 7 THEN 'JUL' WHEN 8 THEN 'AUG'
                  WHEN 9 THEN 'SEP' WHEN 10 THEN 'OCT' WHEN 11 THEN 'NOV' WHEN 12 THEN 'DEC'
                  ELSE 'invalid' END AS month,
       CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS cancellations,
       CAST(count(*) AS BIGINT) AS flights
FROM ontime_flights
GROUP BY 1
"""

MONTHLY_DELAY_TREND_SQL = r"""
SELECT CASE month WHEN 1 THEN 'JAN' WHEN 2 THEN 'FEB' WHEN 3 THEN 'MAR' WHEN 4 THEN 'APR'
                  WHEN 5 THEN 'MAY' WHEN 6 THEN 'JUN' WHEN 7 THEN 'JUL' WHEN 8 THEN 'AUG'
                  WHEN 9 THEN 'SEP' WHEN 10 THEN 'OCT' WHEN 11 THEN 'NOV' WHEN 12 THEN 'DEC'
                  ELSE 'invalid' END AS month,
       avg(arr_delay) AS value
FROM ontime_flights
WHERE arr_delay IS NOT NULL AND arr_delay < 60
GROUP BY 1
"""
