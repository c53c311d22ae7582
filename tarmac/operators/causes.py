"""Delay-cause bins and counts.

A flight record belongs to the bin of every cause whose minutes are above zero, so bins overlap. A
record with any of the four cause minutes missing belongs to no bin. Counting is four ``count_if``
buffers in one aggregate, unpivoted afterwards, so the flight rows are scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import month_label, trim_key
from tarmac.schema import CAUSES


def all_causes_present() -> Column:
    cond = F.lit(True)
    for _, column in CAUSES:
        cond = cond & F.col(column).isNotNull()
    return cond


def cause_bins() -> Column:
    """Array of the bin names a row belongs to; empty when a cause value is missing."""
    names = [F.when(F.col(column) > 0, F.lit(cause)) for cause, column in CAUSES]
    return F.when(all_causes_present(), F.array_compact(F.array(*names))).otherwise(F.array().cast("array<string>"))


def with_cause(df: DataFrame) -> DataFrame:
    """One row per (bin, row): each row copied, whole, into every bin it belongs to."""
    return df.filter(all_causes_present()).select(F.explode(cause_bins()).alias("cause"), "*")


def _cause_count_columns() -> list[Column]:
    return [F.count_if(F.col(column) > 0).alias(f"_n_{cause}") for cause, column in CAUSES]


def _unpivot_causes(df: DataFrame, ids: list[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(cause).alias("cause"), F.col(f"_n_{cause}").alias("flights")) for cause, _ in CAUSES])
    return df.select(*ids, F.inline(cells))


def delay_cause_counts(df: DataFrame) -> DataFrame:
    """Exactly four rows, one per cause, counting rows with that cause's minutes above zero."""
    counted = df.filter(all_causes_present()).agg(*_cause_count_columns())
    return _unpivot_causes(counted, [])


def carrier_cause_counts(df: DataFrame) -> DataFrame:
    """Four rows per carrier having a counted row; summed over carriers they equal the totals."""
    counted = df.filter(all_causes_present()).groupBy(trim_key("op_unique_carrier").alias("carrier")).agg(
        *_cause_count_columns()
    )
    return _unpivot_causes(counted, ["carrier"])


def monthly_trend_and_causes(df: DataFrame, cap: float = 60) -> DataFrame:
    """Per month label: mean arrival delay under ``cap`` beside the four cause counts, one scan."""
    under = F.col("arr_delay").isNotNull() & (F.col("arr_delay") < F.lit(cap))
    present = all_causes_present()
    counts = [F.count_if(present & (F.col(column) > 0)).alias(cause) for cause, column in CAUSES]
    return df.groupBy(month_label("month").alias("month")).agg(
        F.avg(F.when(under, F.col("arr_delay"))).alias("mean_arr"), *counts
    )


# Reference SQL (DuckDB dialect) over the raw tables, stating each report independently of Spark.

DELAY_CAUSE_COUNTS_SQL = r"""
WITH counted AS (
  SELECT * FROM ontime_flights
  WHERE carrier_delay IS NOT NULL AND weather_delay IS NOT NULL
    AND nas_delay IS NOT NULL AND security_delay IS NOT NULL
)
SELECT 'carrier' AS cause, CAST(count(*) FILTER (WHERE carrier_delay > 0) AS BIGINT) AS flights FROM counted
UNION ALL SELECT 'weather', CAST(count(*) FILTER (WHERE weather_delay > 0) AS BIGINT) FROM counted
UNION ALL SELECT 'nas', CAST(count(*) FILTER (WHERE nas_delay > 0) AS BIGINT) FROM counted
UNION ALL SELECT 'security', CAST(count(*) FILTER (WHERE security_delay > 0) AS BIGINT) FROM counted
"""

CARRIER_CAUSE_COUNTS_SQL = r"""
WITH counted AS (
  SELECT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier, *
  FROM ontime_flights
  WHERE carrier_delay IS NOT NULL AND weather_delay IS NOT NULL
    AND nas_delay IS NOT NULL AND security_delay IS NOT NULL
)
SELECT carrier, 'carrier' AS cause, CAST(count(*) FILTER (WHERE carrier_delay > 0) AS BIGINT) AS flights FROM counted GROUP BY carrier
UNION ALL SELECT carrier, 'weather', CAST(count(*) FILTER (WHERE weather_delay > 0) AS BIGINT) FROM counted GROUP BY carrier
UNION ALL SELECT carrier, 'nas', CAST(count(*) FILTER (WHERE nas_delay > 0) AS BIGINT) FROM counted GROUP BY carrier
UNION ALL SELECT carrier, 'security', CAST(count(*) FILTER (WHERE security_delay > 0) AS BIGINT) FROM counted GROUP BY carrier
"""

MONTHLY_TREND_AND_CAUSES_SQL = r"""
SELECT CASE month WHEN 1 THEN 'JAN' WHEN 2 THEN 'FEB' WHEN 3 THEN 'MAR' WHEN 4 THEN 'APR'
                  WHEN 5 THEN 'MAY' WHEN 6 THEN 'JUN' WHEN 7 THEN 'JUL' WHEN 8 THEN 'AUG'
                  WHEN 9 THEN 'SEP' WHEN 10 THEN 'OCT' WHEN 11 THEN 'NOV' WHEN 12 THEN 'DEC'
                  ELSE 'invalid' END AS month,
       avg(arr_delay) FILTER (WHERE arr_delay < 60) AS mean_arr,
       CAST(count(*) FILTER (WHERE all_four AND carrier_delay > 0) AS BIGINT) AS carrier,
       CAST(count(*) FILTER (WHERE all_four AND weather_delay > 0) AS BIGINT) AS weather,
       CAST(count(*) FILTER (WHERE all_four AND nas_delay > 0) AS BIGINT) AS nas,
       CAST(count(*) FILTER (WHERE all_four AND security_delay > 0) AS BIGINT) AS security
FROM (
  SELECT *, (carrier_delay IS NOT NULL AND weather_delay IS NOT NULL AND nas_delay IS NOT NULL
             AND security_delay IS NOT NULL) AS all_four
  FROM ontime_flights
)
GROUP BY 1
"""
