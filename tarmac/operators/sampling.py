"""Previews and reproducible samples of flight records.

Both are top-k selections (``orderBy(...).limit(n)``), which Spark plans as a per-task top-k and a
final merge of at most ``n`` rows per task: no full sort, no shuffle of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREVIEW_COLUMNS = ["flight_id", "loaded_at", "crs_dep_time", "crs_arr_time", "dep_time", "arr_time", "dep_delay", "arr_delay"]
SAMPLE_COLUMNS = ["flight_id", "loaded_at", "op_unique_carrier", "origin_airport_id", "dep_delay", "arr_delay"]


def preview(df: DataFrame, order_by: list[str], n: int = 5, columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by a stable order (all rows if fewer)."""
    top = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    return top.select(*columns) if columns else top


def sample_rows(df: DataFrame, n: int = 8, seed: int = 0, columns: list[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement, the same for the same seed.

    Each row's rank is a 64-bit hash of the seed and all of its values, so the draw does not depend
    on how the table is split into partitions; a different seed draws different rows.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns])
    ordered = df.withColumn("_draw", key).orderBy("_draw", *[F.col(f"`{c}`").asc_nulls_first() for c in df.columns[:2]])
    picked = ordered.limit(n).drop("_draw")
    return picked.select(*columns) if columns else picked


def sort_by_key(df: DataFrame, key: list[str] | str) -> DataFrame:
    """Order a report by its key's bytes (so month labels run APR, AUG, DEC, ...)."""
    keys = [key] if isinstance(key, str) else key
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


# Reference SQL (DuckDB dialect) over the raw tables.

PREVIEW_ROWS_SQL = r"""
SELECT flight_id, loaded_at, crs_dep_time, crs_arr_time, dep_time, arr_time, dep_delay, arr_delay
FROM ontime_flights WHERE carrier_delay IS NOT NULL
ORDER BY flight_id, loaded_at LIMIT 5
"""
