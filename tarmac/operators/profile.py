"""Table profiling: per-column types, null counts, fill factors and the table's shape.

All per-column counts come from one aggregate over the table (a single scan with one buffer per
column); the one-row result is unpivoted into a row per column inside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _null_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``type``, ``nulls``, plus the table's ``rows``."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("type"),
                F.col(f"_n{i}").alias("nulls"),
            )
            for i, field in enumerate(df.schema.fields)
        ]
    )
    return counts.select(F.col("_rows").alias("rows"), F.inline(cells))


def column_profile(df: DataFrame) -> DataFrame:
    """Type, null count and null percentage of every column."""
    counts = _null_counts(df)
    return counts.select(
        "column_name",
        "type",
        "nulls",
        F.try_divide(F.col("nulls") * F.lit(100.0), F.col("rows")).alias("null_pct"),
    )


def fill_factor(df: DataFrame) -> DataFrame:
    """Missing count and filled percentage per column, least complete first."""
    counts = _null_counts(df)
    pct = F.try_divide((F.col("rows") - F.col("nulls")) * F.lit(100.0), F.col("rows"))
    scored = counts.select("column_name", F.col("nulls").alias("missing"), pct.alias("fill_pct"))
    # One row per column: the window without a partition key sees only a handful of rows.
    w = Window.orderBy(F.col("fill_pct").asc_nulls_last(), F.col("column_name").asc())
    return scored.select(F.row_number().over(w).alias("position"), "column_name", "missing", "fill_pct")


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast(T.IntegerType()).alias("column_count")
    )


# Reference SQL (DuckDB dialect), built by one rule per column of the flight records.

def _profile_rows(types: list[tuple[str, str]]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT {i} AS ordinal, '{name}' AS column_name, '{kind}' AS type, "
        f"CAST(count(*) FILTER (WHERE {name} IS NULL) AS BIGINT) AS nulls, count(*) AS n_rows FROM a"
        for i, (name, kind) in enumerate(types, start=1)
    )


def _flight_types() -> list[tuple[str, str]]:
    from tarmac.schema import FLIGHTS

    return [(f.name, f.dataType.simpleString()) for f in FLIGHTS.fields]


COLUMN_PROFILE_SQL = (
    "WITH a AS (SELECT * FROM ontime_flights WHERE carrier_delay IS NOT NULL), p AS (\n"
    + _profile_rows(_flight_types())
    + "\n)\nSELECT column_name, type, nulls, nulls * 100.0 / nullif(n_rows, 0) AS null_pct FROM p"
)

FILL_FACTOR_SQL = (
    "WITH a AS (SELECT * FROM ontime_flights WHERE carrier_delay IS NOT NULL), p AS (\n"
    + _profile_rows(_flight_types())
    + "\n), f AS (SELECT column_name, nulls AS missing, (n_rows - nulls) * 100.0 / nullif(n_rows, 0) AS fill_pct FROM p)\n"
    "SELECT CAST(row_number() OVER (ORDER BY fill_pct ASC NULLS LAST, column_name) AS INTEGER) AS position, "
    "column_name, missing, fill_pct FROM f"
)

TABLE_SHAPE_SQL = r"""
SELECT CAST(count(*) AS BIGINT) AS row_count, 47 AS column_count FROM ontime_flights WHERE carrier_delay IS NOT NULL
"""
