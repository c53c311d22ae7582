"""Parquet table access and schema conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import schema as S

# Declared schema of each named input table.
DECLARED = {
    "ontime_flights": S.FLIGHTS,
    "delay_summary": S.DELAY_SUMMARY,
    "extract_lines": S.EXTRACT_LINES,
    "carrier_codes": S.CARRIER_CODES,
    "airport_codes": S.AIRPORT_CODES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir`` and conform it to its declared schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    declared = DECLARED.get(name)
    return conform(df, declared) if declared is not None else df


def conform(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Cast declared columns by name, add missing ones as null and pass unknown columns through.

    Declared columns come first in declared order. A value that does not fit its type becomes null.
    Columns whose type already matches are left untouched, so the scan keeps its pushdown.
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for field in declared.fields:
        source = present.get(field.name)
        if source is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif source.dataType == field.dataType:
            out.append(F.col(f"`{source.name}`").alias(field.name))
        else:
            out.append(F.col(f"`{source.name}`").try_cast(field.dataType).alias(field.name))
    declared_names = {f.name for f in declared.fields}
    extra = [F.col(f"`{f.name}`") for f in df.schema.fields if f.name.lower() not in declared_names]
    return df.select(*out, *extra)
