"""Carrier and airport lookups reduced to one row per code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_code(lookup: DataFrame, code: str = "code", description: str = "description") -> DataFrame:
    """One row per distinct code with the greatest description (binary, i.e. code point, order).

    Repeated identical rows count once; a code listed with two descriptions keeps the greater.
    """
    return lookup.groupBy(code).agg(F.max(description).alias(description))


def read_lookup(spark, path: str, code_type: str = "string") -> DataFrame:
    """Load a ``Code``/``Description`` CSV lookup as one row per code (greatest description)."""
    raw = spark.read.option("header", "true").option("escape", '"').csv(path)
    renamed = raw.toDF(*[c.strip().lower() for c in raw.columns])
    typed = renamed.select(F.col("code").try_cast(code_type).alias("code"), F.col("description"))
    return one_row_per_code(typed.filter(F.col("code").isNotNull()))


def clean_carrier_lookup(carrier_codes: DataFrame) -> DataFrame:
    """Carrier ``code`` (as given, exact) to ``description``."""
    return one_row_per_code(carrier_codes.select("code", "description"))


def clean_airport_lookup(airport_codes: DataFrame) -> DataFrame:
    """Airport id ``code`` (int) to ``description``."""
    return one_row_per_code(airport_codes.select("code", "description"))
