"""Row filters and column steps used to clean flight records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import trim_key


def drop_unattributed(df: DataFrame) -> DataFrame:
    """Keep rows that carry a carrier-delay value (0 counts as present)."""
    return df.filter(F.col("carrier_delay").isNotNull())


def drop_header_rows(lines: DataFrame, token: str, column: str = "line") -> DataFrame:
    """Drop text lines containing ``token`` (case-sensitive), e.g. a repeated header."""
    return lines.filter(~F.col(column).contains(token))


def drop_short_rows(lines: DataFrame, min_fields: int, column: str = "line") -> DataFrame:
    """Keep comma-split text lines with more than ``min_fields`` fields; trailing empty fields
    (trailing commas) do not count."""
    fields = F.size(F.split(F.regexp_replace(F.col(column), ",+$", ""), ",", -1))
    return lines.filter(fields > F.lit(min_fields))


def readable(columns: list[str]) -> Column:
    """Whether all of these (already try-cast) columns hold a value."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(c).isNotNull()
    return condition


def drop_unparsable(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the rows whose listed (already try-cast) columns are all ``readable``."""
    return df.filter(readable(columns))


def drop_zero_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows where none of ``columns`` is numerically zero; null is not zero."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~F.col(c).eqNullSafe(F.lit(0.0))
    return df.filter(cond)


def for_carrier(df: DataFrame, code: str, column: str = "op_unique_carrier") -> DataFrame:
    """One carrier's rows, also where its code is padded."""
    return df.filter(trim_key(column) == F.lit(code))


def rename_day(df: DataFrame) -> DataFrame:
    """``day_of_month`` becomes ``day``."""
    return df.withColumnRenamed("day_of_month", "day")


def drop_empty_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Remove columns that hold no value.

    With an explicit list the columns are dropped without looking at the data (a fixed output
    schema). Without one, a single aggregate counts the values of every column and the all-null
    ones are dropped; only that one row of counts reaches the driver.
    """
    if columns is not None:
        return df.drop(*columns)
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns]).first()
    return df.drop(*[c for c in df.columns if counts[c] == 0])
