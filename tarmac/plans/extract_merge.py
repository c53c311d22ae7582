"""Merge the delivered monthly CSV files into one table per year and a combined table of all years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.cleaning import drop_unattributed
from tarmac.plans.flight_table import ensure_apart
from tarmac.schema import FLIGHTS
from tarmac.sources.csv_io import read_csv_folder


def merge_csv_extracts(spark: SparkSession, deliveries: str, target: str, glob: str = "*.csv") -> DataFrame:
    """Read all CSV files below ``deliveries``, keep the rows with a carrier delay and store them at ``target``.

    The combined table has a folder for each year of its rows, which is that year's table (``read_merged_year``); a file
    for another year's folder than its rows' own does no harm. Deliveries and merged tables must lie apart, so that a
    second run never reads its own results and gives the same tables. Returns the combined table.
    """
    ensure_apart(deliveries, target)
    rows = drop_unattributed(read_csv_folder(spark, deliveries, FLIGHTS, glob, filled=["carrier_delay"]))
    # A few files for each year instead of one from every task.
    rows = rows.hint("rebalance", "year")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year").parquet(target)
    return read_merged(spark, target)


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The combined table of all years."""
    return spark.read.schema(FLIGHTS).parquet(target).select(*[f.name for f in FLIGHTS.fields])


def read_merged_year(spark: SparkSession, target: str, year: int) -> DataFrame:
    """One year's table; only its own folder is read."""
    return read_merged(spark, target).where(f"year = {int(year)}")
