"""Delay quantiles of any period from stored monthly summaries, without reading flight records.

A month's summary of a carrier says how many flights had each departure delay. Delays are whole minutes, so that it has
some hundred rows at most however many flights there are, and summaries of several months add up without an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import trim_key

SUMMARY = "year int, month int, carrier string, dep_delay double, n long"


def monthly_delay_counts(flights: DataFrame) -> DataFrame:
    """``(year, month, carrier, dep_delay, n)`` over the rows with a departure delay and a month from 1 to 12.

    Store it with ``write_by_period``, which replaces only the months it is given.
    """
    rows = flights.where("dep_delay is not null and month between 1 and 12")
    return rows.groupBy("year", "month", trim_key("op_unique_carrier").alias("carrier"), "dep_delay").agg(F.count("*").alias("n"))


def trailing_delay_quantiles(summaries: DataFrame, months: int = 12) -> DataFrame:
    """``(carrier, year, month, flights, p50, p90, p99)`` over the ``months`` calendar months that end with each month.

    A carrier has a row for each month in which it has flights. The quantiles are delays that occurred.
    """
    counts = summaries.withColumn("at", F.col("year") * 12 + F.col("month") - 1)
    reached = counts.withColumn("at", F.explode(F.sequence("at", F.col("at") + months - 1)))
    reached = reached.join(counts.select("carrier", "at").distinct(), ["carrier", "at"], "left_semi")
    merged = reached.groupBy("carrier", "at", "dep_delay").agg(F.sum("n").alias("n"))
    period = Window.partitionBy("carrier", "at")
    ranked = merged.withColumn("upto", F.sum("n").over(period.orderBy("dep_delay"))).withColumn("flights", F.sum("n").over(period))
    reaches = lambda share: F.min(F.when(F.col("upto") >= share * F.col("flights"), F.col("dep_delay")))
    return ranked.groupBy("carrier", "at").agg(
        F.first("flights").alias("flights"), reaches(0.5).alias("p50"), reaches(0.9).alias("p90"), reaches(0.99).alias("p99")
    ).select("carrier", F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"), "flights", "p50", "p90", "p99")
