"""Delay reports from parsed text lines, each with its own rule for lines that cannot be read.

A line with an unreadable number is lost only to the reports that need this number. Every line yields one entry
for each report, so that all reports and their counts of dropped lines come from one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import month_label, trim_key
from tarmac.operators.cleaning import readable
from tarmac.schema import FLIGHTS
from tarmac.sources.tables import conform

USED, UNREADABLE, OVER_CAP = "used", "unreadable", "over_cap"


@dataclass(frozen=True)
class LineReport:
    """Minutes per unit of weight for each key; without a weight, the mean over the lines."""

    key: str
    minutes: str
    weight: str | None = "flights"
    needs_arrival: bool = False
    capped: bool = False


LINE_REPORTS = {
    "arr_by_carrier": LineReport("op_unique_carrier", "arr_delay"),
    "dep_by_carrier": LineReport("op_unique_carrier", "dep_delay"),
    "carrier_caused": LineReport("op_unique_carrier", "carrier_delay", needs_arrival=True, capped=True),
    "nas_caused": LineReport("op_unique_carrier", "nas_delay", needs_arrival=True),
    "arr_by_state": LineReport("origin_state_nm", "arr_delay"),
    "monthly_trend": LineReport("month", "arr_delay", weight=None, capped=True),
}


def _entry(name: str, report: LineReport, cap: float) -> Column:
    needed = [report.minutes] + [report.weight] * bool(report.weight) + ["arr_delay"] * report.needs_arrival
    fate = F.when(~readable(needed), UNREADABLE)
    if report.capped:
        fate = fate.when(F.col("arr_delay") >= cap, OVER_CAP)
    fate = fate.otherwise(USED)
    key = month_label("month") if report.key == "month" else trim_key(report.key)
    return F.struct(
        F.lit(name).alias("report"),
        fate.alias("fate"),
        # Lines that are only counted need no key.
        F.when(fate == USED, key).alias("key"),
        F.col(report.minutes).alias("minutes"),
        (F.col(report.weight) if report.weight else F.lit(1.0)).alias("weight"),
    )


def line_reports(rows: DataFrame, cap: float = 60) -> DataFrame:
    """``(report, fate, key, lines, value)`` over parsed lines: a row per report and key, and the dropped lines.

    ``fate`` is ``used`` for report rows. The lines that a report could not use are counted under a null key:
    ``unreadable`` if a number it needs is missing, ``over_cap`` if the arrival was ``cap`` or more minutes late and
    the report leaves such flights out. A value whose weights add up to 0 is null. Missing carriers and states have a
    row of their own with a null key.
    """
    entries = F.array(*[_entry(name, report, cap) for name, report in LINE_REPORTS.items()])
    found = conform(rows, FLIGHTS).select(F.inline(entries)).groupBy("report", "fate", "key")
    counted = found.agg(F.count("*").alias("lines"), F.try_divide(F.sum("minutes"), F.sum("weight")).alias("value"))
    return counted.withColumn("value", F.when(F.col("fate") == USED, F.col("value")))
