"""The corrected report after deliveries in any order equals the one worked out at once."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tarmac.functions import utc_date
from tarmac.operators.disruption import delay_summary
from tarmac.plans import corrections
from tarmac.plans.current import latest_per_flight


def _rows(df):
    return sorted(df.collect(), key=str)


def test_load_months_in_any_order_and_twice(spark, odd):
    root = tempfile.mkdtemp(prefix="tarmac-corrections-")
    flights = spark.read.parquet(f"{odd}/ontime_flights.parquet")
    year = F.year(utc_date("loaded_at"))
    whole = _rows(corrections.add_deliveries(spark, flights, f"{root}/whole"))
    assert whole and max(r.revision for r in whole) > 1
    for part in (year < 2014, year >= 2018, year.between(2014, 2017), year >= 2018):
        listed = corrections.add_deliveries(spark, flights.where(part), f"{root}/parts")
    assert _rows(listed) == whole

    current = delay_summary(latest_per_flight(flights))
    stored = spark.read.parquet(f"{root}/parts/report")
    assert _rows(stored) == _rows(current.select(stored.columns))


def test_versions_of_a_flight_are_brought_together_once(spark, odd):
    changes = corrections.monthly_changes(spark.read.parquet(f"{odd}/ontime_flights.parquet"))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(flight_id") == 1
