"""Physical plans: native expressions only, map-side lookups and partial steps, pruned scans."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.operators import causes, dashboards, delays, lookups
from tarmac.plans import current, flight_table

from test_reference_sql import CHECKED


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_reports_run_without_python_workers(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, (name, node)


def test_lookup_joins_are_broadcast(spark, sf0001):
    plan = plan_of(jobs.flights_with_names(spark, sf0001))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_ratios_prune_columns_and_aggregate_partially(spark, sf0001):
    plan = plan_of(delays.avg_arr_delay_by_carrier(jobs.flights(spark, sf0001)))
    assert "partial_sum" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "isnotnull(arr_delay" in scan
    assert "dep_delay" not in scan.split("]")[0]


def test_latest_row_limits_before_the_shuffle(spark, sf0001):
    plan = plan_of(current.latest_per_flight(jobs.flights(spark, sf0001)))
    partial = plan.find("WindowGroupLimit")
    assert "Partial" in plan and partial >= 0
    assert plan.index("Exchange") < plan.rindex("Partial")


def test_dedupe_aggregates_partially(spark, sf0001):
    plan = plan_of(current.dedupe_repeated_rows(jobs.flights(spark, sf0001)))
    assert plan.count("HashAggregate") >= 2


def test_stored_table_prunes_partitions(spark, sf0001):
    target = os.path.join(tempfile.mkdtemp(prefix="tarmac-prune-"), "table")
    flight_table.build_flight_table(spark, f"{sf0001}/ontime_flights.parquet", target)
    df = flight_table.read_flight_table(spark, target).filter((F.col("year") == 2015) & (F.col("month") == 3))
    plan = plan_of(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    pruning = scan[scan.index("PartitionFilters"):]
    assert "(year#" in pruning and "= 2015)" in pruning and "(month#" in pruning and "= 3)" in pruning
    assert df.count() == flight_table.read_flight_table(spark, target).filter("year = 2015 AND month = 3").count()


def test_known_carrier_filter_is_a_semi_join(spark, sf0001):
    plan = plan_of(lookups.known_carrier_flights(jobs.flights(spark, sf0001), jobs.carriers(spark, sf0001)))
    assert "LeftSemi" in plan and "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", ["avg_arr_delay_by_carrier", "delay_cause_counts", "temporal_variability", "best_carriers"])
def test_results_survive_repartitioning(spark, sf001, name):
    base = jobs.flights(spark, sf001)
    ops = {
        "avg_arr_delay_by_carrier": lambda df: delays.avg_arr_delay_by_carrier(df),
        "delay_cause_counts": causes.delay_cause_counts,
        "temporal_variability": dashboards.temporal_variability,
        "best_carriers": lambda df: dashboards.best_carriers(df, jobs.carriers(spark, sf001)),
    }
    one = sorted(tuple(r) for r in ops[name](base).collect())
    spread = base.repartition(13, F.rand(5)).sortWithinPartitions(F.rand(9))
    two = sorted(tuple(r) for r in ops[name](spread).collect())
    assert len(one) == len(two)
    for a, b in zip(one, two):
        for x, y in zip(a, b):
            assert x == pytest.approx(y, rel=1e-9) if isinstance(x, float) else x == y
