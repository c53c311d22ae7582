"""Publish several tables as one edition: readers find all tables of the old edition or all of the new one."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import causes, dashboards


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> None:
    """Write ``tables`` to a folder of their own, then add a line to the log that readers take it from.

    A run that stops before the last step changes nothing for readers. Earlier editions stay readable for those who
    have opened them, and are left for the folder's owner to delete.
    """
    edition = uuid.uuid4().hex
    for name, table in tables.items():
        table.write.parquet(f"{folder}/editions/{edition}/{name}")
    line = spark.createDataFrame([(edition, datetime.now(timezone.utc))], "edition string, published_at timestamp")
    line.coalesce(1).write.mode("append").parquet(f"{folder}/published")


def published_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """The tables of the last complete edition."""
    last = spark.read.parquet(f"{folder}/published").orderBy(F.desc("published_at")).first()
    return {name: spark.read.parquet(f"{folder}/editions/{last.edition}/{name}") for name in names}


def dashboard_tables(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> dict[str, DataFrame]:
    """The tables behind the twelve dashboard views, all over the same flight records."""
    return {
        "dep_delay_by_origin": dashboards.dep_delay_by_origin(flights, airports),
        "arr_delay_by_origin": dashboards.arr_delay_by_origin(flights, airports),
        "delay_by_state_and_airport": dashboards.delay_by_state_and_airport(flights),
        "usually_delayed_routes": dashboards.usually_delayed_routes(flights),
        "temporal_variability": dashboards.temporal_variability(flights),
        "monthly_trend_and_causes": causes.monthly_trend_and_causes(flights),
        "best_carriers": dashboards.best_carriers(flights, carriers),
        "carrier_vs_nas": dashboards.carrier_vs_nas(flights),
        "delay_probability_heatmap": dashboards.delay_probability_heatmap(flights),
        "delay_probability_by_state": dashboards.delay_probability_by_state(flights),
        "airtime_by_distance_group": dashboards.airtime_by_distance_group(flights),
        "delay_forecast_by_carrier": dashboards.delay_forecast_by_carrier(flights),
    }


# Reference SQL (DuckDB dialect): the number of rows of each view.

_VIEWS_SQL = {
    "dep_delay_by_origin": dashboards.DEP_DELAY_BY_ORIGIN_SQL,
    "arr_delay_by_origin": dashboards.ARR_DELAY_BY_ORIGIN_SQL,
    "delay_by_state_and_airport": dashboards.DELAY_BY_STATE_AND_AIRPORT_SQL,
    "usually_delayed_routes": dashboards.USUALLY_DELAYED_ROUTES_SQL,
    "temporal_variability": dashboards.TEMPORAL_VARIABILITY_SQL,
    "monthly_trend_and_causes": causes.MONTHLY_TREND_AND_CAUSES_SQL,
    "best_carriers": dashboards.BEST_CARRIERS_SQL,
    "carrier_vs_nas": dashboards.CARRIER_VS_NAS_SQL,
    "delay_probability_heatmap": dashboards.DELAY_PROBABILITY_HEATMAP_SQL,
    "delay_probability_by_state": dashboards.DELAY_PROBABILITY_BY_STATE_SQL,
    "airtime_by_distance_group": dashboards.AIRTIME_BY_DISTANCE_GROUP_SQL,
    "delay_forecast_by_carrier": dashboards.DELAY_FORECAST_BY_CARRIER_SQL,
}

PUBLISHED_VIEWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view, count(*) AS row_count FROM (SELECT * FROM ({sql}) AS v)" for name, sql in _VIEWS_SQL.items()
)
