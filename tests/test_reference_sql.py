"""Every report with a reference SQL statement matches DuckDB's answer over the same tables."""

from __future__ import annotations

import pytest

from tarmac import jobs
from tarmac.operators import causes, dashboards, delays, disruption, lookups, profile, quality, reports, sampling, stats
from tarmac.plans import corrections, current, exports, flight_table, publishing
from tarmac.sources import extracts
from tarmac.streaming import running, turnarounds

from comparison import assert_same_rows, duckdb_over

CHECKED = {
    "avg_arr_delay_by_carrier": delays.AVG_ARR_DELAY_BY_CARRIER_SQL,
    "avg_dep_delay_by_carrier": delays.AVG_DEP_DELAY_BY_CARRIER_SQL,
    "avg_carrier_caused_delay": delays.AVG_CARRIER_CAUSED_DELAY_SQL,
    "avg_nas_delay": delays.AVG_NAS_DELAY_SQL,
    "avg_arr_delay_by_state": delays.AVG_ARR_DELAY_BY_STATE_SQL,
    "avg_delay_from_summary": delays.AVG_DELAY_FROM_SUMMARY_SQL,
    "summary_totals_by_carrier": delays.SUMMARY_TOTALS_BY_CARRIER_SQL,
    "monthly_cancellations": delays.MONTHLY_CANCELLATIONS_SQL,
    "monthly_delay_trend": delays.MONTHLY_DELAY_TREND_SQL,
    "delay_cause_counts": causes.DELAY_CAUSE_COUNTS_SQL,
    "carrier_cause_counts": causes.CARRIER_CAUSE_COUNTS_SQL,
    "monthly_trend_and_causes": causes.MONTHLY_TREND_AND_CAUSES_SQL,
    "dep_delay_stats_by_carrier": stats.DEP_DELAY_STATS_BY_CARRIER_SQL,
    "dep_vs_arr_by_carrier": stats.DEP_VS_ARR_BY_CARRIER_SQL,
    "count_airports": stats.COUNT_AIRPORTS_SQL,
    "airports_per_carrier": stats.AIRPORTS_PER_CARRIER_SQL,
    "distinct_carrier_codes": stats.DISTINCT_CARRIER_CODES_SQL,
    "state_carrier_stats": stats.STATE_CARRIER_STATS_SQL,
    "state_carrier_grid": stats.STATE_CARRIER_GRID_SQL,
    "delay_distribution": stats.DELAY_DISTRIBUTION_SQL,
    "flight_share_by_carrier": stats.FLIGHT_SHARE_BY_CARRIER_SQL,
    "mean_delay_share": stats.MEAN_DELAY_SHARE_SQL,
    "clean_carrier_lookup": lookups.CLEAN_CARRIER_LOOKUP_SQL,
    "clean_airport_lookup": lookups.CLEAN_AIRPORT_LOOKUP_SQL,
    "carrier_labels": lookups.CARRIER_LABELS_SQL,
    "flights_with_names": lookups.FLIGHTS_WITH_NAMES_SQL,
    "known_carrier_flights": lookups.KNOWN_CARRIER_FLIGHTS_SQL,
    "dep_delay_by_origin": dashboards.DEP_DELAY_BY_ORIGIN_SQL,
    "arr_delay_by_origin": dashboards.ARR_DELAY_BY_ORIGIN_SQL,
    "delay_by_state_and_airport": dashboards.DELAY_BY_STATE_AND_AIRPORT_SQL,
    "usually_delayed_routes": dashboards.USUALLY_DELAYED_ROUTES_SQL,
    "temporal_variability": dashboards.TEMPORAL_VARIABILITY_SQL,
    "best_carriers": dashboards.BEST_CARRIERS_SQL,
    "carrier_vs_nas": dashboards.CARRIER_VS_NAS_SQL,
    "delay_probability_heatmap": dashboards.DELAY_PROBABILITY_HEATMAP_SQL,
    "delay_probability_by_state": dashboards.DELAY_PROBABILITY_BY_STATE_SQL,
    "airtime_by_distance_group": dashboards.AIRTIME_BY_DISTANCE_GROUP_SQL,
    "delay_forecast_by_carrier": dashboards.DELAY_FORECAST_BY_CARRIER_SQL,
    "cancellations_by_reason": reports.CANCELLATIONS_BY_REASON_SQL,
    "top_cancelling_carrier_by_month": reports.TOP_CANCELLING_CARRIER_BY_MONTH_SQL,
    "busiest_airports": reports.BUSIEST_AIRPORTS_SQL,
    "route_delay_stats": reports.ROUTE_DELAY_STATS_SQL,
    "carrier_late_rate_by_year": reports.CARRIER_LATE_RATE_BY_YEAR_SQL,
    "arr_vs_dep_delay_fit": reports.ARR_VS_DEP_DELAY_FIT_SQL,
    "summary_cause_minutes_by_carrier": reports.SUMMARY_CAUSE_MINUTES_BY_CARRIER_SQL,
    "aircraft_rotation_ripple": reports.AIRCRAFT_ROTATION_RIPPLE_SQL,
    "late_and_misfiled_rows": quality.LATE_AND_MISFILED_ROWS_SQL,
    "summary_flight_reconciliation": quality.SUMMARY_FLIGHT_RECONCILIATION_SQL,
    "build_delay_summary": disruption.DELAY_SUMMARY_SQL,
    "airport_daily_disruption": disruption.AIRPORT_DAILY_DISRUPTION_SQL,
    "missed_connections": disruption.MISSED_CONNECTIONS_SQL,
    "on_time_rate_by_carrier_month": reports.ON_TIME_RATE_BY_CARRIER_MONTH_SQL,
    "cause_minutes_by_carrier": reports.CAUSE_MINUTES_BY_CARRIER_SQL,
    "cancellation_rate_by_month_and_reason": reports.CANCELLATION_RATE_BY_MONTH_AND_REASON_SQL,
    "build_flight_table": flight_table.BUILD_FLIGHT_TABLE_SQL,
    "load_month_extract": flight_table.LOAD_MONTH_EXTRACT_SQL,
    "upsert_redelivered_flights": current.UPSERT_REDELIVERED_FLIGHTS_SQL,
    "flight_revision_history": current.REVISION_HISTORY_SQL,
    "publish_dashboard_tables": publishing.PUBLISHED_VIEWS_SQL,
    "dedupe_repeated_rows": current.DEDUPE_REPEATED_ROWS_SQL,
    "export_flights_csv": exports.EXPORT_FLIGHTS_CSV_SQL,
    "split_by_delay_cause": exports.SPLIT_BY_DELAY_CAUSE_SQL,
    "positional_extract_fields": extracts.POSITIONAL_EXTRACT_FIELDS_SQL,
    "column_profile": profile.COLUMN_PROFILE_SQL,
    "fill_factor": profile.FILL_FACTOR_SQL,
    "table_shape": profile.TABLE_SHAPE_SQL,
    "preview_rows": sampling.PREVIEW_ROWS_SQL,
    "stream_monthly_delay_trend": delays.MONTHLY_DELAY_TREND_SQL,
    "stream_cause_counts": causes.DELAY_CAUSE_COUNTS_SQL,
    "stream_carrier_arrival_ratio": delays.AVG_ARR_DELAY_BY_CARRIER_SQL,
    "stream_daily_load_volume": running.DAILY_LOAD_VOLUME_SQL,
    "stream_current_flights": current.CURRENT_FLIGHTS_SQL,
    "report_corrections": corrections.REPORT_CORRECTIONS_SQL,
    "stream_turnarounds_at_risk": turnarounds.TURNAROUNDS_AT_RISK_SQL,
}

# Fits and correlations are sums of products; they agree to about 1e-7 relative.
LOOSE = {"delay_forecast_by_carrier", "arr_vs_dep_delay_fit", "airtime_by_distance_group", "temporal_variability"}


def _compare(spark, tables_dir, name):
    result = getattr(jobs, name)(spark, tables_dir)
    actual = [tuple(r) for r in result.collect()]
    con = duckdb_over(tables_dir)
    rel = con.execute(CHECKED[name])
    names = [d[0] for d in rel.description]
    expected = rel.fetchall()
    assert names == result.columns, (names, result.columns)
    tol = 1e-6 if name in LOOSE else 1e-9
    assert_same_rows(actual, expected, rel=tol, abs_tol=tol)


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_matches_reference_sql(spark, sf001, name):
    _compare(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    _compare(spark, odd, name)
