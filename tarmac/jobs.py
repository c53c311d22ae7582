"""One function per report or job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder of Parquet tables: ``ontime_flights``, ``delay_summary``,
``extract_lines``, ``carrier_codes`` and ``airport_codes``. Jobs that store tables, reports,
checkpoints or models keep them under the session's ``spark.checkpoint.dir`` (see
``tarmac.session.job_dir``), in a folder per job and input, so a re-run resumes or replaces its
own output. Each function returns its result as a DataFrame.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators import causes, change_points, dashboards, delays, disruption, effects, knock_on, lookups, network, patterns, profile, quality, reports, sampling, stats, text_reports
from tarmac.operators.cleaning import drop_unattributed
from tarmac.plans import corrections, current, delay_summaries, exports, flight_table, models, publishing
from tarmac.session import checkpoint_root, job_dir
from tarmac.sources.csv_io import read_report, union_extracts, write_report
from tarmac.sources.extracts import parse_extract_lines as _parse_lines
from tarmac.sources.extracts import positional_extract_fields as _positional
from tarmac.sources.lookups import clean_airport_lookup as _clean_airports
from tarmac.sources.lookups import clean_carrier_lookup as _clean_carriers
from tarmac.sources.tables import read_table, table_path
from tarmac.streaming import ingest, running, turnarounds

FLIGHT_COLUMNS = [f.name for f in S.FLIGHTS.fields]


# Inputs -----------------------------------------------------------------------------------------

def flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ontime_flights")


def attributed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight rows carrying a carrier-delay value: the attributed records the statistics describe."""
    return drop_unattributed(flights(spark, tables_dir))


def carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_carriers(read_table(spark, tables_dir, "carrier_codes"))


def airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_airports(read_table(spark, tables_dir, "airport_codes"))


def summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delay_summary")


def extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "extract_lines")


def _report(spark: SparkSession, tables_dir: str, job: str, df: DataFrame, key: list[str], schema: str) -> DataFrame:
    """Write the headerless tab-separated report ordered by key bytes and return it as stored."""
    path = f"{job_dir(spark, job, tables_dir)}/report"
    write_report(df, path, key)
    return read_report(spark, path, S.struct(schema))


def _write_json(spark: SparkSession, path: str, payload: dict) -> None:
    spark.createDataFrame([(json.dumps(payload, default=str),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


# Sources, sinks and stored tables ---------------------------------------------------------------

def build_flight_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned, attributed flight table, stored by year and month."""
    target = f"{job_dir(spark, 'build_flight_table', tables_dir)}/table"
    return flight_table.build_flight_table(spark, table_path(tables_dir, "ontime_flights"), target)


def load_month_extract(spark: SparkSession, tables_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Load the latest (or the given) month into a table holding every other month.

    Other months are loaded too if rows of theirs were delivered since the last load; months without
    new rows are not touched. Without deliveries there is nothing to load and no row.
    """
    delivered = flights(spark, tables_dir)
    if delivered.isEmpty():
        return spark.createDataFrame([], S.FLIGHT_TABLE)
    if year is None or month is None:
        year, month = flight_table.latest_period(delivered)
    target = f"{job_dir(spark, 'load_month_extract', tables_dir)}/table"
    seen = f"{target}-deliveries"
    deliveries = delivered.groupBy("year", "month").agg(F.count(F.lit(1)).alias("delivered"), F.max("loaded_at").alias("newest"))
    now = deliveries.collect()  # one row for each month
    before = spark.read.parquet(seen).collect() if current.path_exists(spark, f"{seen}/_SUCCESS") else []
    changed = [r for r in now if r not in before and (r.year, r.month) != (year, month)]
    if changed:
        months = spark.createDataFrame([(r.year, r.month) for r in changed], "year int, month int")
        others = delivered.join(F.broadcast(months), ["year", "month"], "left_semi").select(delivered.columns)
        flight_table.write_by_period(flight_table.clean_flights(others), target)
    loaded = flight_table.load_month_extract(spark, delivered, target, year, month)
    # Written last: after a stop, the months above are loaded again.
    spark.createDataFrame(now, deliveries.schema).repartition(1).write.mode("overwrite").parquet(seen)
    return loaded


def parse_extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows parsed from raw extract lines; short and headerless lines go to quarantine."""
    folder = job_dir(spark, "parse_extract_lines", tables_dir)
    lines = extract_lines(spark, tables_dir)
    parsed = _parse_lines(lines)
    parsed.rows.write.mode("overwrite").parquet(f"{folder}/rows")
    parsed.quarantine.write.mode("overwrite").parquet(f"{folder}/quarantine")
    rows, held = spark.read.parquet(f"{folder}/rows"), spark.read.parquet(f"{folder}/quarantine")
    # The files state their row counts, so that nothing is read again.
    _write_json(spark, f"{folder}/counts", {"read": lines.count(), "parsed": rows.count(), "quarantined": held.count()})
    return rows


def positional_extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _positional(extract_lines(spark, tables_dir))


def split_by_delay_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole rows written to one folder per cause; returns (cause, row) pairs as stored."""
    folder = job_dir(spark, "split_by_delay_cause", tables_dir)
    binned, counts = exports.split_by_delay_cause(spark, flights(spark, tables_dir), f"{folder}/bins")
    _write_json(spark, f"{folder}/counts", counts)
    return binned.select(
        "cause", "flight_id", "year", "month", "op_unique_carrier",
        "carrier_delay", "weather_delay", "nas_delay", "security_delay",
    )


def upsert_redelivered_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every delivery into the stored versions; returns one row per flight, the latest delivery winning."""
    table = f"{job_dir(spark, 'upsert_redelivered_flights', tables_dir)}/versions"
    current.add_versions(spark, flights(spark, tables_dir), table)
    return current.read_current(spark, table)


def flight_revision_history(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Every delivered version of each flight with the time it was valid, or those valid at ``as_of``."""
    table = f"{job_dir(spark, 'flight_revision_history', tables_dir)}/versions"
    current.add_versions(spark, flights(spark, tables_dir), table)
    return current.revision_history(current.read_versions(spark, table), as_of)


def dedupe_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows removed; the number removed is recorded beside the stored table."""
    folder = job_dir(spark, "dedupe_repeated_rows", tables_dir)
    delivered = flights(spark, tables_dir)
    current.dedupe_repeated_rows(delivered).write.mode("overwrite").parquet(f"{folder}/table")
    unique = spark.read.parquet(f"{folder}/table").select(*FLIGHT_COLUMNS)
    rows_in, rows_out = delivered.count(), unique.count()
    _write_json(spark, f"{folder}/removed", {"rows_in": rows_in, "rows_out": rows_out, "removed": rows_in - rows_out})
    return unique


def export_flights_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV export into a fresh folder, read back with the declared flight schema."""
    folder = f"{job_dir(spark, 'export_flights_csv', tables_dir)}/export-{uuid.uuid4().hex}"
    return exports.export_flights_csv(spark, flights(spark, tables_dir), folder)


def clean_carrier_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carriers(spark, tables_dir)


def clean_airport_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airports(spark, tables_dir)


def validate_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations, one row per (row, rule). Violations are stored as a quarantine table and
    the rows without any as the clean table; the count per rule is observed while the quarantine
    is written."""
    folder = job_dir(spark, "validate_flight_rows", tables_dir)
    annotated = quality.annotate_violations(
        flights(spark, tables_dir), read_table(spark, tables_dir, "airport_codes"), read_table(spark, tables_dir, "carrier_codes")
    )
    counts = Observation("rule_counts")
    violations = annotated.select("flight_id", "loaded_at", F.inline("violations"))
    violations = violations.observe(counts, *[F.count_if(F.col("rule") == r).alias(r) for r in quality.RULES])
    violations.write.mode("overwrite").parquet(f"{folder}/quarantine")
    _write_json(spark, f"{folder}/rule_counts", counts.get)
    annotated.filter(F.size("violations") == 0).drop("violations").write.mode("overwrite").parquet(f"{folder}/clean")
    return spark.read.parquet(f"{folder}/quarantine")


# Delay ratios and monthly reports (each also written as a tab-separated report) ------------------

def avg_arr_delay_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = delays.avg_arr_delay_by_carrier(flights(spark, tables_dir))
    return _report(spark, tables_dir, "avg_arr_delay_by_carrier", df, ["carrier"], "carrier string, value double")


def avg_dep_delay_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = delays.avg_dep_delay_by_carrier(flights(spark, tables_dir))
    return _report(spark, tables_dir, "avg_dep_delay_by_carrier", df, ["carrier"], "carrier string, value double")


def avg_carrier_caused_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = delays.avg_carrier_caused_delay(flights(spark, tables_dir))
    return _report(spark, tables_dir, "avg_carrier_caused_delay", df, ["carrier"], "carrier string, value double")


def avg_nas_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = delays.avg_nas_delay(flights(spark, tables_dir))
    return _report(spark, tables_dir, "avg_nas_delay", df, ["carrier"], "carrier string, value double")


def avg_arr_delay_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = delays.avg_arr_delay_by_state(flights(spark, tables_dir))
    return _report(spark, tables_dir, "avg_arr_delay_by_state", df, ["state"], "state string, value double")


def avg_delay_from_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = delays.avg_delay_from_summary(summary(spark, tables_dir))
    return _report(spark, tables_dir, "avg_delay_from_summary", df, ["carrier"], "carrier string, value double")


def summary_totals_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = delays.summary_totals_by_carrier(summary(spark, tables_dir))
    return _report(
        spark, tables_dir, "summary_totals_by_carrier", df, ["carrier"],
        "carrier string, arr_flights double, arr_del15 double, arr_cancelled double, arr_diverted double, arr_delay double",
    )


def monthly_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = delays.monthly_cancellations(flights(spark, tables_dir))
    return _report(spark, tables_dir, "monthly_cancellations", df, ["month"], "month string, cancellations bigint, flights bigint")


def monthly_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = delays.monthly_delay_trend(flights(spark, tables_dir))
    return _report(spark, tables_dir, "monthly_delay_trend", df, ["month"], "month string, value double")


def delay_cause_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return causes.delay_cause_counts(flights(spark, tables_dir))


def carrier_cause_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return causes.carrier_cause_counts(flights(spark, tables_dir))


def reports_from_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six delay reports straight from raw extract lines, each also written as a text report.

    The lines that each report had to drop are counted in the text report ``dropped_lines``.
    """
    folder = job_dir(spark, "reports_from_text_lines", tables_dir)
    found = text_reports.line_reports(_parse_lines(extract_lines(spark, tables_dir)).rows)
    found.write.mode("overwrite").parquet(f"{folder}/counted")
    found = spark.read.parquet(f"{folder}/counted")
    used = F.col("fate") == text_reports.USED
    for name in text_reports.LINE_REPORTS:
        write_report(found.where(used & (F.col("report") == name)).select("key", "value"), f"{folder}/{name}", "key")
    write_report(found.where(~used).select("report", "fate", "lines"), f"{folder}/dropped_lines", ["report", "fate"])
    return found.where(used).select("report", "key", "lines", "value")


# Profiles and descriptive statistics over the attributed rows ---------------------------------

def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_profile(attributed(spark, tables_dir))


def fill_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.fill_factor(attributed(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the cleaned table and the number of columns the build stores."""
    cleaned = flight_table.clean_flights(flights(spark, tables_dir))
    return profile.table_shape(cleaned)


def dep_delay_stats_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.dep_delay_stats_by_carrier(attributed(spark, tables_dir)).select(
        "carrier", "min_delay", "max_delay", "flights", "mean_delay", F.col("position").cast("int")
    )


def dep_vs_arr_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.dep_vs_arr_by_carrier(attributed(spark, tables_dir))


def count_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.count_airports(attributed(spark, tables_dir))


def airports_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.airports_per_carrier(attributed(spark, tables_dir), carriers(spark, tables_dir))


def distinct_carrier_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.distinct_carrier_codes(flights(spark, tables_dir))


def state_carrier_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.state_carrier_stats(attributed(spark, tables_dir), carriers(spark, tables_dir))


def state_carrier_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.state_carrier_grid(attributed(spark, tables_dir), carriers(spark, tables_dir))


def state_carrier_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.state_carrier_matrix(attributed(spark, tables_dir), carriers(spark, tables_dir))


def heatmap_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.heatmap_slice(attributed(spark, tables_dir), carriers(spark, tables_dir))


def delay_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.delay_distribution(attributed(spark, tables_dir))


def flight_share_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.flight_share_by_carrier(attributed(spark, tables_dir))


def mean_delay_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.mean_delay_share(attributed(spark, tables_dir))


def carrier_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.carrier_labels(flights(spark, tables_dir), carriers(spark, tables_dir))


def flights_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.flights_with_names(flights(spark, tables_dir), carriers(spark, tables_dir), airports(spark, tables_dir))


def known_carrier_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.known_carrier_flights(flights(spark, tables_dir), read_table(spark, tables_dir, "carrier_codes"))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.preview(attributed(spark, tables_dir), ["flight_id", "loaded_at"], 5, sampling.PREVIEW_COLUMNS)


def sample_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.sample_rows(attributed(spark, tables_dir), 8, 0, sampling.SAMPLE_COLUMNS)


def combined_flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored flight rows plus rows parsed from raw lines, appended by column name."""
    cols = ["flight_id", "line_id", "loaded_at", "year", "month", "day_of_month", "op_unique_carrier",
            "origin_airport_id", "dep_delay", "arr_delay", "carrier_delay"]
    stored = flights(spark, tables_dir)
    parsed = _parse_lines(extract_lines(spark, tables_dir)).rows
    sides = [df.select(*[c for c in cols if c in df.columns]) for df in (stored, parsed)]
    return union_extracts(*sides).select(*cols)


# Dashboard tables over every flight row --------------------------------------------------------

def dep_delay_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.dep_delay_by_origin(flights(spark, tables_dir), airports(spark, tables_dir))


def arr_delay_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.arr_delay_by_origin(flights(spark, tables_dir), airports(spark, tables_dir))


def delay_by_state_and_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.delay_by_state_and_airport(flights(spark, tables_dir))


def usually_delayed_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.usually_delayed_routes(flights(spark, tables_dir))


def temporal_variability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.temporal_variability(flights(spark, tables_dir))


def monthly_trend_and_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return causes.monthly_trend_and_causes(flights(spark, tables_dir))


def best_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.best_carriers(flights(spark, tables_dir), carriers(spark, tables_dir))


def carrier_vs_nas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.carrier_vs_nas(flights(spark, tables_dir))


def delay_probability_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.delay_probability_heatmap(flights(spark, tables_dir))


def delay_probability_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.delay_probability_by_state(flights(spark, tables_dir))


def airtime_by_distance_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.airtime_by_distance_group(flights(spark, tables_dir))


def delay_forecast_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboards.delay_forecast_by_carrier(flights(spark, tables_dir))


def publish_dashboard_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the tables behind all dashboard views as one edition; returns their sizes as readers find them."""
    folder = job_dir(spark, "publish_dashboard_tables", tables_dir)
    tables = publishing.dashboard_tables(flights(spark, tables_dir), carriers(spark, tables_dir), airports(spark, tables_dir))
    publishing.publish_tables(spark, tables, folder)
    published = publishing.published_tables(spark, folder, list(tables))
    return reduce(DataFrame.unionByName, [t.agg(F.lit(name).alias("view"), F.count("*").alias("row_count")) for name, t in published.items()])


# Further reports ------------------------------------------------------------------------------

def cancellations_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cancellations_by_reason(flights(spark, tables_dir))


def cancellation_rate_by_month_and_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled flights per calendar month and reason, all years pooled, with their share."""
    return reports.cancellation_rate_by_month_and_reason(flights(spark, tables_dir))


def top_cancelling_carrier_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_cancelling_carrier_by_month(flights(spark, tables_dir))


def busiest_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_airports(flights(spark, tables_dir), airports(spark, tables_dir))


def route_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_delay_stats(flights(spark, tables_dir))


def summary_flight_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.summary_flight_reconciliation(flights(spark, tables_dir), summary(spark, tables_dir))


def late_and_misfiled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_and_misfiled_rows(flights(spark, tables_dir))


def aircraft_rotation_ripple(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.aircraft_rotation_ripple(current.latest_per_flight(flights(spark, tables_dir)))


def carrier_late_rate_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.carrier_late_rate_by_year(flights(spark, tables_dir))


def arr_vs_dep_delay_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.arr_vs_dep_delay_fit(flights(spark, tables_dir))


def summary_cause_minutes_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.summary_cause_minutes_by_carrier(summary(spark, tables_dir))


def build_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly carrier-and-airport delay report, stored as a table ``delay_summary`` that the reports can read."""
    folder = job_dir(spark, "build_delay_summary", tables_dir)
    report = disruption.delay_summary(current.latest_per_flight(flights(spark, tables_dir)))
    report.write.mode("overwrite").parquet(table_path(folder, "delay_summary"))
    return summary(spark, folder).select(report.columns)


def report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every figure of the monthly delay report that a later load month changed; the current report is stored beside them."""
    return corrections.add_deliveries(spark, flights(spark, tables_dir), job_dir(spark, "report_corrections", tables_dir))


def airport_daily_disruption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which an airport's disrupted departures stood out from its four weeks before."""
    return disruption.airport_daily_disruption(current.latest_per_flight(flights(spark, tables_dir)))


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned onward connections per airport and carrier, and the share missed."""
    return disruption.missed_connections(current.latest_per_flight(flights(spark, tables_dir)))


def delay_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late flights that held up the aircraft's next ones, with the flights and minutes they set off."""
    return knock_on.delay_chains(current.latest_per_flight(flights(spark, tables_dir)))


def delay_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods between lasting changes of the arrival delay, for each carrier and origin airport."""
    return change_points.delay_change_points(current.latest_per_flight(flights(spark, tables_dir)))


def late_flight_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of carrier, airports, weekday and hour that are late far more often than all flights."""
    checkpoint_root(spark)
    return patterns.late_flight_patterns(current.latest_per_flight(flights(spark, tables_dir)))


def cancellation_rebooking_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from each cancelled flight to the next one on its route."""
    return knock_on.cancellation_rebooking_wait(current.latest_per_flight(flights(spark, tables_dir)))


def crowding_delay_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How departure delays grow with the number of departures around the same time."""
    return knock_on.crowding_delay_by_airport(current.latest_per_flight(flights(spark, tables_dir)))


def trailing_year_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's departure delay quantiles over the trailing year, from stored monthly summaries."""
    stored = f"{job_dir(spark, 'trailing_year_delay_quantiles', tables_dir)}/monthly"
    flight_table.write_by_period(delay_summaries.monthly_delay_counts(flights(spark, tables_dir)), stored)
    return delay_summaries.trailing_delay_quantiles(spark.read.schema(delay_summaries.SUMMARY).parquet(stored))


def on_time_rate_by_carrier_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly on-time and cancellation percentages per carrier over current flight records."""
    return reports.on_time_rate_by_carrier_month(current.latest_per_flight(flights(spark, tables_dir)))


def cause_minutes_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late minutes per carrier and cause from current flight records, with each cause's share."""
    return reports.cause_minutes_by_carrier(current.latest_per_flight(flights(spark, tables_dir)))


def approx_airports_per_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_airports_per_carrier(flights(spark, tables_dir))


def approx_delay_quantiles_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_delay_quantiles_by_carrier(flights(spark, tables_dir))


def carrier_airport_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay of each carrier and each origin airport, with the other's part taken out."""
    checkpoint_root(spark)
    return effects.carrier_airport_effects(flights(spark, tables_dir))


def ripple_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.ripple_rank(flights(spark, tables_dir))


def ripple_rank_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The late-traffic ripple ranking within each carrier's route network."""
    return network.ripple_rank_by_carrier(flights(spark, tables_dir))


def late_arrival_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-arrival probability per 2020 flight from a model trained on 2010-2019."""
    folder = job_dir(spark, "late_arrival_classifier", tables_dir)
    return models.late_arrival_classifier(spark, flights(spark, tables_dir), folder).predictions


def arrival_delay_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted arrival-delay minutes per 2020 flight from a model trained on 2010-2019."""
    folder = job_dir(spark, "arrival_delay_regression", tables_dir)
    return models.arrival_delay_regression(spark, flights(spark, tables_dir), folder).predictions


# Streams: each processes everything available, resuming from its checkpoint ----------------------

def stream_extract_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "stream_extract_ingest", tables_dir)
    return ingest.run_extract_ingest(spark, table_path(tables_dir, "extract_lines"), folder)


def stream_monthly_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "stream_monthly_delay_trend", tables_dir)
    return running.run_running_report(spark, "monthly_delay_trend", table_path(tables_dir, "ontime_flights"), folder)


def stream_cause_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "stream_cause_counts", tables_dir)
    return running.run_running_report(spark, "cause_counts", table_path(tables_dir, "ontime_flights"), folder)


def stream_carrier_arrival_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "stream_carrier_arrival_ratio", tables_dir)
    return running.run_running_report(spark, "carrier_arrival_ratio", table_path(tables_dir, "ontime_flights"), folder)


def stream_daily_load_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "stream_daily_load_volume", tables_dir)
    return running.run_running_report(spark, "daily_load_volume", table_path(tables_dir, "ontime_flights"), folder)


def stream_current_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "stream_current_flights", tables_dir)
    table = running.run_current_flights(spark, table_path(tables_dir, "ontime_flights"), folder)
    return table.select("flight_id", "loaded_at", "extract_file", "dep_delay", "arr_delay", "carrier_delay", "cancelled")


def stream_turnarounds_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "stream_turnarounds_at_risk", tables_dir)
    return turnarounds.run_turnaround_warnings(spark, table_path(tables_dir, "ontime_flights"), folder)
