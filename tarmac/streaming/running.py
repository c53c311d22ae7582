"""Running reports over a stream of flight records.

Each report keeps additive state (sums and counts per key) in Spark's state store, so records may
arrive in any order and batch size, and a late record still counts. After every micro-batch the
complete result is published with ``foreachBatch``: overwriting the published table with the same
batch's result is idempotent, so a restart that replays a batch neither loses nor repeats input.
Progress lives in the query's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import month_label, trim_key, utc_date
from tarmac.operators.causes import all_causes_present
from tarmac.plans.current import add_versions, read_current
from tarmac.schema import CAUSES


def parquet_stream(spark: SparkSession, source: str, schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files at ``source`` read as a stream.

    ``source`` is a folder that receives new files, or a single file (then its folder is watched
    for files of that name only).
    """
    schema = schema if schema is not None else spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(path):
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def flight_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, source, max_files_per_trigger=max_files_per_trigger)


def run_to_completion(
    stream: DataFrame,
    publish: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    name: str | None = None,
) -> None:
    """Process everything available now, micro-batch by micro-batch, then stop."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(publish)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def publish_overwrite(path: str, finish: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` callback replacing the table at ``path`` with the finished result."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        finish(batch).repartition(1).write.mode("overwrite").parquet(path)

    return publish


# State builders: additive aggregates over a stream, and the finishing projection.

def monthly_delay_trend_state(stream: DataFrame, cap: float = 60) -> DataFrame:
    under = stream.filter(F.col("arr_delay").isNotNull() & (F.col("arr_delay") < F.lit(cap)))
    return under.groupBy(month_label("month").alias("month")).agg(
        F.sum("arr_delay").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )


def monthly_delay_trend_finish(state: DataFrame) -> DataFrame:
    return state.select("month", (F.col("_sum") / F.col("_n")).alias("value"))


def cause_counts_state(stream: DataFrame) -> DataFrame:
    counted = stream.filter(all_causes_present())
    return counted.groupBy(F.lit(1).alias("_k")).agg(
        *[F.count_if(F.col(column) > 0).alias(cause) for cause, column in CAUSES]
    )


def cause_counts_finish(state: DataFrame) -> DataFrame:
    # A sum over no group still has a row, so that a stream without countable records gives zeros.
    totals = state.agg(*[F.coalesce(F.sum(cause), F.lit(0)).alias(cause) for cause, _ in CAUSES])
    return totals.unpivot([], [cause for cause, _ in CAUSES], "cause", "flights")


def carrier_arrival_ratio_state(stream: DataFrame) -> DataFrame:
    rows = stream.filter(F.col("arr_delay").isNotNull() & F.col("flights").isNotNull())
    return rows.groupBy(trim_key("op_unique_carrier").alias("carrier")).agg(
        F.sum("arr_delay").alias("_minutes"), F.sum("flights").alias("_weight")
    )


def carrier_arrival_ratio_finish(state: DataFrame) -> DataFrame:
    return state.select("carrier", F.try_divide(F.col("_minutes"), F.col("_weight")).alias("value"))


def daily_load_volume_state(stream: DataFrame, late: float = 15) -> DataFrame:
    return stream.groupBy(
        utc_date("loaded_at").alias("load_date"), trim_key("op_unique_carrier").alias("carrier")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("arr_delay") >= late).alias("late"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled"),
    )


def daily_load_volume_finish(state: DataFrame) -> DataFrame:
    return state


RUNNING_REPORTS = {
    "monthly_delay_trend": (monthly_delay_trend_state, monthly_delay_trend_finish),
    "cause_counts": (cause_counts_state, cause_counts_finish),
    "carrier_arrival_ratio": (carrier_arrival_ratio_state, carrier_arrival_ratio_finish),
    "daily_load_volume": (daily_load_volume_state, daily_load_volume_finish),
}


def run_running_report(
    spark: SparkSession, report: str, source: str, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Bring the published result of one running report up to date with ``source``.

    ``folder`` holds the checkpoint and the published table; calling again resumes where the
    previous run stopped. Returns the published table.
    """
    state_of, finish = RUNNING_REPORTS[report]
    stream = flight_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    published = f"{folder}/result"
    run_to_completion(
        state_of(stream), publish_overwrite(published, finish), f"{folder}/checkpoint", output_mode="complete"
    )
    return spark.read.parquet(published)


def run_current_flights(
    spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the current records (one row per flight, latest delivery wins) up to date.

    Each micro-batch adds its new versions to the stored table, so a replayed batch after a restart changes
    nothing. Returns the current records of the stored table.
    """
    table = f"{folder}/table"
    stream = flight_stream(spark, source, max_files_per_trigger=max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        add_versions(batch.sparkSession, batch, table)

    run_to_completion(stream, upsert, f"{folder}/checkpoint", output_mode="append")
    return read_current(spark, table)


# Reference SQL (DuckDB dialect) for the one running report that has no batch twin.

DAILY_LOAD_VOLUME_SQL = r"""
SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date,
       regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE arr_delay >= 15) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS cancelled
FROM ontime_flights GROUP BY 1, 2
"""
