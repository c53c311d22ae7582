"""Delivered versions of flights: stored once each, read as current records or as a history.

A flight can be delivered again in a later extract with revised minutes. The table of versions holds one row
per ``flight_id`` and ``loaded_at``, in a folder for each year of loading. A batch appends the versions that are not
there yet, and only compares itself with the years it was loaded in. So batches can come in any order, twice, or
again after a stop: what part of a batch was stored stays, and the rest follows. Readers take the latest version of
each flight, or all versions with the time they were valid.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import utc_date
from tarmac.schema import FLIGHTS
from tarmac.sources.tables import conform

LOAD_YEAR = "load_year"

# Places that the hashes of repeated keys are kept in, which bounds what is broadcast. They are many more than the
# repeated keys of a hundred million records, or rows that only share a place would be shuffled in growing numbers.
PLACES = 1 << 26

# Folders that a task writes to side by side; with more it sorts the rest of its rows by folder.
OPEN_FOLDERS = 40


def latest_per_flight(
    df: DataFrame, key: str = "flight_id", order: str = "loaded_at", within: list[str] | None = None
) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order`` (ties are identical copies).

    ``row_number() == 1`` lets Spark insert a partial group limit before the shuffle, so copies of
    a hot flight are cut down on the map side. ``within`` adds leading partition columns that the
    input is already clustered by (such as the storage bucket), so no second shuffle is needed.
    """
    w = Window.partitionBy(*(within or []), key).orderBy(F.col(order).desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def split_repeated(df: DataFrame, key: list[str], known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` surely occurs once, and all others.

    Few flight records are delivered again, so only these need to be shuffled as whole rows. Hashes of the keys are counted,
    and those that repeat, or are also in ``known``, are broadcast by place. A row that only shares a place with them is among
    the others too. Null keys count as equal.
    """
    hashed = lambda rows: rows.select(F.xxhash64(*key).alias("_hash"))
    hashes = hashed(df) if known is None else hashed(df).unionByName(hashed(known))
    place = lambda hashed_key: F.pmod(hashed_key, F.lit(PLACES)).alias("_place")
    repeated = F.broadcast(hashes.groupBy("_hash").count().where("count > 1").select(place(F.col("_hash"))).distinct())
    placed = df.select("*", place(F.xxhash64(*key)))
    return tuple(placed.join(repeated, "_place", how).select(*df.columns) for how in ("left_anti", "left_semi"))


def dedupe_repeated_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, comparing every column (nulls equal).

    Only rows that may have a copy are compared, by a hash aggregate with a map-side partial step, so even a row
    copied millions of times reaches the shuffle at most once per task.
    """
    single, others = split_repeated(df, df.columns)
    return single.unionByName(others.dropDuplicates())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


@contextmanager
def folders_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Tables written meanwhile have all folders of a task open at once.

    Otherwise Spark first sorts each task's whole rows by folder, and large tasks spill them to disk.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_FOLDERS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def add_versions(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Append the versions of ``batch`` that the table at ``table`` does not hold yet.

    Copies of one version are cut down before the shuffle, so a flight copied many times cannot overload a task.
    Batches are added one after another; columns that flight records do not have are left out.
    """
    declared = [f.name for f in FLIGHTS.fields]
    version = ["flight_id", "loaded_at"]
    batch = conform(batch, FLIGHTS).select(*declared, F.year(utc_date("loaded_at")).alias(LOAD_YEAR))
    known = None
    if path_exists(spark, table):
        years = [r[0] for r in batch.select(LOAD_YEAR).distinct().collect()]
        known = read_versions(spark, table).where(F.col(LOAD_YEAR).isin(years)).select(*version)
    fresh, others = split_repeated(batch, version, known)
    others = latest_per_flight(others, key="loaded_at", within=["flight_id"])
    if known is not None:
        others = others.join(known, version, "left_anti")
    with folders_side_by_side(batch.sparkSession):
        fresh.unionByName(others).write.mode("append").partitionBy(LOAD_YEAR).parquet(table)


def read_versions(spark: SparkSession, table: str) -> DataFrame:
    """All stored versions; ``load_year`` selects folders."""
    return spark.read.schema(f"{_ddl()}, {LOAD_YEAR} int").parquet(table)


def _ddl() -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLIGHTS.fields)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of each flight."""
    single, others = split_repeated(read_versions(spark, table).drop(LOAD_YEAR), ["flight_id"])
    return single.unionByName(latest_per_flight(others))


def revision_history(versions: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Each flight's versions in order, with the time they were valid and what they changed.

    A version is valid from its own loading until the next one's. ``arr_change`` is its arrival delay less the previous
    version's. With ``as_of`` only the versions valid at that moment are returned: one for each flight known then.
    """
    order = Window.partitionBy("flight_id").orderBy("loaded_at")
    valid_to = F.lead("loaded_at").over(order)
    history = versions.select(
        "flight_id",
        F.row_number().over(order).alias("version"),
        F.col("loaded_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        "dep_delay",
        "arr_delay",
        "cancelled",
        (F.col("arr_delay") - F.lag("arr_delay").over(order)).alias("arr_change"),
    )
    if as_of is None:
        return history
    moment = F.lit(as_of).cast("timestamp")
    return history.where((F.col("valid_from") <= moment) & (F.col("is_current") | (F.col("valid_to") > moment)))


# Reference SQL (DuckDB dialect) over the raw tables.

UPSERT_REDELIVERED_FLIGHTS_SQL = r"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC) AS rn FROM ontime_flights
) WHERE rn = 1
"""

DEDUPE_REPEATED_ROWS_SQL = r"""
SELECT DISTINCT * FROM ontime_flights
"""

CURRENT_FLIGHTS_SQL = r"""
SELECT flight_id, loaded_at, extract_file, dep_delay, arr_delay, carrier_delay, cancelled FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY loaded_at DESC) AS rn FROM ontime_flights
) WHERE rn = 1
"""

REVISION_HISTORY_SQL = r"""
SELECT flight_id, CAST(row_number() OVER w AS INTEGER) AS version, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to,
       lead(loaded_at) OVER w IS NULL AS is_current, dep_delay, arr_delay, cancelled,
       arr_delay - lag(arr_delay) OVER w AS arr_change
FROM (SELECT DISTINCT flight_id, loaded_at, dep_delay, arr_delay, cancelled FROM ontime_flights)
WINDOW w AS (PARTITION BY flight_id ORDER BY loaded_at)
"""
