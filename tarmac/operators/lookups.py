"""Joins against the carrier and airport lookups.

Lookups are small reference tables, which Spark broadcasts while they are under its byte threshold. A
lookup that outgrows it is joined by a shuffle and does not take down the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import trim_key

def with_carrier_names(df: DataFrame, carriers: DataFrame, key: str = "carrier", name: str = "carrier_name") -> DataFrame:
    """Add the carrier description; a code missing from the lookup stands as its own name."""
    names = carriers.select(F.col("code").alias("_code"), F.col("description").alias("_desc"))
    joined = df.join(names, df[key] == names["_code"], "left")
    return joined.withColumn(name, F.coalesce(F.col("_desc"), F.col(key))).drop("_code", "_desc")


def with_airport_names(df: DataFrame, airports: DataFrame, key: str = "origin_airport_id", name: str = "origin_name") -> DataFrame:
    """Add the airport description; an unknown id stands as itself in decimal."""
    names = airports.select(F.col("code").alias("_code"), F.col("description").alias("_desc"))
    joined = df.join(names, df[key] == names["_code"], "left")
    return joined.withColumn(name, F.coalesce(F.col("_desc"), F.col(key).cast("string"))).drop("_code", "_desc")


def known_carriers_only(df: DataFrame, carriers: DataFrame, key: str = "carrier", code: str | None = None) -> DataFrame:
    """Keep rows whose carrier is a lookup code (exact match); optionally one carrier only.

    A semi join, so a code listed twice in the lookup does not multiply rows.
    """
    codes = carriers.select(F.col("code").alias("_code"))
    if code is not None:
        df = df.filter(F.col(key) == F.lit(code))
        codes = codes.filter(F.col("_code") == F.lit(code))
    return df.join(codes, df[key] == codes["_code"], "left_semi")


def with_carrier_label(df: DataFrame, carriers: DataFrame, key: str = "carrier") -> DataFrame:
    """Add ``name`` and the unique display label ``code: name``."""
    named = with_carrier_names(df, carriers, key=key, name="name")
    return named.withColumn("label", F.concat_ws(": ", F.col(key), F.col("name")))


def carrier_labels(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """One label per carrier that flies (trimmed code), named from the lookup or by its code."""
    flown = flights.select(trim_key("op_unique_carrier").alias("carrier")).distinct()
    return with_carrier_label(flown, carriers).select("carrier", "name", "label")


def flights_with_names(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Every flight row with its carrier and origin airport names (map-side joins, no shuffle)."""
    base = flights.select(
        "flight_id", "loaded_at", trim_key("op_unique_carrier").alias("carrier"), "origin_airport_id"
    )
    named = with_carrier_names(base, carriers)
    named = with_airport_names(named, airports)
    return named.select("flight_id", "loaded_at", "carrier", "carrier_name", "origin_airport_id", "origin_name")


def known_carrier_flights(flights: DataFrame, carriers: DataFrame, code: str | None = None) -> DataFrame:
    """Flight rows whose trimmed carrier appears in the lookup, optionally only ``code``."""
    base = flights.select("flight_id", "loaded_at", trim_key("op_unique_carrier").alias("carrier"))
    return known_carriers_only(base, carriers, code=code)


# Reference SQL (DuckDB dialect) over the raw tables, stating each result independently of Spark.

CLEAN_CARRIER_LOOKUP_SQL = r"""
SELECT code, max(description) AS description FROM carrier_codes GROUP BY code
"""

CLEAN_AIRPORT_LOOKUP_SQL = r"""
SELECT code, max(description) AS description FROM airport_codes GROUP BY code
"""

CARRIER_LABELS_SQL = r"""
WITH flown AS (
  SELECT DISTINCT regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier
  FROM ontime_flights
),
lookup AS (SELECT code, max(description) AS description FROM carrier_codes GROUP BY code)
SELECT carrier, coalesce(description, carrier) AS name, carrier || ': ' || coalesce(description, carrier) AS label
FROM flown LEFT JOIN lookup ON lookup.code = flown.carrier
"""

FLIGHTS_WITH_NAMES_SQL = r"""
WITH c AS (SELECT code, max(description) AS description FROM carrier_codes GROUP BY code),
     a AS (SELECT code, max(description) AS description FROM airport_codes GROUP BY code),
     f AS (
       SELECT flight_id, loaded_at,
              regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier,
              origin_airport_id
       FROM ontime_flights
     )
SELECT f.flight_id, f.loaded_at, f.carrier, coalesce(c.description, f.carrier) AS carrier_name,
       f.origin_airport_id, coalesce(a.description, CAST(f.origin_airport_id AS VARCHAR)) AS origin_name
FROM f LEFT JOIN c ON c.code = f.carrier LEFT JOIN a ON a.code = f.origin_airport_id
"""

KNOWN_CARRIER_FLIGHTS_SQL = r"""
SELECT flight_id, loaded_at, carrier
FROM (
  SELECT flight_id, loaded_at,
         regexp_replace(op_unique_carrier, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS carrier
  FROM ontime_flights
)
WHERE carrier IN (SELECT code FROM carrier_codes)
"""
