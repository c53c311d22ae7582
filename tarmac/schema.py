"""Declared schemas of the tables tarmac reads and stores.

Column names are lower case. Readers cast known columns to these types by name and pass any other
column through, so a new column in a delivery never breaks a load.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}


def struct(spec: str) -> T.StructType:
    """Build a nullable StructType from ``"name type, name type, ..."``."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# One row per delivered flight record, in the column order of the monthly extracts.
FLIGHTS = struct(
    "flight_id bigint, year int, month int, day_of_month int, day_of_week int, "
    "op_unique_carrier string, op_carrier_airline_id int, op_carrier string, tail_num string, "
    "op_carrier_fl_num int, origin_airport_id int, origin string, origin_city_name string, "
    "origin_state_abr string, origin_state_nm string, dest_airport_id int, dest string, "
    "dest_city_name string, dest_state_abr string, dest_state_nm string, crs_dep_time int, "
    "dep_time double, dep_delay double, dep_delay_new double, dep_del15 double, crs_arr_time int, "
    "arr_time double, arr_delay double, arr_delay_new double, arr_del15 double, cancelled double, "
    "cancellation_code string, diverted double, crs_elapsed_time double, actual_elapsed_time double, "
    "air_time double, flights double, distance double, distance_group int, carrier_delay double, "
    "weather_delay double, nas_delay double, security_delay double, late_aircraft_delay double, "
    "div_airport_landings double, div_reached_dest double, div_actual_elapsed_time double, "
    "div_arr_delay double, div_distance double, extract_file string, loaded_at timestamp"
)

# The cleaned, attributed flight table that the build stores, partitioned by year and month.
FLIGHT_TABLE = struct(
    "flight_id bigint, year int, month int, day_of_week int, day int, date date, "
    "op_unique_carrier string, op_carrier_airline_id int, op_carrier string, tail_num string, "
    "op_carrier_fl_num int, origin_airport_id int, origin string, origin_city_name string, "
    "origin_state_abr string, origin_state_nm string, dest_airport_id int, dest string, "
    "dest_city_name string, dest_state_abr string, dest_state_nm string, crs_dep_time timestamp_ntz, "
    "dep_time string, dep_delay double, dep_delay_new double, dep_del15 double, crs_arr_time string, "
    "arr_time string, arr_delay double, arr_delay_new double, arr_del15 double, cancelled double, "
    "diverted double, crs_elapsed_time double, actual_elapsed_time double, air_time double, "
    "flights double, distance double, distance_group int, carrier_delay double, weather_delay double, "
    "nas_delay double, security_delay double, late_aircraft_delay double, div_airport_landings double, "
    "extract_file string, loaded_at timestamp"
)

# Columns the build removes: empty once unattributed rows are gone.
EMPTY_AFTER_ATTRIBUTION = [
    "cancellation_code",
    "div_reached_dest",
    "div_actual_elapsed_time",
    "div_arr_delay",
    "div_distance",
]

# The pre-aggregated monthly delay reports, one row per (year, month, carrier, airport) report.
DELAY_SUMMARY = struct(
    "summary_id bigint, year int, month int, carrier string, carrier_name string, airport string, "
    "airport_name string, arr_flights double, arr_del15 double, carrier_ct double, weather_ct double, "
    "nas_ct double, security_ct double, late_aircraft_ct double, arr_cancelled double, "
    "arr_diverted double, arr_delay double, carrier_delay double, weather_delay double, "
    "nas_delay double, security_delay double, late_aircraft_delay double"
)

# Raw text lines of monthly extract files.
EXTRACT_LINES = struct("line_id bigint, extract_file string, line_no int, line string")

CARRIER_CODES = struct("code string, description string")
AIRPORT_CODES = struct("code int, description string")

# The four delay causes the cause bins and counts use, with their minute columns.
CAUSES = [
    ("carrier", "carrier_delay"),
    ("weather", "weather_delay"),
    ("nas", "nas_delay"),
    ("security", "security_delay"),
]
