"""What one flight does to others: delays passed on by its aircraft, the wait after a cancellation, crowding.

All three describe current flights: pass one record per flight (``plans.current.latest_per_flight``). Times are
scheduled ones, in minutes since 1970; 2400 is the midnight that ends a date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import flight_date, hhmm_valid, trim_key
from tarmac.operators.reports import LATE_MINUTES


def _minute(clock: str) -> Column:
    """Date and HHMM clock as one number; null if either is invalid."""
    minute = F.unix_date(flight_date("year", "month", "day_of_month")) * F.lit(1440) + F.col(clock) - F.floor(F.col(clock) / 100) * 40
    return F.when(hhmm_valid(clock), minute.cast("long"))


def delay_chains(current: DataFrame, late: float = LATE_MINUTES, turnaround: int = 30) -> DataFrame:
    """``(root_flight_id, tail_num, held_up, held_minutes)``: what each first late flight set off.

    A departure ``late`` or more minutes late is held up if the aircraft's flight before it arrived as late and left
    less than ``turnaround`` minutes. It belongs to the root of that flight; any other flight is its own root. Flights of
    an aircraft follow each other across midnight. Roots without held-up flights have no row.
    """
    flown = current.where("cancelled = 0 and tail_num is not null").select(
        "flight_id", "tail_num", "dep_delay", "arr_delay", _minute("crs_dep_time").alias("departs"), _minute("crs_arr_time").alias("arrives"),
        (F.col("crs_arr_time") < F.col("crs_dep_time")).alias("overnight"),
    ).where("departs is not null and arrives is not null")
    order = Window.partitionBy("tail_num").orderBy("departs", "flight_id")
    ready = F.col("arrives") + F.when(F.col("overnight"), 1440).otherwise(0) + F.col("arr_delay")
    held = (
        (F.col("dep_delay") >= late)
        & (F.lag("arr_delay").over(order) >= late)
        & (F.lag("ready").over(order) > F.col("departs") - turnaround)
    )
    linked = flown.withColumn("ready", ready).withColumn("held", F.coalesce(held, F.lit(False)))
    root = F.last(F.when(~F.col("held"), F.col("flight_id")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        linked.withColumn("root_flight_id", root)
        .where("held")
        .groupBy("root_flight_id", "tail_num")
        .agg(F.count("*").alias("held_up"), F.sum("dep_delay").alias("held_minutes"))
    )


def cancellation_rebooking_wait(current: DataFrame) -> DataFrame:
    """``(flight_id, carrier, same_carrier_wait, any_carrier_wait)`` for each cancelled flight.

    The waits are the minutes until the next flight on the route that is not cancelled, the same minute included, with
    its own carrier and with any; null if none follows. Each route is read once, from its last flight to its first.
    """
    flights = current.select(
        "flight_id", "origin_airport_id", "dest_airport_id", "cancelled", trim_key("op_unique_carrier").alias("carrier"), _minute("crs_dep_time").alias("departs")
    ).where("departs is not null")
    route = ["origin_airport_id", "dest_airport_id"]

    def wait(*keys: str) -> Column:
        later = Window.partitionBy(*keys).orderBy(F.desc("departs")).rangeBetween(Window.unboundedPreceding, 0)
        return F.min(F.when(F.col("cancelled") == 0, F.col("departs"))).over(later) - F.col("departs")

    timed = flights.withColumn("same_carrier_wait", wait(*route, "carrier")).withColumn("any_carrier_wait", wait(*route))
    return timed.where("cancelled = 1").select("flight_id", "carrier", "same_carrier_wait", "any_carrier_wait")


def crowding_delay_by_airport(current: DataFrame, minutes: int = 30) -> DataFrame:
    """``(origin_airport_id, flights, mean_crowd, mean_delay, minutes_per_flight)`` for each airport.

    A flight's crowd is the number of other departures planned at most ``minutes`` before or after its own, cancelled
    ones included. ``minutes_per_flight`` is the slope of the least-squares line of the departure delay on the crowd, null
    if the crowd never differs. Flights are counted by minute first, and only these counts are looked through.
    """
    at = current.select("origin_airport_id", "dep_delay", _minute("crs_dep_time").alias("departs")).where("departs is not null")
    by_minute = at.groupBy("origin_airport_id", "departs").agg(
        F.count("*").alias("planned"), F.count("dep_delay").alias("n"), F.sum("dep_delay").alias("delay")
    )
    around = Window.partitionBy("origin_airport_id").orderBy("departs").rangeBetween(-minutes, minutes)
    crowded = by_minute.withColumn("crowd", (F.sum("planned").over(around) - 1).cast("double")).where("n > 0")
    sums = crowded.groupBy("origin_airport_id").agg(
        F.sum("n").alias("flights"),
        F.sum("delay").alias("delays"),
        F.sum(F.col("n") * F.col("crowd")).alias("crowds"),
        F.sum(F.col("n") * F.col("crowd") ** 2).alias("squares"),
        F.sum(F.col("delay") * F.col("crowd")).alias("products"),
    )
    spread = F.col("flights") * F.col("squares") - F.col("crowds") ** 2
    slope = F.try_divide(F.col("flights") * F.col("products") - F.col("crowds") * F.col("delays"), spread)
    return sums.select(
        "origin_airport_id",
        "flights",
        (F.col("crowds") / F.col("flights")).alias("mean_crowd"),
        (F.col("delays") / F.col("flights")).alias("mean_delay"),
        slope.alias("minutes_per_flight"),
    )
