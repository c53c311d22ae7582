"""Combinations of carrier, airports, weekday and hour whose flights are late far more often than others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import flight_date, iso_weekday, scheduled_hour, trim_key
from tarmac.operators.reports import LATE_MINUTES

TRAITS = ["carrier", "origin_airport_id", "dest_airport_id", "weekday", "hour"]


def late_flight_patterns(current: DataFrame, min_flights: int = 30, min_lift: float = 1.5, late: float = LATE_MINUTES) -> DataFrame:
    """``(*TRAITS, flights, late, late_share, lift)``: the shortest combinations of traits that stand out.

    Pass one record per flight. A combination stands out with at least ``min_flights`` flights and ``min_lift`` times
    the late share of all flights; one that contains another such combination is left out. Traits that are not part of
    a combination are null. A flight with an invalid date or clock has no weekday or hour.

    Flights are first counted for each full set of traits, and these counts summed over the traits that are left open. A
    combination never has more flights than a part of it, so those with too few are dropped before more traits are added.
    Needs a checkpoint folder.
    """
    traits = current.where("arr_delay is not null").select(
        trim_key("op_unique_carrier").alias("carrier"),
        "origin_airport_id",
        "dest_airport_id",
        iso_weekday(flight_date("year", "month", "day_of_month")).alias("weekday"),
        scheduled_hour("crs_dep_time").alias("hour"),
        (F.col("arr_delay") >= late).cast("long").alias("late"),
    )
    counts = traits.groupBy(*TRAITS).agg(F.count("*").alias("flights"), F.sum("late").alias("late"))
    overall = counts.agg(F.try_divide(F.sum("late"), F.sum("flights")).alias("overall"))

    def added(sums: DataFrame, *chosen: str) -> DataFrame:
        """Sums with and without each of these traits; an unknown value is only left open."""
        for trait in chosen:
            sums = sums.withColumn(trait, F.explode(F.array_distinct(F.array(trait, F.lit(None)))))
        return sums.groupBy(*TRAITS).agg(F.sum("flights").alias("flights"), F.sum("late").alias("late"))

    def frequent(sums: DataFrame, *chosen: str) -> DataFrame:
        """Only the sums that have enough flights with these traits alone."""
        return sums.withColumn("enough", F.sum("flights").over(Window.partitionBy(*chosen)) >= min_flights).where("enough").drop("enough")

    # The sums of a route are brought together once; the other traits are added where they are.
    airports = ["origin_airport_id", "dest_airport_id"]
    summed = frequent(added(counts, *airports), *airports)
    summed = frequent(added(summed, "carrier"), *airports, "carrier")
    summed = added(summed, "weekday", "hour").where(F.col("flights") >= min_flights)

    # Bit i of ``unset`` is 1 if the combination leaves the i-th trait from the end open.
    bits = {trait: 1 << i for i, trait in enumerate(reversed(TRAITS))}
    nothing = sum(bits.values())
    unset = reduce(lambda a, b: a + b, [F.when(F.col(t).isNull(), bit).otherwise(0) for t, bit in bits.items()])
    share = F.col("late") / F.col("flights")
    # One row, the late share of all flights, beside every combination.
    rated = summed.withColumn("unset", unset).where((F.col("unset") != nothing) & (F.col("late") > 0)).crossJoin(F.broadcast(overall))
    # Few combinations are left, and they are compared with each other.
    standing_out = rated.withColumns({"late_share": share, "lift": share / F.col("overall")}).where(F.col("lift") >= min_lift).checkpoint()

    def key(left_out: int):
        """The combination without some of its traits; all its traits if none are left out."""
        values = [F.when(F.lit(bits[t] & left_out == 0), F.coalesce(F.col(t).cast("string"), F.lit(""))).otherwise(F.lit("")) for t in TRAITS]
        return F.struct(F.col("unset").bitwiseOR(F.lit(left_out)).alias("unset"), F.array(*values).alias("values"))

    # Leaving out only traits that a combination has gives its parts, itself not among them.
    parts = F.array(*[F.when(F.col("unset").bitwiseAND(F.lit(out)) == 0, key(out)) for out in range(1, nothing)])
    shorter = standing_out.select(key(0).alias("part"))
    longer = standing_out.select(key(0).alias("whole"), F.explode(F.array_compact(parts)).alias("part")).join(shorter, "part", "left_semi")
    kept = standing_out.withColumn("whole", key(0)).join(longer.select("whole").distinct(), "whole", "left_anti")
    return kept.select(*TRAITS, "flights", "late", "late_share", "lift")
