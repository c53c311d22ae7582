"""How much of the arrival delay comes with the carrier and how much with the origin airport.

A carrier that flies from late airports looks worse than it is. The delay of a flight is modelled as a level plus an
effect of its carrier and one of its airport, all effects kept small: the least sum of squared errors plus the squares
of all effects.

Flights are only needed as counts and sums of each carrier and airport. For given carriers an airport's best effect is a
plain ratio; putting it in leaves one linear equation for each carrier, whose terms Spark sums over the airports. Only
these equations, as many as there are carriers, are solved on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import trim_key


def carrier_airport_effects(flights: DataFrame) -> DataFrame:
    """``(factor, code, flights, mean_delay, adjusted_delay)`` for each carrier and each origin airport.

    Every row with an arrival delay, a carrier and an airport counts. ``adjusted_delay`` is the common level plus the
    carrier's or airport's own effect: its mean delay if all carriers flew from, and all airports served, the same mix.
    The effects of all carriers add up to 0, and so do those of all airports. Needs a checkpoint folder.
    """
    keys = flights.where("arr_delay is not null and origin_airport_id is not null and op_unique_carrier is not null")
    pairs = keys.groupBy(trim_key("op_unique_carrier").alias("carrier"), F.col("origin_airport_id").alias("airport"))
    pairs = pairs.agg(F.count("*").alias("n"), F.sum("arr_delay").alias("minutes")).checkpoint()
    of = lambda factor: pairs.groupBy(factor).agg(F.sum("n").alias("flights"), F.sum("minutes").alias("total"))
    airports = of("airport")
    carriers = of("carrier").orderBy("carrier").collect()

    at_airport = pairs.join(airports, "airport").withColumn("share", F.col("n") / (F.col("flights") + 1))
    others = pairs.select("airport", F.col("carrier").alias("other"), F.col("n").alias("other_n"))
    shared = at_airport.join(others, "airport").groupBy("carrier", "other").agg(F.sum(F.col("share") * F.col("other_n")).alias("shared"))
    explained = {r.carrier: r.explained for r in at_airport.groupBy("carrier").agg(F.sum(F.col("share") * F.col("total")).alias("explained")).collect()}

    place = {r.carrier: i for i, r in enumerate(carriers)}
    # Each carrier's squared effect is its distance from the mean of all carriers' levels.
    terms = np.diag([float(r.flights) for r in carriers]) + np.eye(len(place)) - 1 / max(len(place), 1)
    for r in shared.collect():
        terms[place[r.carrier], place[r.other]] -= r.shared
    levels = np.linalg.solve(terms, [r.total - explained[r.carrier] for r in carriers]) if place else np.zeros(0)
    level = float(levels.mean()) if place else 0.0

    solved = flights.sparkSession.createDataFrame([(c, float(levels[i])) for c, i in place.items()], "carrier string, level double")
    carried = pairs.join(solved, "carrier").groupBy("airport").agg(F.sum(F.col("n") * F.col("level")).alias("carried"))
    columns = lambda factor, adjusted: (
        F.lit(factor).alias("factor"),
        F.col(factor).cast("string").alias("code"),
        "flights",
        (F.col("total") / F.col("flights")).alias("mean_delay"),
        adjusted.alias("adjusted_delay"),
    )
    own = (F.col("total") - F.col("carried")) / (F.col("flights") + 1)
    by_carrier = of("carrier").join(solved, "carrier").select(*columns("carrier", F.col("level")))
    return by_carrier.unionByName(airports.join(carried, "airport").select(*columns("airport", F.lit(level) + own)))
