"""Airport network ranking: late-arrival traffic flowing through the route graph.

Nodes are airports; an edge o -> d weighs the late arrivals flown from o to d. The score is the
stationary distribution of a damped random walk (PageRank): with probability ``damping`` the
walker follows an edge in proportion to its weight, otherwise it jumps to any airport. An airport
with no late departures spreads its score evenly over all airports.

The graph is aggregated from the flight rows in Spark; the iteration is a join and an aggregate
per step over the (small) edge table, with lineage cut by a reliable checkpoint every few steps.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def late_edges(flights: DataFrame, late: float = 15) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): every airport id seen, and late-arrival transition shares o -> d."""
    ends = flights.select(F.col("origin_airport_id").alias("node")).union(
        flights.select(F.col("dest_airport_id").alias("node"))
    )
    nodes = ends.filter(F.col("node").isNotNull()).distinct()
    w = (
        flights.filter(
            F.col("origin_airport_id").isNotNull()
            & F.col("dest_airport_id").isNotNull()
            & (F.col("arr_delay") >= late)
        )
        .groupBy(F.col("origin_airport_id").alias("src"), F.col("dest_airport_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    out_weight = F.sum("w").over(Window.partitionBy("src"))
    edges = w.withColumn("p", F.col("w") / out_weight).select("src", "dst", "p")
    return nodes, edges


def steps_needed(damping: float, tolerance: float) -> int:
    """Steps after which what is still to be added, a ``damping ** steps`` part, is below ``tolerance``."""
    return max(1, ceil(log(tolerance) / log(damping))) if 0 < damping < 1 else 1


def ripple_rank(
    flights: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    check_every: int = 10,
    late: float = 15,
) -> DataFrame:
    """Score per airport (summing to 1) of the damped walk over late-arrival traffic.

    Airports without late departures spread their score evenly, exactly like the random jump, so
    the scores are the normalised solution of ``x = u + damping * P^T x`` (``u`` uniform). Each step
    is one join of the edges with the current vector and one ``groupBy``; the normalisation is a
    single aggregate at the end.
    """
    nodes, edges = late_edges(flights, late)
    nodes = nodes.checkpoint()
    edges = edges.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").cast("int").alias("airport_id"), F.lit(0.0).alias("score"))
    jump = nodes.select("node", F.lit(1.0 / n).alias("c"))
    x = nodes.select("node", F.lit(1.0 / n).alias("x")).checkpoint()
    settled = x
    steps = steps_needed(damping, tolerance)
    for step in range(1, steps + 1):
        flow = edges.join(x, edges["src"] == x["node"]).select(
            F.col("dst").alias("node"), (F.lit(damping) * F.col("x") * F.col("p")).alias("c")
        )
        x = flow.unionByName(jump).groupBy("node").agg(F.sum("c").alias("x"))
        if step % check_every == 0 or step == steps:
            # Cut the lineage, then compare with the previous checkpoint (``check_every`` steps back).
            x = x.checkpoint()
            change = (
                x.join(settled.withColumnRenamed("x", "old"), "node")
                .agg(F.sum(F.abs(F.col("x") - F.col("old"))).alias("d"), F.sum("x").alias("t"))
                .first()
            )
            settled = x
            # Stop when the scores, once normalised, moved less than ``tolerance`` in total.
            if change["d"] is not None and change["d"] < tolerance * change["t"]:
                break
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("node").cast("int").alias("airport_id"), (F.col("x") / F.lit(total)).alias("score"))


def ripple_rank_by_carrier(
    flights: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    check_every: int = 10,
    late: float = 15,
) -> DataFrame:
    """The ripple ranking within each carrier's own route network, all carriers at once.

    Every table is keyed by (carrier, airport), so one join and one ``groupBy`` per step advance
    the walk of every carrier together; no loop over carriers runs on the driver. A carrier's
    airports are those its rows fly from or to; scores sum to 1 per carrier.
    """
    from tarmac.functions import trim_key

    rows = flights.select(
        trim_key("op_unique_carrier").alias("carrier"), "origin_airport_id", "dest_airport_id", "arr_delay"
    )
    ends = rows.select("carrier", F.col("origin_airport_id").alias("node")).union(
        rows.select("carrier", F.col("dest_airport_id").alias("node"))
    )
    nodes = ends.filter(F.col("node").isNotNull()).distinct()
    sizes = nodes.groupBy("carrier").agg(F.count(F.lit(1)).alias("n"))
    nodes = nodes.join(sizes, "carrier").checkpoint()
    w = (
        rows.filter(F.col("origin_airport_id").isNotNull() & F.col("dest_airport_id").isNotNull() & (F.col("arr_delay") >= late))
        .groupBy("carrier", F.col("origin_airport_id").alias("src"), F.col("dest_airport_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    edges = w.select(
        "carrier", "src", "dst", (F.col("w") / F.sum("w").over(Window.partitionBy("carrier", "src"))).alias("p")
    ).checkpoint()
    jump = nodes.select("carrier", "node", (F.lit(1.0) / F.col("n")).alias("c"))
    x = nodes.select("carrier", "node", (F.lit(1.0) / F.col("n")).alias("x")).checkpoint()
    settled = x
    steps = steps_needed(damping, tolerance)
    for step in range(1, steps + 1):
        at = x.select(F.col("carrier").alias("_carrier"), F.col("node").alias("_src"), "x")
        flow = edges.join(at, (F.col("carrier") == F.col("_carrier")) & (F.col("src") == F.col("_src"))).select(
            "carrier", F.col("dst").alias("node"), (F.lit(damping) * F.col("x") * F.col("p")).alias("c")
        )
        x = flow.unionByName(jump).groupBy("carrier", "node").agg(F.sum("c").alias("x"))
        if step % check_every == 0 or step == steps:
            x = x.checkpoint()
            change = (
                x.join(settled.withColumnRenamed("x", "old"), ["carrier", "node"])
                .agg(F.sum(F.abs(F.col("x") - F.col("old"))).alias("d"), F.sum("x").alias("t"))
                .first()
            )
            settled = x
            if change["d"] is not None and change["d"] < tolerance * change["t"]:
                break
    totals = x.groupBy("carrier").agg(F.sum("x").alias("_t"))
    return x.join(totals, "carrier").select(
        "carrier", F.col("node").cast("int").alias("airport_id"), (F.col("x") / F.col("_t")).alias("score")
    )
