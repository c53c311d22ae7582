"""Connected components of a graph of links, by alternating large-star and small-star steps.

Each step hangs a node's neighbours on the smallest of them. Edges never grow in number, a component
becomes a star around its smallest node after logarithmically many steps, and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.stored import stored


def _hang(edges: DataFrame) -> DataFrame:
    """Edges (high, low) after one large-star and one small-star step."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    large = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()

    lowest = large.groupBy("high").agg(F.min("low").alias("least"))
    moved = large.join(lowest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(lowest.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """``(id, component)`` for every linked node; ``component`` is the smallest node reachable.

    Repeated links, links in both directions and links of a node with itself are harmless; links with
    a null end are ignored.
    """
    edges = stored(
        links.where(F.col(one) != F.col(other))
        .select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low").cast("long"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        edges = stored(_hang(edges), "links")
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    )
