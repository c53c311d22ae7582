"""Shards of nearly equal bytes from a k-d tree over document metadata, with DataFrame operations only.

The documents are cut again and again at a weighted median along the widest of their dimensions (text
length, source, language), until each leaf holds its share of the bytes. A shard thus holds
similar documents. A median is found from sums over at most 1,024 cells of a node, then over the cells of the cell it
falls into. Documents with equal values are ordered by their text and last by their id, so no value is too
frequent to be cut. Equal texts of one source and language stay together unless their copies weigh too much
for one side; copies from several sources or languages can go to different shards.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.stored import stored

# A position along a dimension: 16 bits of its value, 16 of a hash of the text, 8 of a hash of the id.
VALUE_BITS, TIE_BITS = 16, 24
CELL_BITS = 10

# A cut may miss its goal by this share of a shard's bytes.
TOLERANCE = 0.002

# Rows of a shard are numbered in so many independent parts.
SLOT_PARTS = 64


def _scaled(value: Column, low: float, high: float) -> Column:
    top = (1 << VALUE_BITS) - 1
    return F.floor((value - low) / max(high - low, 1e-9) * top).cast("long")


def _by_node(values: dict[int, int], shards: int) -> Column:
    """A value that depends on the row's node, which its first shard names."""
    return F.element_at(F.array(*[F.lit(values.get(i)).cast("long") for i in range(shards)]), F.col("shard") + 1)


def _cuts(rows: DataFrame, nodes: dict[int, int], bytes_of: dict[int, int], axis: dict[int, int], shards: int) -> dict[int, int]:
    """The position at which each node is cut: its left side gets the share of its left half of shards."""
    position = F.element_at(F.array("d0", "d1", "d2"), _by_node(axis, shards).cast("int"))
    open_nodes = rows.select("shard", "size", position.alias("position")).where("position is not null")
    goal = {node: bytes_of[node] * ceil(count / 2) / count for node, count in nodes.items()}
    below, prefix, cut = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0), {}
    shift = VALUE_BITS + TIE_BITS
    while len(cut) < len(nodes):
        inside = F.shiftright("position", shift) == _by_node({n: prefix[n] for n in nodes if n not in cut}, shards)
        shift -= CELL_BITS
        cells = open_nodes.where(inside).groupBy("shard", F.shiftright("position", shift).alias("cell")).agg(F.sum("size").alias("size"))
        found = {}
        for row in sorted(cells.collect()):
            found.setdefault(row.shard, []).append((row.cell, row.size))
        for node, sizes in found.items():
            for cell, size in sizes:
                if below[node] + size >= goal[node] or cell == sizes[-1][0]:
                    break
                below[node] += size
            if shift == 0 or size <= TOLERANCE * bytes_of[node] / nodes[node]:
                nearer_above = below[node] + size - goal[node] < goal[node] - below[node]
                cut[node] = (cell + nearer_above) << shift
            prefix[node] = cell
    return cut


def kd_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes of the text, plus 1), ``text_crc32``,
    ``shard`` from 0 and ``slot``, the row's number within its shard without gaps. A null text counts as
    empty, a null source or language as a value of its own. With fewer rows than shards, some shards stay
    empty. Other columns are ignored.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        *[(F.crc32(F.coalesce(F.col(c).cast("string"), F.lit("\0")).cast("binary"))).alias(n) for c, n in ((source_col, "source"), (lang_col, "lang"))],
    )
    tie = F.shiftleft(F.col("text_crc32").bitwiseAND(0xFFFF), 8).bitwiseOR(F.pmod(F.xxhash64("id"), F.lit(256)))
    span = [_scaled(F.log2("size"), 0, 40), _scaled(F.col("source"), 0, 2**32), _scaled(F.col("lang"), 0, 2**32)]
    rows = rows.select("id", "size", "text_crc32", F.lit(0).alias("shard"), *[F.shiftleft(s, TIE_BITS).bitwiseOR(tie).alias(f"d{i}") for i, s in enumerate(span)])
    rows = stored(rows, "kd-rows")

    nodes = {0: shards}
    whole = None
    while any(count > 1 for count in nodes.values()):
        width = [(F.max(F.shiftright(f"d{i}", TIE_BITS)) - F.min(F.shiftright(f"d{i}", TIE_BITS))).alias(f"w{i}") for i in range(3)]
        stats = {r.shard: r for r in rows.groupBy("shard").agg(F.sum("size").alias("size"), *width).collect()}
        whole = whole or stats.get(0)
        split = {n: c for n, c in nodes.items() if c > 1 and n in stats}
        if not split:
            break
        # A dimension's width in a node counts against its width in all documents.
        axis = {n: 1 + max(range(3), key=lambda i: stats[n][f"w{i}"] / max(whole[f"w{i}"], 1)) for n in split}
        cut = _cuts(rows, split, {n: stats[n]["size"] for n in split}, axis, shards)
        position = F.element_at(F.array("d0", "d1", "d2"), _by_node(axis, shards).cast("int"))
        right = _by_node({n: ceil(c / 2) for n, c in split.items()}, shards)
        moved = F.when(position >= _by_node(cut, shards), F.col("shard") + right).otherwise(F.col("shard"))
        rows = stored(rows.withColumn("shard", moved.cast("int")), "kd-rows")
        nodes = {k: v for n, c in nodes.items() for k, v in (((n, ceil(c / 2)), (n + ceil(c / 2), c // 2)) if n in split else ((n, 1),))}

    part = F.pmod(F.xxhash64("id", "text_crc32"), F.lit(SLOT_PARTS))
    rows = rows.select("id", "size", "text_crc32", "shard", part.alias("part"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    numbered = rows.withColumn("number", F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32")) - 1)
    return numbered.join(starts, ["shard", "part"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("number")).cast("long").alias("slot")
    )
