"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation is learned that puts vectors close to the corners of a cube, so that the signs of their
coordinates are balanced 64-bit codes. The code is cut into five chunks. Two vectors are compared if one
of their chunks differs in at most one bit: each vector is stored once in each table and looked up under its own
chunk and all with one bit flipped. Chance meetings grow with the square of the number of vectors, so each is tested where it
is found: the vectors' sides of 128 random planes go with their codes, and only pairs that few planes part are
written down and compared by the cosine of the originals.

At a cosine of 0.93 about 12 % of the bits differ and 97 % of the pairs are found; at 0.97, 99.9 %.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.stored import stored

CODE_BITS = 64
# First bit and width of each chunk.
CHUNKS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]

# Random planes, and how far beyond the expected number of parting planes a pair may be, in standard deviations.
PLANES = 128
SLACK = 5.5

# Distinct vectors that the rotation is learned on at most, chosen by a hash of their values.
SAMPLE = 10_000
ITERATIONS = 30

# Vectors of the sample with at least this cosine share one vector's weight.
ALIKE = 0.7


def _weights(sample: np.ndarray) -> np.ndarray:
    """One over the number of vectors alike, so that a group near one vector weighs as much as a single one."""
    alike = [(sample[at : at + 1_000] @ sample.T >= ALIKE).sum(axis=1) for at in range(0, len(sample), 1_000)]
    return 1 / np.maximum(np.concatenate(alike), 1)


def learn_rotation(sample: np.ndarray, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The mean and a (dimensions, 64) projection whose signs are the code bits.

    A mean close to a group of vectors would give near copies in it unrelated codes; the weights keep it away.
    With fewer than 64 dimensions, several rotations with different starts fill the code.
    """
    rng = np.random.default_rng(seed)
    weights = _weights(sample)
    mean = weights @ sample / weights.sum()
    centred = (sample - mean) * np.sqrt(weights)[:, None]
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :CODE_BITS]
    flat = centred @ axes
    projections = []
    while sum(p.shape[1] for p in projections) < CODE_BITS:
        rotation = np.linalg.qr(rng.standard_normal((axes.shape[1],) * 2))[0]
        for _ in range(ITERATIONS):
            left, _, right = np.linalg.svd(flat.T @ (np.where(flat @ rotation >= 0, 1.0, -1.0) * np.sqrt(weights)[:, None]))
            rotation = left @ right
        projections.append(axes @ rotation)
    return mean, np.concatenate(projections, axis=1)[:, :CODE_BITS]


def _fitted(units: pd.Series, size: int) -> np.ndarray:
    """The vectors as rows of ``size`` entries: shorter ones filled with zeros, longer ones folded and scaled back."""
    if all(len(u) == size for u in units):
        return np.stack(units.to_list())
    folded = np.stack([np.pad(u, (0, -len(u) % size)).reshape(-1, size).sum(axis=0) for u in units])
    return folded / np.maximum(np.linalg.norm(folded, axis=1, keepdims=True), 1e-12)


def _most_parting(cosine: float) -> int:
    """The most planes that part two vectors of this cosine, all but surely: each does with a chance of angle / pi."""
    chance = np.arccos(np.clip(cosine, -1, 1)) / np.pi
    return int(np.ceil(PLANES * chance + SLACK * np.sqrt(PLANES * chance * (1 - chance)))) + 1


def _chunk(code: Column, table: int) -> Column:
    first, width = CHUNKS[table]
    return F.shiftrightunsigned(code, first).bitwiseAND(F.lit((1 << width) - 1))


def _places(code: str, flipped: bool) -> Column:
    """The code's table places: its own chunks, and with ``flipped`` those with one other bit."""
    return F.array(
        *[
            F.struct(F.lit(table).alias("table"), _chunk(F.col(code), table).bitwiseXOR(F.lit(flip)).alias("place"))
            for table, (_, width) in enumerate(CHUNKS)
            for flip in [0, *[1 << bit for bit in range(width)] * flipped]
        ]
    )


def _met_first_here(table: str, one: str, other: str) -> Column:
    """Whether no earlier table has the two codes within one bit, so that each pair is taken once."""
    differ = F.col(one).bitwiseXOR(F.col(other))
    earlier = F.lit(False)
    for n in range(len(CHUNKS)):
        earlier = earlier | ((F.col(table) > n) & (F.bit_count(_chunk(differ, n)) <= 1))
    return ~earlier


def near_pairs(entries: DataFrame, cosine: float) -> DataFrame:
    """Pairs of entries with equal labels that meet in a table and that few random planes part, each once."""
    signs = F.struct("code", *[f"sides_{n}" for n in range(PLANES // 64)])
    table = entries.select("label", F.col("entry").alias("other"), signs.alias("b"), F.explode(_places("code", False)).alias("p"))
    probes = entries.select("label", F.col("entry").alias("one"), signs.alias("a"), F.explode(_places("code", True)).alias("p"))
    met = probes.select("label", "one", "a", "p.*").join(table.select("label", "other", "b", "p.*"), ["label", "table", "place"])
    parting = sum(F.bit_count(F.col(f"a.sides_{n}").bitwiseXOR(F.col(f"b.sides_{n}"))) for n in range(PLANES // 64))
    near = met.where("one < other").where(parting <= _most_parting(cosine))
    return near.where(_met_first_here("table", "a.code", "b.code")).select("one", "other")


def linked_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.93
) -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``cosine``, in double precision.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (it is that id). A null label and
    vectors that are null, empty, zero or hold a null or non-finite value link with nothing. Vectors link
    with others of their length; the rotation is learned on the most common one. Equal vectors are one entry of the tables,
    however many there are; repeated rows count as separate vectors. A row without an id takes no
    part and is kept, with a null component. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    usable = rows.where("id is not null and label is not null").where(finite).withColumn("length", length).where("length > 0")
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 1

    entries = usable.groupBy("label", "vector").agg(F.min("id").alias("entry"), F.count("*").alias("copies"), F.first("length").alias("length"))
    unit = F.transform("vector", lambda x: x.cast("double") / F.col("length"))
    sample = usable.where(F.size("vector") == size).select("vector", "length").distinct().orderBy(F.xxhash64("vector")).limit(SAMPLE).select(unit.alias("unit"))
    sample = np.array(sample.toPandas()["unit"].tolist(), dtype=float)
    mean, projection = learn_rotation(sample) if len(sample) else (np.zeros(size), np.zeros((size, CODE_BITS)))

    planes = np.random.default_rng(2).standard_normal((size, PLANES))

    @F.pandas_udf("code long, sides array<long>")
    def codes(units: pd.Series) -> pd.DataFrame:
        fitted = _fitted(units, size)
        packed = lambda signs: np.packbits(signs, axis=1, bitorder="little").view("<i8")
        return pd.DataFrame({"code": packed((fitted - mean) @ projection >= 0)[:, 0], "sides": list(packed(fitted @ planes >= 0))}, index=units.index)

    coded = entries.withColumn("codes", codes(unit))
    sides = [F.col("codes.sides")[n].alias(f"sides_{n}") for n in range(PLANES // 64)]
    entries = stored(coded.select("label", "vector", "entry", "copies", "length", "codes.code", *sides), "vector-codes")

    pairs = near_pairs(entries, cosine)
    of = lambda name: entries.select(F.col("entry").alias(name), F.struct("vector", "length", "copies").alias(f"{name}_of"))
    unit_entry = lambda name, x: x.cast("double") / F.col(f"{name}_of.length")
    products = F.zip_with("one_of.vector", "other_of.vector", lambda x, y: unit_entry("one", x) * unit_entry("other", y))
    product = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    # Vectors of different lengths have a null product.
    links = pairs.join(of("one"), "one").join(of("other"), "other").where(product >= cosine)
    links = stored(links.select("one", "other", F.col("one_of.copies").alias("one_copies"), F.col("other_of.copies").alias("other_copies")), "vector-links")

    groups = connected_components(links, "one", "other").withColumnRenamed("id", "entry")
    near = links.select(F.col("one").alias("entry"), F.col("other_copies").alias("n")).unionByName(
        links.select(F.col("other").alias("entry"), F.col("one_copies").alias("n"))
    )
    found = (
        entries.select("label", "vector", "entry", "copies")
        .join(groups, "entry", "left")
        .join(near.groupBy("entry").agg(F.sum("n").alias("near")), "entry", "left")
        .select("label", "vector", F.coalesce("component", "entry").alias("component"), (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("links"))
    )
    return (
        rows.join(found, ["label", "vector"], "left")
        .select(
            F.col("id").alias(id_col),
            F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
            F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
