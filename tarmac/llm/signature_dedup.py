"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A text's signature holds 40 minima of its word shingles, 12 bits each, in eight chunks of five. If two
signatures differ in at most 15 minima, one chunk differs in at most one (pigeonhole). Each chunk is
therefore indexed five times, each time without one of its minima, so that every pair within the
distance meets in at least one bucket. Most pairs at a larger distance meet too: texts with a
similarity of exactly 0.75 do with a probability of 0.9997, and more similar ones are all but certain
to. Links are confirmed on the full shingle sets.

Large groups cost little: texts with equal shingle sets are one class with one signature; in each
bucket, all classes are first compared with its leader only; and only classes that are still in
different components afterwards are compared with each other. The leader is the class that meets most others
over all its buckets: among the copies of a text, that is the one closest to what they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.stored import discard, stored
from tarmac.llm.words import U64, constants, mix, shingle_hashes, text_slices, word_hashes

SHINGLE_WORDS = 5
CHUNKS = 8
PER_CHUNK = 5
BITS = 12
# Met pairs at a larger distance are not compared: at a similarity of 0.75, 1 in 100,000 is.
MAX_DISTANCE = 22
# Classes of different components are compared by a sketch before their sets are: 2,048 minima of one bit
# each. It misses a similarity of 0.75 by 0.06 or more once in 50,000 pairs.
SKETCH_LONGS = 32
SKETCH_MARGIN = 0.06
_WORDS = [f"chunk_{i}" for i in range(CHUNKS)]
_SET = ["n_shingles", "set_a", "set_b"]


def _shingle_sets(column: pa.Array) -> Iterator[tuple[int, int, list[np.ndarray], np.ndarray, np.ndarray]]:
    """Per slice: first row, end row, each text's distinct shingle hashes, all hashes, their offsets."""
    for low, high, data, offsets in text_slices(column):
        shingles, first = shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS)
        yield low, high, [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:])], shingles, first


def _signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Signature chunks, one row for each chunk: five 12-bit minima in the low 60 bits."""
    out = np.zeros((CHUNKS, len(first) - 1), dtype=U64)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        for i, factor in enumerate(constants(CHUNKS * PER_CHUNK, 2)):
            with np.errstate(over="ignore"):
                lowest = mix(np.minimum.reduceat(shingles * factor, first[:-1][filled]))
            out[i // PER_CHUNK, filled] |= (lowest >> U64(64 - BITS)) << U64(BITS * (i % PER_CHUNK))
    return out


def _summary(sets: list[np.ndarray]) -> np.ndarray:
    """What tells shingle sets apart, a row for each: its size and two sums of its hashes."""
    with np.errstate(over="ignore"):
        return np.array([(len(s), s.sum(dtype=U64), mix(s).sum(dtype=U64)) for s in sets], dtype=U64).astype(np.int64)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, sets, shingles, first in _shingle_sets(batch.column(1)):
            columns = [*_summary(sets).T, *_signatures(shingles, first)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, high - low), *[pa.array(c.astype(np.int64)) for c in columns]],
                names=["id", *_SET, *_WORDS],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, sets, _, _ in _shingle_sets(batch.column(1)):
            offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
            values = np.concatenate(sets).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, high - low), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                names=["id", "shingles"],
            )


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = constants(64 * SKETCH_LONGS, 4)
    for batch in batches:
        rows = []
        for shingles in batch.column(1):
            values = shingles.values.to_numpy().view(U64)
            lowest = np.full(len(factors), U64(0xFFFFFFFFFFFFFFFF))
            with np.errstate(over="ignore"):
                for start in range(0, len(values), 128):
                    np.minimum(lowest, (values[start : start + 128, None] * factors).min(axis=0), out=lowest)
                rows.append(np.packbits(mix(lowest) & U64(1) > 0).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int64()))], names=["id", "sketch"])


def _index_keys() -> Column:
    """One key for each chunk and left-out minimum."""
    field = (1 << BITS) - 1
    return F.array(
        *[
            F.struct(
                F.lit(chunk * PER_CHUNK + i).alias("table"),
                F.col(_WORDS[chunk]).bitwiseAND(F.lit(~(field << (BITS * i)))).alias("key"),
            )
            for chunk in range(CHUNKS)
            for i in range(PER_CHUNK)
        ]
    )


def _differing(one: str, other: str) -> list[Column]:
    """Number of minima in which two signatures differ, for each chunk."""
    top = sum(1 << (BITS * i + BITS - 1) for i in range(PER_CHUNK))
    low = sum(((1 << (BITS - 1)) - 1) << (BITS * i) for i in range(PER_CHUNK))
    out = []
    for word in _WORDS:
        differ = F.col(f"{one}.{word}").bitwiseXOR(F.col(f"{other}.{word}"))
        # Adding the low bits' maximum carries into a field's top bit unless its low bits are all 0.
        out.append(F.bit_count((differ.bitwiseAND(F.lit(low)) + F.lit(low)).bitwiseOR(differ).bitwiseAND(F.lit(top))))
    return out


def _distance(one: str, other: str) -> Column:
    return sum(_differing(one, other), F.lit(0))


def _met_first(table: str, one: str, other: str) -> Column:
    """Whether two signatures meet in no table before this one, so that each pair is taken once."""
    before = F.lit(False)
    for chunk, errors in enumerate(_differing(one, other)):
        first = chunk * PER_CHUNK
        before = before | ((F.col(table) >= first + PER_CHUNK) & (errors <= 1)) | (F.col(table).between(first + 1, first + PER_CHUNK - 1) & (errors == 0))
    return ~before


def _may_link(one: str, other: str, percent: int) -> Column:
    """Whether two sketches agree in as many bits as the similarity leads to, less the margin."""
    bits = F.aggregate(F.zip_with(one, other, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return bits <= int(32 * SKETCH_LONGS * (1 - percent / 100 + SKETCH_MARGIN))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (one, other) whose sets have 100 * intersection >= percent * union."""
    both = pairs.join(sets.select(F.col("id").alias("one"), F.col("shingles").alias("one_set")), "one").join(
        sets.select(F.col("id").alias("other"), F.col("shingles").alias("other_set")), "other"
    )
    common = F.size(F.array_intersect("one_set", "other_set"))
    union = F.size("one_set") + F.size("other_set") - common
    return both.where(100 * common >= percent * union).select("one", "other")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Group documents whose distinct 5-word shingles have a similarity of at least ``percent``.

    Returns one row per input row: the id, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (it is that id). Words are split at
    ASCII white space, with A-Z lowered. A text with fewer than five words has one shingle, its whole
    sequence; a null or blank text has none and links with nothing. Rows with one id and several texts
    link the groups of all of them. A row without an id takes no part and is kept, with a null group.
    Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    longs = ", ".join(f"{c} long" for c in [*_SET, *_WORDS])
    profiles = stored(texts.mapInArrow(_profile, f"id {id_type}, {longs}"), "shingle-profiles")

    classes = stored(
        profiles.where("n_shingles > 0 and id is not null").groupBy(*_SET, *_WORDS).agg(F.min("id").alias("id")), "shingle-classes"
    )
    keys = classes.select("id", F.explode(_index_keys()).alias("k")).select("id", "k.*")
    shared = keys.groupBy("table", "key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = stored(keys.join(shared, ["table", "key"]), "shared-buckets")
    met = buckets.groupBy("id").agg(F.sum("members").alias("met"))
    leaders = buckets.join(met, "id").groupBy("table", "key").agg(F.max(F.struct("met", "id")).alias("leader"))
    members = stored(buckets.join(leaders, ["table", "key"]).select("id", "table", "key", F.col("leader.id").alias("leader")), "led-buckets")
    discard(buckets)

    signatures = classes.select("id", *_WORDS)
    needed = members.select("id").distinct()
    sets = stored(
        texts.join(classes.join(needed, "id", "left_semi").select("id"), "id", "left_semi").mapInArrow(
            _sets, f"id {id_type}, shingles array<long>"
        ),
        "shingle-sets",
    )

    def near(pairs: DataFrame) -> DataFrame:
        one, other = signatures.alias("a"), signatures.alias("b")
        joined = pairs.join(one, F.col("one") == F.col("a.id")).join(other, F.col("other") == F.col("b.id"))
        return joined.where(_distance("a", "b") <= MAX_DISTANCE).select("one", "other")

    stars = members.where("id <> leader").select(F.least("leader", "id").alias("one"), F.greatest("leader", "id").alias("other")).distinct()
    links = stored(_confirmed(near(stars), sets, percent), "confirmed-links")
    groups = stored(connected_components(links, "one", "other"), "groups")

    # Classes that share a bucket but no component yet.
    placed = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("table", "key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
    placed = stored(placed.join(mixed.select("table", "key"), ["table", "key"]), "mixed-buckets")
    discard(members)
    compared = sets.join(placed.select("id").distinct(), "id", "left_semi").select("id", "shingles")
    sketches = stored(compared.mapInArrow(_sketches, f"id {id_type}, sketch array<long>"), "sketches")
    placed = placed.join(signatures, "id").join(sketches, "id")
    apart = (
        placed.alias("a")
        .join(placed.alias("b"), ["table", "key"])
        .where("a.id < b.id and a.component <> b.component")
        .where(_distance("a", "b") <= MAX_DISTANCE)
        .where(_met_first("table", "a", "b"))
        .where(_may_link("a.sketch", "b.sketch", percent))
        .select(F.col("a.id").alias("one"), F.col("b.id").alias("other"))
    )
    links = links.unionByName(_confirmed(apart, sets, percent))
    groups = connected_components(links, "one", "other")

    placed = classes.join(groups, "id", "left").select(*_SET, F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return (
        profiles.select("id", *_SET)
        .join(placed, _SET, "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, with all its columns.

    Of repeated rows with one id and one shingle set, one stays, and so does one for each set among rows without
    an id. Rows with neither id nor words cannot be told to be the same and all stay.
    """
    groups = stored(near_duplicate_groups(docs, id_col, text_col, percent).select(F.col(id_col).alias("id"), "kept"), "kept-documents")
    dropped = groups.where(~F.col("kept")).select(F.col("id").alias(id_col)).distinct()
    rest = docs.join(dropped, id_col, "left_anti").select(docs.columns)
    repeated = stored(groups.where("kept").groupBy("id").count().where("count > 1").select(F.col("id").alias(id_col)), "repeated-ids")
    if repeated.isEmpty():
        return rest

    @F.arrow_udf("array<long>")
    def summary(texts: pa.Array) -> pa.Array:
        rows = [row for _, _, sets, _, _ in _shingle_sets(texts) for row in _summary(sets).tolist()]
        return pa.array(rows, pa.list_(pa.int64()))

    once = rest.where(F.col(id_col).isNotNull()).join(repeated, id_col, "left_anti").select(docs.columns)
    again = rest.join(repeated, id_col, "left_semi").unionByName(rest.where(F.col(id_col).isNull()))
    again = again.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), summary(text_col).alias("set"))
    nameless = F.col("id").isNull() & (F.col("set")[0] == 0)
    firsts = again.where(~nameless).dropDuplicates(["id", "set"]).unionByName(again.where(nameless))
    return once.unionByName(firsts.select("row.*"))
