"""Mixing documents to target weights by iterative proportional fitting.

Token counts are summed by source, language and topic. The sums are then raked: scaled to the target
share of each source, then of each language, then of each topic, again and again until all three hold. The
scale of a cell decides how likely its documents are kept; the scarcest cell keeps all of its own, so
that the mix reaches its targets with as many documents as it can without repeating any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.piece_counts import count_pieces
from tarmac.llm.stored import stored
from tarmac.llm.words import NON_WORD, U64, mix, text_slices, word_hashes

MARGINS = ["source", "lang", "topic"]

# Coordinates of a text's word profile, and the whole number that stands for 1 in it. Sums of whole numbers do
# not depend on their order, so a rerun learns the same topics.
TOPIC_SPACE = 64
UNIT = 32_767

# Steps of moving the topics' centres at most; they mostly come to rest before.
TOPIC_STEPS = 20

# Raking ends when every margin is met to this share of its target, or when so many sweeps in a row come no
# nearer, because the targets contradict each other.
CLOSE, STALLED = 0.01, 5


def _word_profile(texts: pa.Array) -> np.ndarray:
    """Each text's words, added up as signed unit steps in a small space, at length ``UNIT``."""
    out = [np.zeros((0, TOPIC_SPACE))]
    for low, high, data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets, NON_WORD)
        signs = np.where(mix(words) & U64(1), 1.0, -1.0)
        place = np.repeat(np.arange(high - low) * TOPIC_SPACE, np.diff(first)) + (words % U64(TOPIC_SPACE)).astype(np.int64)
        sums = np.bincount(place, signs, (high - low) * TOPIC_SPACE).reshape(-1, TOPIC_SPACE)
        out.append(_at_unit(sums))
    return np.concatenate(out)


def _at_unit(rows: np.ndarray) -> np.ndarray:
    """The rows scaled to length ``UNIT``, in whole numbers; a row of zeros stays one."""
    return np.rint(rows * (UNIT / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1e-9)))


def _profile(text: str) -> Column:
    @F.arrow_udf("binary")
    def profile(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in _word_profile(texts).astype("<i2")], pa.binary())

    return profile(F.col(text))


def _rows(profiles: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(profiles.to_pylist()), dtype="<i2").reshape(-1, TOPIC_SPACE).astype(float)


def _next_centre(texts: DataFrame, centres: np.ndarray) -> np.ndarray | None:
    """A text's profile, drawn in proportion to the square of its distance (1 less the cosine) from all centres."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch.column(1))
            near = (rows @ centres.T).max(axis=1) / UNIT**2 if len(centres) else np.zeros(len(rows))
            hashes = mix(batch.column(0).to_numpy().view(U64) + U64(len(centres)))
            # The smallest of exponential waiting times belongs to each row in proportion to its rate.
            waits = -np.log((hashes.astype(float) + 1) / 2.0**64.001) / np.maximum(1 - near, 1e-6) ** 2
            waits[near > 0.9999] = np.inf
            if len(rows) and np.isfinite(waits.min()):
                first = int(waits.argmin())
                yield pa.RecordBatch.from_arrays([pa.array(waits[first : first + 1]), batch.column(1).slice(first, 1)], names=["wait", "profile"])

    found = texts.mapInArrow(draw, "wait double, profile binary").agg(F.min(F.struct("wait", "profile")).alias("first")).first().first
    return _rows(pa.array([bytes(found.profile)])) if found else None


def learn_topics(profiles: DataFrame, topics: int = 8) -> np.ndarray:
    """Centres of ``topics`` groups of texts with similar words: spherical k-means over all distinct texts.

    ``profiles`` has each text's ``hash`` and word ``profile``. Copies of a text count once.
    """
    texts = stored(profiles.where(F.col("profile") != F.lit(bytes(2 * TOPIC_SPACE))).select("hash", "profile").distinct(), "topic-texts")
    centres = np.zeros((0, TOPIC_SPACE))
    while len(centres) < topics and (centre := _next_centre(texts, centres)) is not None:
        centres = np.concatenate((centres, centre))
    if not len(centres):
        return np.zeros((1, TOPIC_SPACE))

    for _ in range(TOPIC_STEPS):

        def add(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(centres.shape)
            for batch in batches:
                rows = _rows(batch.column(1))
                nearest = (rows @ centres.T).argmax(axis=1)
                for k in np.unique(nearest):
                    sums[k] += rows[nearest == k].sum(axis=0)
            place = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place].astype(np.int64))], names=["place", "part"])

        sums = np.zeros(centres.size)
        for row in texts.mapInArrow(add, "place long, part long").groupBy("place").agg(F.sum("part").alias("total")).collect():
            sums[row.place] = row.total
        sums = sums.reshape(centres.shape)
        moved = np.where(sums.any(axis=1, keepdims=True), _at_unit(sums), centres)
        if (moved == centres).all():
            break
        centres = moved
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> pa.Array:
    return pa.array((rows @ centres.T).argmax(axis=1), pa.int32())


def topic_of(text: str, centres: np.ndarray) -> Column:
    """The nearest topic of each text, from 0."""

    @F.arrow_udf("int")
    def topic(texts: pa.Array) -> pa.Array:
        return _nearest(_word_profile(texts), centres)

    return topic(F.col(text))


def smoothed_targets(cells: DataFrame, power: float) -> dict[str, DataFrame]:
    """Target shares of every margin: present shares raised to ``power`` (1 keeps them, 0 makes them equal).

    Languages are raised within their source and topics within their source and language. The targets can
    therefore all hold at once, also where a source has one language or a topic follows the language.
    """
    cells = cells.where("tokens > 0")
    joint = cells.withColumn("target", F.lit(1.0))
    for at, margin in enumerate(MARGINS):
        above = MARGINS[:at]
        shares = cells.groupBy(*above, margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("weight"))
        total = shares.groupBy(*above).agg(F.sum("weight").alias("total"))
        shares = shares.join(total, above) if above else shares.crossJoin(F.broadcast(total))
        joint = joint.join(shares, [*above, margin]).withColumn("target", F.col("target") * F.col("weight") / F.col("total")).drop("weight", "total")
    joint = stored(joint, "mix-targets")
    return {m: joint.groupBy(m).agg(F.sum("target").alias("target")) for m in MARGINS}


def rake(cells: DataFrame, targets: dict[str, DataFrame], close: float = CLOSE) -> DataFrame:
    """Scale ``tokens`` of the cells until each margin has its target share; adds ``factor``.

    ``targets`` gives ``(margin, target)`` for the values of a margin; cells of other values are left out.
    Targets that contradict each other are met as nearly as the last sweep does.
    """
    state = cells.where("tokens > 0").withColumn("weight", F.col("tokens").cast("double"))
    for margin, target in targets.items():
        state = stored(state.join(target.withColumnRenamed("target", f"target_{margin}"), margin), "mix-cells")
    nearest, stalled = float("inf"), 0
    while True:
        steps = []
        for margin in targets:
            # The rows are sums by cell already, a few for each value of a margin.
            step = F.col(f"target_{margin}") / F.sum("weight").over(Window.partitionBy(margin))
            state = state.withColumn(f"step_{margin}", step).withColumn("weight", F.col("weight") * F.col(f"step_{margin}"))
            steps.append(f"step_{margin}")
        state = stored(state, "mix-cells")
        off = state.agg(F.greatest(*[F.max(F.abs(F.col(s) - 1)) for s in steps], F.lit(0.0)).alias("off")).first().off
        stalled = 0 if off < 0.999 * nearest else stalled + 1
        if off < close or stalled == STALLED:
            break
        nearest = min(nearest, off)
        state = state.drop(*steps)
    return state.select(*MARGINS, "tokens", (F.col("weight") / F.col("tokens")).alias("factor"))


def mixing_probabilities(docs: DataFrame, power: float = 0.9, targets: dict[str, DataFrame] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add the struct ``mix`` to every document: source, lang, topic, probability and whether it is sampled.

    Targets default to the present shares of tokens raised to ``power``, which raises the share of scarce
    sources, languages and topics (see ``smoothed_targets``). The topic is learned from the words. Null
    sources and languages count as ones named "". Sampling compares the probability with a hash of the id, so a rerun takes the same
    documents. A text without tokens weighs nothing and is kept. A column ``mix`` that exists is replaced.
    """
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    texts = docs.select(name("source").alias("source"), name("lang").alias("lang"), F.col(text_col).alias("text"))
    texts = count_pieces(texts, "text", "tokens").withColumn("hash", F.xxhash64("text")).withColumn("profile", _profile("text"))
    texts = stored(texts.drop("text"), "text-profiles")
    centres = learn_topics(texts)

    @F.arrow_udf("int")
    def topic(profiles: pa.Array) -> pa.Array:
        return _nearest(_rows(profiles), centres)

    cells = texts.groupBy("source", "lang", topic("profile").alias("topic")).agg(F.sum("tokens").alias("tokens"))
    cells = stored(cells, "mix-cells")
    targets = targets or smoothed_targets(cells, power)
    factors = stored(rake(cells, targets), "mix-factors")
    largest = factors.agg(F.max("factor")).first()[0] or 1.0
    rates = factors.select(*[F.col(m).alias(f"mix_{m}") for m in MARGINS], (F.col("factor") / largest).alias("mix_rate"))

    others = [c for c in docs.columns if c != "mix"]
    placed = docs.select(F.struct(*others).alias("row"), name("source").alias("mix_source"), name("lang").alias("mix_lang"), topic_of(text_col, centres).alias("mix_topic"))
    joined = placed.join(rates, [f"mix_{m}" for m in MARGINS], "left")
    probability = F.when(F.length(F.trim(f"row.{text_col}")) > 0, F.coalesce("mix_rate", F.lit(0.0))).otherwise(1.0)
    draw = F.pmod(F.xxhash64(f"row.{id_col}", F.lit("mix")), F.lit(1 << 40)) / float(1 << 40)
    fields = [*[F.col(f"mix_{m}").alias(m) for m in MARGINS], probability.alias("probability"), (draw < probability).alias("sampled")]
    return joined.select("row.*", F.struct(*fields).alias("mix"))


def sample_mix(docs: DataFrame, **settings) -> DataFrame:
    """The documents that ``mixing_probabilities`` samples, with their columns as they were."""
    return mixing_probabilities(docs.select(F.struct("*").alias("all"), "doc_id", "text", "source", "lang"), **settings).where("mix.sampled").select("all.*")
