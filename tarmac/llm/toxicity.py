"""Toxic documents by a convolutional text classifier.

A word's embedding is the sum of two rows of a hashed table, so that two words share an embedding only
if both of their hashes collide. Filters of several widths run over the whole text, the maximum of each
is pooled, and a logistic output gives the score. All labelled texts are learned from: in each round every
task trains its own copy of the weights on its texts, and Spark averages the copies. Training and scoring
handle slices of a few megabytes. The language never enters the score: each language has its own threshold,
set on the fifth of the labelled texts that the weights were not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.stored import discard, stored
from tarmac.llm.words import NON_WORD, U64, text_slices, word_hashes

BUCKETS = 1 << 17
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
ROUNDS = 4
TEXTS_PER_STEP = 16

# Texts that one copy of the weights is trained on at least, if there are as many: averages of copies that have seen
# a few texts each are poor.
TEXTS_PER_COPY = 2_000

# Rows of the weights: the hashed table, then the filters and the output layer.
_ROWS = BUCKETS + sum(WIDTHS) * FILTERS + -(-(2 * len(WIDTHS) * FILTERS + 1) // DIMENSIONS)
_WEIGHTS = [f"weight_{i}" for i in range(DIMENSIONS)]
_PAST = [f"past_{i}" for i in range(DIMENSIONS)]


def _parts(weights: np.ndarray, buckets: int = BUCKETS) -> tuple[np.ndarray, dict[int, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Views of the weights: hashed table, filters for each width, their bias, output weights, output bias."""
    flat, pooled = weights[buckets:].reshape(-1), len(WIDTHS) * FILTERS
    *filters, rest = np.split(flat, np.cumsum([w * DIMENSIONS * FILTERS for w in WIDTHS]))
    shaped = {w: f.reshape(w, DIMENSIONS, FILTERS) for w, f in zip(WIDTHS, filters)}
    return weights[:buckets], shaped, rest[:pooled], rest[pooled : 2 * pooled], rest[2 * pooled : 2 * pooled + 1]


@dataclass
class ToxicityModel:
    """All weights in rows of ``DIMENSIONS``, and thresholds by language."""

    weights: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1 of whole texts; a null counts as an empty text."""
        parts = [np.zeros(0)]
        for _, _, data, offsets in text_slices(texts):
            parts.append(self.score_words(*word_hashes(data, offsets, NON_WORD)))
        return np.concatenate(parts)

    def score_words(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        _, _, bias, out, out_bias = _parts(self.weights)
        _, _, rolled, begin = _filtered(self.weights, words, first)
        hidden = np.maximum(np.concatenate([np.maximum.reduceat(r, begin, axis=0) for r in rolled], axis=1) + bias, 0)
        return _logistic(hidden @ out + out_bias).astype(float)


def _filtered(weights: np.ndarray, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """The words' places in a line of all texts, their embeddings there, each width's filters over it, and each text's begin."""
    table, filters, *_ = _parts(weights)
    count = np.diff(first)
    # Two empty places after each text keep the filters from reaching into the next one.
    gap = max(WIDTHS) - 1
    places = np.arange(len(words)) + np.repeat(np.arange(len(count)) * gap, count)
    line = np.zeros((len(words) + len(count) * gap + gap, DIMENSIONS), dtype=np.float32)
    line[places] = table[_rows(words)].sum(axis=0)
    rolled = [sum(line[k : len(line) - gap + k] @ own[k] for k in range(width)) for width, own in filters.items()]
    return places, line, rolled, first[:-1] + np.arange(len(count)) * gap


def _rows(words: np.ndarray) -> np.ndarray:
    """Both table rows of each word."""
    return np.stack([words % U64(BUCKETS), (words >> U64(32)) % U64(BUCKETS)]).astype(np.int64)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _words_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a slice the number of toxic and of other texts that hold it."""
    for batch in batches:
        for low, high, data, offsets in text_slices(batch.column(0)):
            words, first = word_hashes(data, offsets, NON_WORD)
            texts = [np.unique(words[a:b]) for a, b in zip(first[:-1], first[1:])]
            toxic = np.repeat(batch.column(1).slice(low, high - low).to_numpy() > 0, [len(t) for t in texts])
            distinct, where = np.unique(np.concatenate(texts), return_inverse=True)
            counts = [np.bincount(where, x, len(distinct)) for x in (toxic, ~toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), *map(pa.array, counts)], names=["word", "yes", "no"])


def _telling_words(texts: DataFrame, share: float) -> pa.Table:
    """Start values for the rows of the table whose words surely mark one class, by the z-score of their log odds."""
    counts = texts.mapInArrow(_words_by_label, "word long, yes double, no double").groupBy("word")
    counts = counts.agg((F.sum("yes") + share).alias("yes"), (F.sum("no") + 1 - share).alias("no"))
    z = (F.log(F.col("yes") / F.col("no")) - float(np.log(share / (1 - share)))) / F.sqrt(1 / F.col("yes") + 1 / F.col("no"))
    halves = [F.col("word"), F.shiftrightunsigned("word", 32)]
    rows = F.explode(F.array(*[half.bitwiseAND(F.lit(BUCKETS - 1)) for half in halves])).alias("row")
    strong = counts.select("word", z.alias("z")).where("abs(z) > 2").select(rows, F.struct(F.abs("z"), "z").alias("by_size"))
    return strong.groupBy("row").agg(F.max("by_size").alias("most")).select("row", F.greatest(F.lit(-3.0), F.least(F.lit(6.0), "most.z")).alias("z")).toArrow()


def _step(weights: np.ndarray, past: np.ndarray, words: np.ndarray, first: np.ndarray, labels: np.ndarray, rate: float) -> None:
    """Train the weights in place with one AdaGrad step on the word hashes of a few whole texts and their 0/1 labels.

    ``past`` holds the sum of the squared gradients of each weight.
    """
    _, filters, bias, out, out_bias = _parts(weights)
    places, line, rolled, begin = _filtered(weights, words, first)
    text_at = np.repeat(np.arange(len(labels)), np.diff(np.append(begin, len(rolled[0]))))
    at, pooled = [], []
    for values in rolled:
        most = np.maximum.reduceat(values, begin, axis=0)
        place, which = np.nonzero(values == most[text_at])
        found = np.zeros(most.shape, dtype=np.int64)
        found[text_at[place], which] = place
        at.append(found)
        pooled.append(most)
    hidden = np.maximum(np.concatenate(pooled, axis=1) + bias, 0)
    error = (_logistic(hidden @ out + out_bias) - labels).astype(np.float32)
    error[np.abs(error) < 1e-3] = 0
    back = np.where(hidden > 0, error[:, None] * out, 0)

    gradient = np.zeros((len(weights) - BUCKETS, DIMENSIONS), dtype=np.float32)
    _, to_filters, to_bias, to_out, to_out_bias = _parts(gradient, 0)
    to_bias[:], to_out[:], to_out_bias[:] = back.sum(axis=0), error @ hidden + 1e-4 * len(labels) * out, error.sum()
    word_at = np.full(len(line), -1)
    word_at[places] = np.arange(len(words))
    touched, changes = [], []
    for n, (width, own_filters) in enumerate(filters.items()):
        own = back[:, n * FILTERS : (n + 1) * FILTERS]
        for k in range(width):
            to_filters[width][k] = np.einsum("tfd,tf->df", line[at[n] + k], own)
            word = word_at[at[n] + k]
            used = (word >= 0) & (own != 0)
            touched.append(words[word[used]])
            changes.append((own[:, :, None] * own_filters[k].T)[used])
    rows, where = np.unique(_rows(np.concatenate(touched)), return_inverse=True)
    to_table = np.zeros((len(rows), DIMENSIONS), dtype=np.float32)
    np.add.at(to_table, where.reshape(-1), np.tile(np.concatenate(changes), (2, 1)))
    for rows, step in ((rows, to_table), (slice(BUCKETS, None), gradient)):
        past[rows] += step**2
        weights[rows] -= rate * step / np.sqrt(past[rows])


def _one_round(labelled: DataFrame, weights: np.ndarray, past: np.ndarray, number: int) -> None:
    """Train a copy of the weights in each task, then set every row to the average of the copies that changed it."""
    shared = labelled.sparkSession.sparkContext.broadcast((weights, past))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, own_past = (x.copy() for x in shared.value)
        rng = np.random.default_rng(number)
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for low, high, data, offsets in text_slices(batch.column(0)):
                words, first = word_hashes(data, offsets, NON_WORD)
                for some in np.array_split(rng.permutation(high - low), -(-(high - low) // TEXTS_PER_STEP)):
                    texts = [words[first[i] : first[i + 1]] for i in some]
                    ends = np.cumsum([0, *map(len, texts)])
                    _step(own, own_past, np.concatenate(texts), ends, labels[low:high][some], 0.1 / (1 + number))
        changed = np.flatnonzero((own_past != shared.value[1]).any(axis=1))
        columns = [*own[changed].T.copy(), *own_past[changed].T.copy()]
        yield pa.RecordBatch.from_arrays([pa.array(changed), *map(pa.array, columns)], names=["row", *_WEIGHTS, *_PAST])

    schema = ", ".join(["row long", *[f"{c} float" for c in _WEIGHTS + _PAST]])
    found = labelled.mapInArrow(train, schema).groupBy("row").agg(*[F.avg(c).alias(c) for c in _WEIGHTS + _PAST]).toArrow()
    shared.unpersist()
    rows = found["row"].to_numpy()
    for i in range(DIMENSIONS):
        weights[rows, i] = found[_WEIGHTS[i]].to_numpy()
        past[rows, i] = found[_PAST[i]].to_numpy()


def fit(texts: DataFrame, seed: int = 1) -> ToxicityModel:
    """Train on all rows of ``texts``, whose columns are a text and its 0/1 label."""
    rng = np.random.default_rng(seed)
    weights = np.zeros((_ROWS, DIMENSIONS), dtype=np.float32)
    table, filters, bias, out, out_bias = _parts(weights)
    table[:] = rng.standard_normal(table.shape) * 0.01
    there = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    if len(there) < 2:
        out_bias[:] = 4 if 1 in there else -4
        return ToxicityModel(weights)

    total = sum(there.values())
    found = _telling_words(texts, max(there[1] / total, 1e-3))
    table[found["row"].to_numpy(), 0] = found["z"].to_numpy() / 6
    for shaped in filters.values():
        shaped[:] = rng.standard_normal(shaped.shape) * 0.1
    filters[1][0, 0] = 1
    bias[:], out[:], out_bias[:] = -0.1, 0.5, -1
    past = np.full_like(weights, 1e-2)
    for number in range(ROUNDS):
        _one_round(texts.coalesce(max(1, total // TEXTS_PER_COPY)), weights, past, number)
    return ToxicityModel(weights)


def _best_threshold(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The threshold of at least 0.5 with the least weight of wrong decisions, midway to the score below it."""
    points = np.unique(np.concatenate(([0.5], scores[scores > 0.5])))
    wrong = [weights[(scores >= p) != (labels > 0)].sum() for p in points]
    best = int(np.argmin(wrong))
    return 0.5 if best == 0 else float((points[best] + points[best - 1]) / 2)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    lang_col: str = "lang",
) -> ToxicityModel:
    """Fit a classifier on the texts of all labelled documents, and a threshold for each language.

    Labels other than 0 and 1, and those of unknown documents, are left out. A fifth of the texts, by a hash of
    the id, sets the thresholds: each language with 20 or more of these texts gets its own. The others train the
    weights. Without texts of both labels every score is the same.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    order = F.xxhash64("id")
    apart = F.pmod(order, F.lit(5)) == 4
    # There can be as many labels as texts, so they are not broadcast. In the order of a hash, texts of one kind do not
    # follow each other.
    labelled = texts.join(known.hint("shuffle_hash"), "id").sortWithinPartitions(order)
    labelled = stored(labelled.select("text", "label", "lang", apart.alias("apart")), "labelled-texts")
    model = fit(labelled.where("not apart").select("text", "label"))
    scored = score_toxicity(labelled.where("apart"), model, "text", None)
    # Scores are counted in steps of 0.001, so what is collected does not grow with the texts.
    counted = scored.groupBy("lang", "label", F.round("toxicity", 3).alias("score")).count().toPandas()
    for lang, own in counted.groupby("lang"):
        if own["count"].sum() >= 20:
            model.thresholds[lang] = _best_threshold(own["score"].to_numpy(), own["label"].to_numpy(), own["count"].to_numpy())
    discard(labelled)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", lang_col: str | None = "lang") -> DataFrame:
    """Add ``toxicity`` (0 to 1, from the text alone) and ``is_toxic`` (at or above the language's threshold).

    Null and empty texts get the score of a text without words. Unknown languages have the threshold 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    threshold = F.lit(0.5)
    if lang_col:
        for lang, value in model.thresholds.items():
            threshold = F.when(F.col(lang_col) == lang, value).otherwise(threshold)
    return docs.withColumn("toxicity", score(F.col(text_col))).withColumn("is_toxic", F.col("toxicity") >= threshold)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", lang_col: str | None = "lang") -> DataFrame:
    """The documents that the classifier does not reject, with their columns as they were."""
    named = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), (F.col(lang_col) if lang_col else F.lit(None)).alias("lang"))
    return score_toxicity(named, model, "text", "lang").where(~F.col("is_toxic")).select("row.*")
