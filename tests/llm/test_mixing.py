"""Raked margins against a NumPy loop, and the sampled mix, on made-up documents."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tarmac.llm.mixing import mixing_probabilities, rake, sample_mix, smoothed_targets


def test_rake_equals_numpy(spark):
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 900, (5, 3, 4))
    cells = [(f"s{i}", f"l{j}", k, int(counts[i, j, k])) for i in range(5) for j in range(3) for k in range(4)]
    shares = [rng.dirichlet(np.full(n, 9.0)) for n in counts.shape]
    names = [[f"s{i}" for i in range(5)], [f"l{j}" for j in range(3)], list(range(4))]
    targets = {
        m: spark.createDataFrame([(n, float(x)) for n, x in zip(names[a], shares[a])], f"{m} {t}, target double")
        for a, (m, t) in enumerate((("source", "string"), ("lang", "string"), ("topic", "int")))
    }
    got = rake(spark.createDataFrame(cells, "source string, lang string, topic int, tokens long"), targets, close=1e-3).collect()

    weights = counts.astype(float)
    for _ in range(200):
        for axis in range(3):
            rest = tuple(a for a in range(3) if a != axis)
            weights *= (shares[axis] / weights.sum(axis=rest)).reshape([-1 if a == axis else 1 for a in range(3)])
    assert len(got) == (counts > 0).sum()
    for r in got:
        at = int(r.source[1:]), int(r.lang[1:]), r.topic
        assert abs(r.tokens * r.factor - weights[at]) < 2e-3 * weights[at]


def test_mix_reaches_its_targets(spark):
    rng = random.Random(7)
    rows = []
    for i in range(4_000):
        source, lang = ("hot" if rng.random() < 0.7 else f"s{rng.randrange(4)}"), rng.choice("aab")
        rows.append((i, " ".join(rng.choices([f"{lang}{k}" for k in range(30)], k=40)), source, lang, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    got = mixing_probabilities(docs, power=0.0).collect()
    assert len(got) == len(rows) and all(0 <= r.mix.probability <= 1 for r in got)
    kept = [r for r in got if r.mix.sampled]
    for source in ("hot", "s0", "s1", "s2", "s3"):
        assert abs(sum(r.source == source for r in kept) / len(kept) - 0.2) < 0.05
    sampled = sample_mix(docs, power=0.0)
    assert sampled.columns == docs.columns
    assert {r.doc_id for r in sampled.collect()} == {r.doc_id for r in kept}


def test_scarce_sources_reach_their_targets(spark):
    """Four sources with 1 % of the documents each are raised to a fifth, and by default above their share."""
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices("abcdefghijklmnop", k=30)), f"s{i % 100}" if i % 100 < 4 else "large", "en") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    weight = F.sum("mix.probability")
    shares = lambda mixed: {r.source: r.weight for r in mixed.groupBy("source").agg(weight.alias("weight")).collect()}
    for power, share in ((0.0, 0.2), (0.5, 0.1 / (4 * 0.1 + 0.96**0.5))):
        got = shares(mixing_probabilities(docs, power=power))
        for source in ("s0", "s1", "s2", "s3"):
            assert abs(got[source] / sum(got.values()) - share) < 0.03 * share


def test_targets_hold_where_sources_have_one_language(spark):
    cells = [("a", "en", 0, 900_000), ("a", "en", 1, 10), ("b", "fr", 1, 5_000), ("c", "fr", 1, 90_000), ("c", "fr", 2, 4_000)]
    cells = spark.createDataFrame(cells, "source string, lang string, topic int, tokens long")
    targets = smoothed_targets(cells, 0.5)
    raked = rake(cells, targets)
    for margin, target in targets.items():
        got = {r[0]: r[1] for r in raked.groupBy(margin).agg(F.sum(F.col("tokens") * F.col("factor"))).collect()}
        for value, share in target.collect():
            assert abs(got[value] - share) < 0.02 * share


def test_topics_are_found_beside_a_large_group_of_copies(spark):
    """Eight made-up subjects, one of them rare, and thousands of copies of the text that a sort by hash puts first."""
    rng = random.Random(9)
    subjects = [7 if i < 100 else i % 7 for i in range(7_000)]
    texts = spark.createDataFrame([(s, " ".join(rng.choices([f"{s}x{k}" for k in range(6)], k=60))) for s in subjects], "subject int, text string")
    copies = texts.orderBy(F.xxhash64("text")).limit(1).crossJoin(spark.range(5_000)).drop("id")
    docs = texts.unionByName(copies).withColumns({"doc_id": F.xxhash64("text"), "source": F.lit("s"), "lang": F.lit("en")})
    topics = mixing_probabilities(docs).groupBy("subject", "mix.topic").count().collect()
    assert len(topics) == len({r.subject for r in topics}) == len({r.topic for r in topics}) == 8


def test_odd_rows(spark):
    rows = [(1, None, None, None, None), (None, "", "s", "a", "m"), (2, "a b", "s", None, None), (2, "a b", "s", None, None), (3, "w " * 50_000, "s", "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, mix string")
    got = mixing_probabilities(docs)
    assert got.columns == ["doc_id", "text", "source", "lang", "mix"]
    assert sorted((r.doc_id or 0) for r in got.collect()) == [0, 1, 2, 2, 3]
    assert sample_mix(docs.limit(0)).count() == 0
