"""Fingerprint likeness against the similarity of full shingle sets, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tarmac.llm.fingerprints import add_fingerprints, fingerprint_likeness, fingerprints, likeness


def pairs(n: int, words: int, rng: random.Random) -> list[tuple[str, str]]:
    out = []
    for _ in range(n):
        one = [f"w{rng.randrange(10**6)}" for _ in range(words)]
        cut = rng.randrange(words)
        out.append((" ".join(one), " ".join(one[:cut] + [f"v{rng.randrange(10**6)}" for _ in range(words - cut)])))
    return out


def test_estimate_has_no_bias(brute):
    rng = random.Random(1)
    for words in (8, 40, 400):
        rows = pairs(400, words, rng)
        sets = [(brute["shingle_set"](a), brute["shingle_set"](b)) for a, b in rows]
        true = np.array([len(a & b) / len(a | b) for a, b in sets])
        found = likeness(*(fingerprints(pa.array([r[i] for r in rows])) for i in (0, 1)))
        assert abs((found - true).mean()) < 0.015
        assert np.abs(found - true).mean() < (0.06 if words > 8 else 0.12)


def test_odd_texts_in_spark(spark):
    long = " ".join(f"w{i}" for i in range(50_000))
    rows = [("", None), (None, " \n"), ("one Two", "ONE  two"), ("one two", "two one"), (long, long + " end"), ("é a", "É a")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "a string, b string, fa int")
    got = add_fingerprints(docs, {"a": "fa", "b": "fb"}).withColumn("like", fingerprint_likeness("fa", "fb")).collect()
    assert [r.fa == r.fb for r in got] == [True, True, True, False, got[4].fa == got[4].fb, False]
    assert [round(r.like, 1) for r in got] == [1.0, 1.0, 1.0, 0.0, 1.0, 0.0]
    assert add_fingerprints(docs.limit(0), {"a": "x"}).count() == 0
