"""Nearest neighbours against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm.dimension_scan import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(ids: np.ndarray, vectors: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    scores = vectors.astype(float) @ vectors[query].astype(float)
    order = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
    return [(int(ids[i]), float(scores[i])) for i in order]


@pytest.mark.parametrize("kind", ["even", "grouped", "copies"])
def test_recall(spark, kind):
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((4_000, 48))
    if kind == "grouped":
        vectors = vectors[rng.integers(0, 40, 4_000)] * rng.uniform(0.5, 2, (4_000, 1)) + 0.4 * vectors
    if kind == "copies":
        vectors[:1_500] = vectors[0]
    vectors = vectors.astype(np.float32)
    ids = rng.permutation(4_000) * 2
    rows = spark.createDataFrame([(int(i), v.tolist(), "x") for i, v in zip(ids, vectors)], SCHEMA).repartition(6)
    got = {}
    for r in nearest_vectors(rows, rows.where("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    asked = [i for i in range(4_000) if ids[i] % 50 == 0]
    assert sorted(got) == sorted(int(ids[i]) for i in asked)
    hits = 0
    for i in asked:
        found, expected = got[int(ids[i])], exact(ids, vectors, i, 10)
        assert [rank for rank, _, _ in found] == list(range(1, 11))
        assert found == sorted(found, key=lambda f: (-f[2], f[1]))
        place = {int(v): n for n, v in enumerate(ids)}
        assert all(np.isclose(score, vectors[place[v]].astype(float) @ vectors[i].astype(float), rtol=1e-12) for _, v, score in found)
        hits += len({v for _, v, _ in found} & {v for v, _ in expected})
    assert hits >= 0.93 * 10 * len(asked)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [2.0]), (3, [2.0]), (None, [9.0, 9.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, [])]
    rows = spark.createDataFrame([(*v, "x") for v in vectors], SCHEMA)
    got = sorted(tuple(r) for r in nearest_vectors(rows, rows, 3).collect())
    assert got == [(1, 1, 2, 5.0), (1, 2, 3, 2.0), (1, 3, 3, 2.0), (2, 1, 1, 5.0), (2, 2, 3, 2.0), (2, 3, 3, 2.0), (3, 1, 1, 2.0), (3, 2, 2, 2.0)]
    assert nearest_vectors(rows, rows.where(F.lit(False))).count() == 0
    assert nearest_vectors(rows.limit(0), rows).count() == 0
