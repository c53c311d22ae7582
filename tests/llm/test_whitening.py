"""Whitening against numpy over all rows at once."""

from __future__ import annotations

import numpy as np
import pytest

from tarmac.llm.whitening import whiten


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_equals_numpy(spark, weigh_copies):
    rng = np.random.default_rng(2)
    x = np.floor(rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12)) * 500).astype(int) + 100_000
    x = np.concatenate([x, np.repeat(x[:1], 200, axis=0), x[:50]])
    fitted = x if weigh_copies else np.unique(x, axis=0)
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], "vec_id long, x array<long>, n string").repartition(5)
    got = sorted(whiten(rows, components=5, weigh_copies=weigh_copies).collect(), key=lambda r: r.vec_id)
    assert [r.vec_id for r in got] == list(range(len(x)))
    n, total = len(fitted), fitted.sum(axis=0)
    assert {r.n for r in got} == {n}
    assert [int(r.deviation) for r in got] == [sum((n * int(a) - int(b)) ** 2 for a, b in zip(v, total)) for v in x]
    spread, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (x - total / n) @ axes[:, ::-1][:, :5] / np.sqrt(spread[::-1][:5])
    white = np.array([r.whitened for r in got])
    sign = np.sign((white * expected).sum(axis=0))
    assert np.allclose(white, expected * sign, rtol=1e-6, atol=1e-8)
    assert np.allclose(got[0].explained, spread[::-1][:5] / spread.sum(), rtol=1e-9)
    assert got[0].identity_error < 1e-9


def test_odd_rows(spark):
    schema = "vec_id long, x array<long>"
    rows = [(1, [1, 2]), (1, [1, 2]), (None, [3, 2]), (2, None), (3, [None, 1]), (4, [5])]
    got = whiten(spark.createDataFrame(rows, schema)).collect()
    assert sorted(str(r.vec_id) for r in got) == ["1", "1", "4", "None"]
    assert all(len(r.whitened) == 2 and None not in r.whitened for r in got)
    equal = whiten(spark.createDataFrame([(1, [7, 7]), (2, [7, 7])], schema)).collect()
    assert [(r.deviation, r.whitened, r.explained, r.identity_error) for r in equal] == [(0, [None, None], [None, None], None)] * 2
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    large = whiten(spark.createDataFrame([(i, [i * 10**10]) for i in range(3)], schema)).collect()
    assert sorted(int(r.deviation) for r in large) == [0, 9 * 10**20, 9 * 10**20]
