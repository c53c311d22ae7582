"""Vector links against all pairs of made-up vectors."""

from __future__ import annotations

import numpy as np

from tarmac.llm import binary_codes
from tarmac.llm.binary_codes import linked_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


def made_up(n: int, size: int) -> list[tuple]:
    """Random vectors, each with a few neighbours at cosines around 0.93 and above."""
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(n):
        centre = rng.standard_normal(size)
        for noise in rng.uniform(0, 0.3, rng.integers(1, 6)):
            rows.append((centre + noise * rng.standard_normal(size)).astype(np.float32).tolist())
    order = rng.permutation(len(rows))
    return [(int(i) * 2, rows[i], int(i) % 2, None) for i in order]


def test_recall_and_no_false_links(spark, brute):
    for size in (64, 12):
        rows = made_up(150, size)
        units = {i: np.array(v, dtype=float) / np.linalg.norm(np.array(v, dtype=float)) for i, v, _, _ in rows}
        label = {i: x for i, _, x, _ in rows}
        links = [(a, b) for a in units for b in units if a < b and label[a] == label[b] and units[a] @ units[b] >= 0.93]
        degree = {i: sum(i in pair for pair in links) for i in units}
        group = brute["smallest_reachable"](units, links)
        got = linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
        assert len(got) == len(rows)
        assert all(r.n_links <= degree[r.vec_id] for r in got)
        assert sum(r.n_links for r in got) >= 0.95 * 2 * len(links) > 100
        assert sum(r.component_id == group[r.vec_id] for r in got) >= 0.95 * len(rows)


def test_chance_meetings_end_where_they_are_found(spark, monkeypatch):
    """Of the pairs of unlike vectors that meet in the tables, hardly any is left to be written down with its vectors."""
    tables = {}

    def kept(df, job, keep=binary_codes.stored):
        return tables.setdefault(job, keep(df, job))

    monkeypatch.setattr(binary_codes, "stored", kept)
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist(), 1, None) for i, v in enumerate(rng.standard_normal((2_000, 64)))]
    assert linked_vectors(spark.createDataFrame(rows, SCHEMA)).where("n_links > 0").isEmpty()
    near, met = (binary_codes.near_pairs(tables["vector-codes"], cosine).count() for cosine in (0.93, -1.0))
    assert near < met / 100 > 50


def test_recall_beside_a_large_group_of_copies(spark):
    """Most rows are copies of one vector; the links between the 300 vectors near it are still found."""
    rng = np.random.default_rng(6)
    centre = rng.standard_normal(64)
    near = [centre + 0.27 * rng.standard_normal(64) for _ in range(300)]
    vectors = np.array([*near, *rng.standard_normal((700, 64)), *[centre] * 3_000], dtype=np.float32)
    units = vectors[:300] / np.linalg.norm(vectors[:300].astype(float), axis=1, keepdims=True)
    links = (units @ units.T >= 0.93).sum() - 300
    rows = [(i, v.tolist(), 1, None) for i, v in enumerate(vectors)]
    got = linked_vectors(spark.createDataFrame(rows, SCHEMA)).where("vec_id < 300").collect()
    # Each links with all copies or with none of them.
    assert 0.95 * links <= sum(r.n_links % 3_000 for r in got) <= links


def test_vectors_of_rarer_lengths(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.standard_normal(16).tolist(), 1, None) for i in range(50)]
    for at, size in ((100, 5), (200, 40), (300, 16)):
        one = rng.standard_normal(size)
        rows += [(at, one.tolist(), 1, None), (at + 1, one.tolist(), 1, None), (at + 2, (one * 1.001 + 0.001).tolist(), 1, None)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[at + i] == (2, at) for at in (100, 200, 300) for i in range(3))


def test_odd_vectors(spark):
    one, nan, inf = [1.0, 2.0], float("nan"), float("inf")
    vectors = [(5, one, 1), (3, one, 1), (3, one, 1), (4, [2.0, 4.0], 1), (6, one, None), (7, one, 2), (8, None, 1), (9, [0.0, 0.0], 1)]
    vectors += [(10, [nan, 1.0], 1), (11, [inf, 1.0], 1), (12, [None, 1.0], 1), (13, [], 1), (14, [1.0, 2.0, 3.0], 1), (None, one, 1)]
    docs = spark.createDataFrame([(*v, "x") for v in vectors], SCHEMA)
    got = {(r.vec_id, r.n_links, r.component_id, r.kept) for r in linked_vectors(docs).collect()}
    alone = {(i, 0, i, True) for i in (6, 7, *range(8, 15))}
    assert got == alone | {(5, 3, 3, False), (3, 3, 3, True), (4, 3, 3, False), (None, 0, None, True)}
    assert linked_vectors(docs.limit(0)).count() == 0
