"""Shard sizes, numbering and texts kept together, on made-up documents."""

from __future__ import annotations

import random
import zlib

from tarmac.llm.kd_shards import kd_shards

SCHEMA = "doc_id long, text string, source string, lang string, shard string"


def check(rows, got, shards):
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in got) == sorted(
        (i or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows
    )
    for shard in range(shards):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    return [sum(r["size"] for r in got if r.shard == s) for s in range(shards)]


def test_sizes_are_nearly_equal(spark):
    rng = random.Random(6)
    rows = [(i, "é" * int(rng.paretovariate(1.2) * 20), rng.choice(["hot", "hot", f"s{i % 9}", None]), rng.choice("ab"), "x") for i in range(6_000)]
    rows += [(10_000 + i, "copied text " * 5, "hot", "a", "x") for i in range(3_000)]
    docs = spark.createDataFrame([(i, (t or "")[:3_000], *rest) for i, t, *rest in rows], SCHEMA)
    rows = [(i, t[:3_000], *rest) for i, t, *rest in rows]
    for shards in (16, 5):
        sizes = check(rows, kd_shards(docs, shards).collect(), shards)
        assert max(sizes) - min(sizes) < 0.04 * sum(sizes) / shards + 6_000


def test_small_groups_stay_together(spark):
    rows = [(i, f"text {i // 3}" * 9, "s", "a", None) for i in range(3_000)]
    got = kd_shards(spark.createDataFrame(rows, SCHEMA), 8).collect()
    check(rows, got, 8)
    places = {}
    for r in got:
        places.setdefault(r.doc_id // 3, set()).add(r.shard)
    assert sum(len(p) > 1 for p in places.values()) <= 7


def test_odd_rows(spark):
    rows = [(1, None, None, None, None), (None, "", "s", "a", None), (1, "a", "s", "a", None), (1, "a", "s", "a", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    check(rows, kd_shards(docs, 16).collect(), 16)
    assert kd_shards(docs.limit(0)).count() == 0
