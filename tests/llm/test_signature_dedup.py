"""Near-duplicate groups against all pairs of small made-up texts."""

from __future__ import annotations

import itertools
import random

from tarmac.llm.signature_dedup import drop_near_duplicates, near_duplicate_groups


def made_up_texts() -> list[tuple]:
    """Unrelated texts, chains of edits, copies in other letter case, and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(30):
        words = rng.choices(vocabulary, k=rng.randint(1, 150))
        for _ in range(rng.randint(1, 6)):
            rows.append(" ".join(words))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    rows += [rows[0].upper(), "  " + rows[1].replace(" ", "\n\t"), "", None, " \r\n", "one two", "One  TWO", "two one", "É a b c d", "é a b c d"]
    rows.append(" ".join(rng.choices(vocabulary, k=60_000)))
    rows.append(rows[-1] + " end")
    rng.shuffle(rows)
    return [(i * 3 + 1, text) for i, text in enumerate(rows)]


def test_groups_equal_all_pairs(spark, brute):
    rows = made_up_texts()
    sets = {i: brute["shingle_set"](t) for i, t in rows}
    links = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    expected = brute["smallest_reachable"](sets, links)
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.n_shingles == len(sets[row.doc_id])
        assert row.component_id == expected[row.doc_id]
        assert row.kept == (row.component_id == row.doc_id)


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (None, "a b c d e f", "y"), (2, "A b c d e f", None), (3, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = sorted(near_duplicate_groups(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [(1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True), (None, None, True)]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.component for r in kept.collect()) == ["x", "y", "z"]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_of_repeated_rows_stays(spark):
    one, other = "a b c d e f", "g h i j k l"
    rows = [(1, one)] * 3 + [(1, other)] * 2 + [(2, one), (4, "m n o"), (5, None), (5, "")] + [(None, one)] * 3 + [(None, other), (None, None), (None, "")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, ""), (0, one), (0, other), (1, one), (1, other), (4, "m n o"), (5, "")]
