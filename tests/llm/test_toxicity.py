"""Held-out accuracy on made-up texts, and whole-text scoring of odd rows."""

from __future__ import annotations

import random

from tarmac.llm.toxicity import drop_toxic, score_toxicity, train_toxicity


def made_up(seed: int, n: int) -> list[tuple]:
    """Texts of invented words; toxic ones hold some of a few marker words of their language."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice("ab")
        words = [f"{lang}{int(rng.paretovariate(0.8))}" for _ in range(rng.randint(5, 300))]
        toxic = int(rng.random() < 0.2)
        for _ in range(toxic * rng.randint(1, 3)):
            words[rng.randrange(len(words))] = f"bad{lang}{rng.randint(1, 4)}{rng.choice(['', ',', '!'])}"
        rows.append((i, " ".join(words), lang, toxic))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    schema = "doc_id long, text string, lang string, toxic int"
    odd = [(None, None, None, None), (9_001, "text", "a", 7), (9_002, "", "a", 0), (9_003, None, None, 0), (9_003, None, None, 0)]
    labelled = spark.createDataFrame(made_up(1, 900) + odd, schema)
    model = train_toxicity(labelled.drop("toxic"), labelled.select("doc_id", "toxic"))

    test = made_up(2, 400)
    long_clean = " ".join(f"a{i % 50}" for i in range(60_000))
    extra = [(-1, None, "a", 0), (-2, "", None, 0), (-3, long_clean, "a", 0), (-4, long_clean + " bada1", "a", 1), (-4, "BadA1!", "zz", 1)]
    docs = spark.createDataFrame(test + extra, schema)
    scored = score_toxicity(docs, model).collect()
    assert all(0 <= r.toxicity <= 1 for r in scored)
    assert sum(r.is_toxic != bool(r.toxic) for r in scored if r.doc_id >= 0) <= 12
    assert [r.is_toxic for r in scored if r.doc_id < 0] == [False, False, False, True, True]

    kept = drop_toxic(docs.withColumn("toxicity", docs.lang), model)
    assert kept.columns == [*docs.columns, "toxicity"]
    assert kept.count() == sum(not r.is_toxic for r in scored)


def test_without_both_labels(spark):
    schema = "doc_id long, text string, lang string, toxic int"
    docs = spark.createDataFrame([(1, "a b", "x", 0), (2, None, None, 0)], schema)
    for labelled in (docs, docs.limit(0)):
        assert [r.is_toxic for r in score_toxicity(docs, train_toxicity(docs, labelled)).collect()] == [False, False]
    assert score_toxicity(docs.limit(0), train_toxicity(docs, docs)).count() == 0


def test_learns_from_every_labelled_text(spark):
    """Each of 3,000 made-up marker words is in a few texts only, so a part of the texts would not show them all."""
    rng = random.Random(3)
    text = lambda marker: " ".join([*(f"w{rng.randrange(500)}" for _ in range(5)), marker])
    rows = [(i, text(f"bad{i % 3_000}" if i % 2 else f"good{i % 3_000}"), "a", i % 2) for i in range(16_000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = train_toxicity(labelled.drop("toxic"), labelled.select("doc_id", "toxic"))
    new = spark.createDataFrame([(text(f"bad{i}"), "a") for i in range(1, 3_000, 2)], "text string, lang string")
    assert score_toxicity(new, model).where("is_toxic").count() >= 0.98 * new.count()
