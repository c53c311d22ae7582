"""Spelling variants against a plain comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from tarmac.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1 :] or len(a) == len(b) and a[at + 1 :] == b[at + 1 :])


def plain_variants(texts: list[str | None], letters: int, least: int) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: x if x and words[x] >= 2 * words[w] else None for w, x in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}


COLUMNS = ["word", "n", "n_near", "form", "form_n", "root"]


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(400):
        # Few letters, so that words have many neighbours; weights, so that chains of forms arise.
        words = ["".join(rng.choices("abhiéÉ", k=rng.choice([2, 3, 3, 4, 4, 5]))) for _ in range(rng.randint(0, 12))]
        texts.append(rng.choice([" ", ", ", "1", "\n"]).join(w * (rng.random() < 0.97) or w.upper() for w in words))
    texts += ["aab aab aab aab aabb aabb aabbb", None, "", "  123 Ðœ ", "ab" * 3_000, "ab" * 2_999 + "a"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(5)
    for letters, least in ((3, 2), (1, 1)):
        got = spelling_variants(docs, min_letters=letters, min_count=least).select(COLUMNS).collect()
        expected = plain_variants(texts, letters, least)
        assert len(got) == len(expected) > 100
        assert {tuple(r) for r in got} == expected
    assert any(root not in (word, form) for word, _, _, form, _, root in expected)


def test_without_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("1 2 3",)], "text string")
    assert spelling_variants(docs).count() == 0
    assert spelling_variants(docs.limit(0)).count() == 0
