"""Piece counts against greedy longest match that builds the pieces."""

from __future__ import annotations

import random
import re

from tarmac.llm.piece_counts import LongestMatch, count_pieces, default_vocabulary, matcher


def greedy(automaton: LongestMatch, word: str) -> int:
    symbols, count = (*word.encode(), automaton.END), 0
    while symbols:
        size = next(k for k in range(len(symbols), 0, -1) if symbols[:k] in automaton.pieces)
        symbols, count = symbols[size:], count + 1
    return count


def test_small_vocabularies():
    rng = random.Random(4)
    for _ in range(200):
        pieces = ["".join(rng.choices("abc", k=rng.randint(1, 6))) + rng.choice(["", "</w>"]) for _ in range(rng.randint(0, 25))]
        automaton = LongestMatch(pieces)
        for _ in range(50):
            word = "".join(rng.choices("abcd", k=rng.randint(1, 12)))
            assert automaton.count_word(word) == greedy(automaton, word), (pieces, word)


def test_texts(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("aeinrst  ,.1é日_'\n", k=rng.randint(0, 90))) for _ in range(500)]
    texts += [None, "", " \n", "unbelievable " * 9_000, "z" * 40_000, "The cat."]
    automaton = matcher(default_vocabulary())
    docs = spark.createDataFrame([(t, "old") for t in texts], "text string, n_tokens string")
    for row in count_pieces(docs).collect():
        words = re.findall(r"[^\W\d_]+|\d|[^\w\s]+|_+", (row.text or "").lower())
        if len(words) < 1_000 and len(row.text or "") < 1_000:
            assert row.n_tokens == sum(greedy(automaton, w) for w in words)
        elif row.text.startswith("unb"):
            assert row.n_tokens == 9_000 * greedy(automaton, "unbelievable")
    assert count_pieces(docs.limit(0)).count() == 0
