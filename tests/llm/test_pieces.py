"""Piece ids against the sentencepiece library, and exact round trips, on made-up texts."""

from __future__ import annotations

import random

import sentencepiece

from tarmac.llm.pieces import coder, decode_pieces, default_model, encode_pieces


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    texts = ["".join(rng.choices("  aeinrst\n\tho(1=_-*.,!日本\U0001f600é▂", k=rng.randint(0, 80))) for _ in range(2_000)]
    texts += [" " * k + "a" + "=" * k for k in range(70)] + ["It's 12.5%, isn't it?", "<s>", "<0x41>", "\x00", "no_break space"]
    return texts + [None, "", " ", "x" * 50_000, "the end " * 5_000]


def test_ids_equal_the_library():
    texts = [t or "" for t in odd_texts()]
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    assert coder(default_model()).encode(texts).to_pylist() == library.encode(texts)


def test_round_trip_in_spark(spark):
    rows = [(i if i % 7 else None, t, "kept") for i, t in enumerate(odd_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_pieces string")
    encoded = encode_pieces(docs)
    assert encoded.columns == ["doc_id", "text", "n_pieces", "piece_ids"]
    for row in decode_pieces(encoded).collect():
        assert row.decoded == (row.text or "")
        assert row.n_pieces == len(row.piece_ids)
    assert decode_pieces(encode_pieces(docs.limit(0))).count() == 0
