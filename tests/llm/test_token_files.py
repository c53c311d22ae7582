"""Token files against the tokenizers library, whole and by document, on made-up texts."""

from __future__ import annotations

import random
import struct
import tempfile

import pytest
import zstandard
from pyarrow import fs
from tokenizers import Tokenizer

from tarmac.llm.token_files import KEPT_LETTERS, TokenCoder, coder, default_tokenizer, read_frames, read_token_files, write_token_files


def odd_texts() -> list[str | None]:
    rng = random.Random(9)
    texts = ["".join(rng.choices("  aeinrst\n\tho(1='.,!\xa0\x0b\x1c日本\U0001f600éя×", k=rng.randint(0, 60))) for _ in range(3_000)]
    texts += ["I'm here, aren't I? They'll   say\n\n so.", "<|endoftext|> is text", "naïve café, Straße.", "foo\r\n  bar"]
    return texts + [None, "", " ", "x" * 30_000, "the end " * 5_000]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_library(library):
    texts = [t or "" for t in odd_texts()]
    for text, encoded in zip(texts, coder(default_tokenizer()).encode(texts)):
        assert list(struct.unpack(f"<{len(encoded) // 4}I", encoded)) == library(text), text


def test_files_round_trip(spark, library):
    texts = odd_texts()[-600:]
    rows = [(None if i == 5 else (i * 7) % 601 - 50, t, "x") for i, t in enumerate(texts)] + [(3, "again", "y"), (3, "again", "y")]
    folder = tempfile.mkdtemp(prefix="token-files-") + "/out"
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5), folder, end_id=2)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or ""))
    start = 0
    for row, (doc_id, text, _) in zip(got, expected, strict=True):
        ids = library(text) + [2]
        assert (row.doc_id, row.start, row.token_ids) == (doc_id, start, struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    some = read_token_files(spark, folder, doc_ids=[3, 100]).collect()
    assert sorted(r.doc_id for r in some) == [3, 3, 3, 100]

    name = spark.read.parquet(folder + "/manifest").first().file
    data = open(f"{folder}/{name}", "rb").read()
    whole = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    with fs.LocalFileSystem().open_input_file(f"{folder}/{name}") as file:
        assert whole == b"".join(ids for _, _, ids in read_frames(file))
    damaged = bytearray(data)
    damaged[20] ^= 255
    with open(f"{folder}/damaged", "wb") as out:
        out.write(damaged)
    with fs.LocalFileSystem().open_input_file(f"{folder}/damaged") as file, pytest.raises((ValueError, zstandard.ZstdError)):
        list(read_frames(file))


def test_no_documents(spark):
    folder = tempfile.mkdtemp(prefix="token-files-") + "/none"
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, end_id=2)
    assert read_token_files(spark, folder).count() == 0


def test_special_tokens_and_long_pieces():
    """Made-up texts around a special token's string, as the library reads them by default; long pieces are not kept."""
    rng = random.Random(2)
    parts = ["<|endoftext|>", " ", "  ", "\n", "word", ",", "|", "<", "é", "'s", "12", "\u00a0", "x" * 60]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3_000)]
    special, library = TokenCoder(default_tokenizer(), special_tokens=True), Tokenizer.from_file(default_tokenizer())
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [list(memoryview(e).cast("I")) for e in special.encode(texts)] == expected
    assert max(map(len, special.known)) <= KEPT_LETTERS
