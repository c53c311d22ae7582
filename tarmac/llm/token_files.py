"""Token ids of documents in seekable zstandard files, one independent frame per document.

A file holds, in ascending document order:

* one zstandard frame per document with its ids as little-endian unsigned 32-bit integers;
* a skippable frame with the document ids (little-endian signed 64-bit integers);
* the seek table of the seekable zstandard format: a skippable frame with each document frame's
  compressed size, plain size and checksum, ending in the number of frames and a magic number.

Any zstandard reader can decompress a whole file; a reader of some documents seeks to their frames.
The ``manifest`` table lists the finished files. A file left by a task that was lost is in no manifest
and is never read.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOKENIZER = "byte_bpe_50k.json"
DOCUMENT_IDS_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_FOOTER = "<IBI"
_FOOTER_SIZE = struct.calcsize(_FOOTER)
_SKIPPABLE = "<II"
_ENTRY = np.dtype([("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])

# Stands for a missing document id in a file.
NO_ID = -(1 << 63)

# Encoded pieces of text kept between batches; beyond it the store starts anew, which changes no result.
# Longer pieces hardly come again and are not kept, so the store has a size limit as well.
KEPT_PIECES = 1_200_000
KEPT_LETTERS = 50

# Where the tokenizer always splits: after the letters of a word, and before white space that follows
# other characters. Pieces between such places are encoded on their own, each distinct one once.
_PIECES = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]++(?=[ \n.,;:!?|]|$)|[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+").findall
_OTHER_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0  -     　]").search


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


class TokenCoder:
    """Token ids of whole texts as bytes."""

    def __init__(self, path: str, special_tokens: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_tokens
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [[t] if _OTHER_SPACE(t) else _PIECES(t) for t in texts]
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        known = self.known
        new = list({piece for pieces in split for piece in pieces if piece not in known})
        for start in range(0, len(new), 50_000):
            some = new[start : start + 50_000]
            for piece, encoded in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                known[piece] = struct.pack(f"<{len(encoded.ids)}I", *encoded.ids)
        joined = [b"".join([known[p] for p in pieces]) for pieces in split]
        for piece in new:
            if len(piece) > KEPT_LETTERS:
                del known[piece]
        return joined


@lru_cache(maxsize=2)
def coder(path: str, special_tokens: bool = False) -> TokenCoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenCoder(path, special_tokens)


def _open_folder(uri: str):
    """The file system and path of a folder that all executors share."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    special_tokens: bool = False,
) -> None:
    """Encode whole texts, append ``end_id`` to each, and write them to ``folder`` in ascending id order.

    A null text counts as empty. Rows with equal ids stay next to each other, ordered by text; rows
    without an id come first. Special tokens' strings in a text are ordinary text, or with ``special_tokens`` the
    ids of these tokens. ``folder`` must be new and shared by all executors.
    """
    tokenizer = tokenizer or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        entries, ids, tokens = [], [], 0
        system, path = _open_folder(folder)
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.zst"
        compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        end = struct.pack("<I", end_id)
        out = None
        for batch in batches:
            if out is None:
                out = system.open_output_stream(f"{path}/{name}", compression=None)
            ids.append(batch.column(0).fill_null(NO_ID).to_numpy())
            for start in range(0, batch.num_rows, 500):
                for encoded in coder(tokenizer, special_tokens).encode([t or "" for t in batch.column(1).slice(start, 500).to_pylist()]):
                    encoded += end
                    frame = compressor.compress(encoded)
                    out.write(frame)
                    entries.append((len(frame), len(encoded), zlib.crc32(encoded)))
                    tokens += len(encoded) // 4
        if out is None:
            return
        known = np.concatenate(ids).astype("<i8").tobytes()
        table = np.array(entries, dtype=_ENTRY).tobytes()
        out.write(struct.pack(_SKIPPABLE, DOCUMENT_IDS_MAGIC, len(known)) + known)
        out.write(struct.pack(_SKIPPABLE, SEEK_TABLE_MAGIC, len(table) + _FOOTER_SIZE) + table)
        out.write(struct.pack(_FOOTER, len(entries), 0x80, SEEKABLE_MAGIC))
        out.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "documents": [len(entries)], "tokens": [tokens]})

    system, path = _open_folder(folder)
    system.create_dir(path, recursive=True)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(write, "part long, file string, documents long, tokens long").write.parquet(f"{folder}/manifest")


def read_frames(file, wanted: set | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """``(document id, tokens before it in the file, ids as bytes)`` from an open file, in file order.

    With ``wanted``, only the frames of these documents are read and decompressed.
    """
    import zstandard

    size = file.size()
    frames, _, magic = struct.unpack(_FOOTER, file.read_at(_FOOTER_SIZE, size - _FOOTER_SIZE))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable zstandard file")
    table_at = size - _FOOTER_SIZE - frames * _ENTRY.itemsize
    table = np.frombuffer(file.read_at(frames * _ENTRY.itemsize, table_at), dtype=_ENTRY)
    ids = np.frombuffer(file.read_at(frames * 8, table_at - struct.calcsize(_SKIPPABLE) - frames * 8), dtype="<i8")
    at = np.concatenate(([0], np.cumsum(table["compressed"], dtype=np.int64)))
    before = np.concatenate(([0], np.cumsum(table["plain"] // 4, dtype=np.int64)))
    decompressor = zstandard.ZstdDecompressor()
    for i, doc_id in enumerate(ids.tolist()):
        doc_id = None if doc_id == NO_ID else doc_id
        if wanted is None or doc_id in wanted:
            plain = decompressor.decompress(file.read_at(int(table["compressed"][i]), int(at[i])))
            if zlib.crc32(plain) != table["checksum"][i]:
                raise ValueError(f"checksum of frame {i} differs")
            yield doc_id, int(before[i]), plain


def read_token_files(spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """Documents from written token files: ``doc_id``, ``start`` and ``token_ids``.

    ``start`` counts the ids of all documents before it, over all files. ``token_ids`` holds the ids as
    little-endian unsigned 32-bit integers. With ``doc_ids``, only these documents are decompressed.
    """
    wanted = None if doc_ids is None else set(doc_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open_folder(folder)
        for batch in batches:
            for name, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with system.open_input_file(f"{path}/{name}") as file:
                    rows, held = [], 0
                    for doc_id, before, plain in read_frames(file, wanted):
                        rows.append((doc_id, first + before, plain))
                        held += len(plain)
                        if held > 8_000_000:
                            yield _batch(rows)
                            rows, held = [], 0
                    yield _batch(rows)

    # One row per file: the running sum is over few rows.
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = spark.read.parquet(f"{folder}/manifest").select("file", F.coalesce(before, F.lit(0)).alias("first"))
    spread = files.repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, "doc_id long, start long, token_ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    types = (pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "start", "token_ids"])
