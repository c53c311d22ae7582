"""Token counts by longest match in linear time, without building the pieces.

The vocabulary is a trie. When no piece continues with the next symbol, a node's failure link leads to
the node for the rest of the text after the pieces that greedy longest match would take there, and its
precomputed number of these pieces is added. Every symbol of a word is thus read once.
"""

from __future__ import annotations

import json
import os
import re
from collections import deque
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"

# Words: runs of letters, single digits, runs of anything else but white space.
_WORDS = re.compile(r"[^\W\d_]+|\d|[^\w\s]+|_+").findall

# Counted words kept between batches; beyond it the store starts anew, which changes no result.
KEPT_WORDS = 300_000


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for characters from U+0100 on.
    """
    out, other = [], 0x100
    for byte in range(256):
        if 0x21 <= byte <= 0x7E or 0xA1 <= byte <= 0xFF and byte != 0xAD:
            out.append(chr(byte))
        else:
            out.append(chr(other))
            other += 1
    return out


class LongestMatch:
    """Counts the pieces of words; a word is its UTF-8 bytes and an end symbol."""

    END = 256

    def __init__(self, pieces: list[str]):
        byte = {symbol: b for b, symbol in enumerate(_symbols())}
        self.next: list[dict[int, int]] = [{}]
        whole = [False]
        self.pieces = set()
        for piece in pieces:
            text = piece.removesuffix(WORD_END)
            if not all(c in byte for c in text):
                continue
            symbols = tuple(byte[c] for c in text) + (self.END,) * (text != piece)
            self.pieces.add(symbols)
            node = 0
            for symbol in symbols:
                if symbol not in self.next[node]:
                    self.next[node][symbol] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][symbol]
            whole[node] = True
        # A text may always go on with any single symbol.
        for symbol in range(257):
            if symbol not in self.next[0]:
                self.next[0][symbol] = len(self.next)
                self.next.append({})
                whole.append(False)
            whole[self.next[0][symbol]] = True
            self.pieces.add((symbol,))

        self.fail = [0] * len(self.next)
        self.popped = [0] * len(self.next)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for symbol, child in self.next[node].items():
                queue.append(child)
                if whole[child]:
                    self.popped[child] = 1
                    continue
                at, count = self.fail[node], self.popped[node]
                while symbol not in self.next[at]:
                    at, count = self.fail[at], count + self.popped[at]
                self.fail[child], self.popped[child] = self.next[at][symbol], count
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        node = count = 0
        follow, fail, popped = self.next, self.fail, self.popped
        for symbol in (*word.encode("utf-8", "replace"), self.END):
            while symbol not in follow[node]:
                count += popped[node]
                node = fail[node]
            node = follow[node][symbol]
        while node:
            count += popped[node]
            node = fail[node]
        return count

    def count(self, text: str | None) -> int:
        words = _WORDS(text.lower()) if text else []
        known = self.known
        if len(known) > KEPT_WORDS:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = self.count_word(word)
        return sum(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def matcher(path: str) -> LongestMatch:
    with open(path, encoding="utf-8") as file:
        return LongestMatch(list(json.load(file)["model"]["vocab"]))


def count_pieces(docs: DataFrame, text_col: str = "text", to: str = "n_tokens", vocabulary: str | None = None) -> DataFrame:
    """Add the number of greedy longest-match pieces of each whole text, in lower case, as column ``to``.

    ``vocabulary`` is a byte-level tokenizer file with marked word ends, readable under one path on every
    executor. A null, empty or blank text has 0. A column ``to`` that exists is replaced.
    """
    vocabulary = vocabulary or default_vocabulary()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array((matcher(vocabulary).count(text.as_py()) for text in texts), pa.int64(), size=len(texts))

    return docs.withColumn(to, count(F.col(text_col)))
