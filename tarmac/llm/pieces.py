"""SentencePiece encoding and decoding of whole texts with shared-prefix forward states.

Texts are cut into marked words (a word with the spaces before it, each written as the mark), which no
piece crosses. The distinct marked words of a batch are sorted, which is a depth-first walk of their
trie, and one forward pass runs along it: the state after each character is the last piece of the
prefix that ends there. A word starts from the states of the prefix it shares with the word before.

The vocabulary merges pieces by rank, so a path's summed score does not decide between two
segmentations. What decides is whether two neighbouring pieces stay apart when their text is merged
from single characters; exactly one last piece satisfies that for each prefix.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import text_slices

MARK = "▁"
MODEL = "piece_bpe_32k.model"

_MARKED_WORD = f"{MARK}*[^{MARK}]+|{MARK}+"
# A cut after the letters of a word, where no piece joins a letter to punctuation: fewer distinct words.
_LETTER = "[A-Za-zÀ-ɏ]"
_CUT = f"{_LETTER}[.,;:!?]"
_LETTERS = f"{MARK}*+{_LETTER}++(?=[.,;:!?])|"

# Bytes of encoded words that a worker keeps between batches; beyond it the store starts anew, which changes no
# result. Words longer than KEPT_LETTERS hardly come again and are not kept.
KEPT_BYTES = 150_000_000
KEPT_LETTERS = 50
# What an entry takes besides its letters and ids.
_ENTRY = 200


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


class PieceCoder:
    """Encodes marked words to piece ids and decodes ids to text.

    A character outside the vocabulary is a piece of its own, numbered below zero.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        plain = {i: bytes([b]) for b, i in self.byte_ids.items()}
        controls = {i: b"" for i in range(size) if model.is_control(i)}
        own = plain | controls
        self.spelled = [own.get(i, p.encode()) for i, p in enumerate(self.pieces)]
        special = {*own, model.unk_id()}
        self.score = {p: model.get_score(i) for i, p in enumerate(self.pieces) if i not in special}
        self.known: dict[str, bytes] = {}
        self.kept = 0
        cut = not any(re.search(_CUT, p) for p in self.score)
        self.split = re.compile(_LETTERS * cut + _MARKED_WORD).findall

        # Prefixes of pieces are states; each lists the pieces that end in it, longest first, with the
        # left neighbours tried so far.
        apart: dict[str, tuple[int, int, dict[int, bool]]] = {p: (len(p), i, {}) for i, p in enumerate(self.pieces) if i not in special}
        self.states = {"": 0} | {p: n + 1 for n, p in enumerate(sorted({p[:k] for p in apart for k in range(1, len(p) + 1)}))}
        self.prefixes = list(self.states)
        self.ending = [[apart[s[k:]] for k in range(len(s)) if s[k:] in apart] for s in self.prefixes]
        self.steps: list[dict[str, int]] = [{} for _ in self.prefixes]

    def step(self, state: int, char: str) -> int:
        """The state of the longest piece prefix that ends in ``char``."""
        text = self.prefixes[state] + char
        self.steps[state][char] = found = next(self.states[text[k:]] for k in range(len(text) + 1) if text[k:] in self.states)
        return found

    def text(self, piece: int | None) -> str:
        return "" if piece is None else self.pieces[piece] if piece >= 0 else chr(-1 - piece)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text: merge the neighbours with the best score, the left ones on ties."""
        parts, never = list(text), float("-inf")
        scores = [self.score.get(a + b, never) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > never:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = self.score.get(parts[at - 1] + parts[at], never)
            if at < len(scores):
                scores[at] = self.score.get(parts[at] + parts[at + 1], never)
        return parts

    def stay_apart(self, left: int | None, right: int) -> bool:
        """Whether merging the text of two pieces gives just these two again."""
        pair = [t for t in (self.text(left), self.text(right)) if t]
        return self.merged("".join(pair)) == pair

    def encode_words(self, words: list[str]) -> dict[str, list[int]]:
        """Piece ids of distinct marked words."""
        out = {}
        last: list[int | None] = [None]  # the last piece of each prefix of the word
        begins, states, before = [0], [0], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], begins[shared + 1 :], states[shared + 1 :]
            state = states[shared]
            for end in range(shared + 1, len(word) + 1):
                char = word[end - 1]
                to = self.steps[state].get(char)
                state = self.step(state, char) if to is None else to
                for length, piece, lefts in self.ending[state]:
                    left = last[end - length]
                    apart = lefts.get(left)
                    if apart is None:
                        apart = lefts[left] = self.stay_apart(left, piece)
                    if apart:
                        break
                else:
                    length, piece = 1, -1 - ord(char)
                last.append(piece)
                begins.append(end - length)
                states.append(state)
            ids, end = [], len(word)
            while end:
                piece = last[end]
                ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(chr(-1 - piece).encode())]
                end = begins[end]
            ids.reverse()
            out[word] = ids
            before = word
        return out

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Piece ids of whole texts; none for a null or empty text."""
        split = [self.split((MARK + t).replace(" ", MARK)) if t else [] for t in texts]
        if self.kept > KEPT_BYTES:
            self.known.clear()
            self.kept = 0
        known = self.known
        new = {word for words in split for word in words if word not in known}
        # As bytes, the ids of a text are joined without a loop over them.
        known.update((word, np.array(ids, dtype=np.int32).tobytes()) for word, ids in self.encode_words(list(new)).items())
        joined = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > KEPT_LETTERS:
                del known[word]
            else:
                self.kept += _ENTRY + 2 * len(word) + len(known[word])
        ends = np.cumsum([0, *map(len, joined)]) // 4
        return pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(joined), dtype=np.int32))

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; encoding and decoding a text gives it back unchanged."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace").replace(MARK, " ")[1:]


@lru_cache(maxsize=2)
def coder(path: str) -> PieceCoder:
    return PieceCoder(path)


def encode_pieces(docs: DataFrame, text_col: str = "text", model: str | None = None) -> DataFrame:
    """Add ``piece_ids`` (ids of the whole text) and ``n_pieces`` to every row.

    ``model`` is a SentencePiece file of the merging kind (BPE with byte fallback), readable under one path
    on every executor. The ids equal the library's, and decoding them gives the text back. A null or
    empty text has no ids. Columns that already have these names are replaced.
    """
    model = model or default_model()

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        # A slice at a time: the words of a whole batch would take hundreds of megabytes.
        parts = [coder(model).encode(texts.slice(low, high - low).to_pylist()) for low, high, _, _ in text_slices(texts)]
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *parts])

    return docs.withColumn("piece_ids", ids(F.col(text_col))).withColumn("n_pieces", F.size("piece_ids"))


def decode_pieces(encoded: DataFrame, ids_col: str = "piece_ids", to: str = "decoded", model: str | None = None) -> DataFrame:
    """Add the text of each row's piece ids as column ``to``; null or no ids give an empty text."""
    model = model or default_model()

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        ends, pieces = ids.offsets.tolist(), ids.values.to_numpy()
        return pa.array([coder(model).decode(pieces[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())

    return encoded.withColumn(to, text(F.col(ids_col)))
