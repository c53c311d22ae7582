"""Word and shingle hashes of whole text columns, computed on Arrow buffers without Python loops.

A word is a run of bytes between separators, with A-Z lowered. Equal words have equal 64-bit
hashes on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_ONE = U64(0x9E3779B97F4A7C15)
_TWO = U64(0xBF58476D1CE4E5B9)
_THREE = U64(0x94D049BB133111EB)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# White space and ASCII punctuation: what remains are letters, digits and non-ASCII characters.
NON_WORD = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

# Keeps the first k bytes of a little-endian 8-byte load.
_FIRST_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=U64)

# Text bytes handled at once; bounds the memory of the intermediate arrays. A longer text is one slice.
SLICE_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection)."""
    x = (x ^ (x >> U64(30))) * _TWO
    x = (x ^ (x >> U64(27))) * _THREE
    return x ^ (x >> U64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd multipliers for one purpose (``seed``)."""
    with np.errstate(over="ignore"):
        return mix((np.arange(1, n + 1, dtype=U64) + U64(seed * 1_000_003)) * _ONE) | U64(1)


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: first row, end row, their bytes, and offsets into these.

    A null counts as an empty text.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the position of its first word (plus the end)."""
    n = len(data)
    if n == 0:
        return np.zeros(0, dtype=U64), np.zeros(len(offsets), dtype=np.int64)
    inside = ~separator[data]
    # A text's first byte starts a word even if the text before it ends in one.
    joined = inside[1:] & inside[:-1]
    edges = offsets[1:-1]
    joined[edges[(edges > 0) & (edges < n)] - 1] = False
    start = np.flatnonzero(inside & ~np.concatenate(([False], joined)))
    length = np.flatnonzero(inside & ~np.concatenate((joined, [False]))) + 1 - start

    padded = np.zeros(n + 8, dtype=np.uint8)
    padded[:n] = _LOWER[data]
    loads = np.ndarray((n + 1,), dtype="<u8", buffer=padded.data, strides=(1,))
    hashes = length.astype(U64) * _ONE
    which, at, left = slice(None), start, length
    with np.errstate(over="ignore"):
        while len(at):
            step = (hashes[which] ^ (loads[at] & _FIRST_BYTES[np.minimum(left, 8)])) * _TWO
            hashes[which] = step ^ (step >> U64(29))
            more = np.flatnonzero(left > 8)
            which = more if isinstance(which, slice) else which[more]
            at, left = at[more] + 8, left[more] - 8
        return mix(hashes), np.searchsorted(start, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, repeats included, and each text's first position.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    count = np.diff(first)
    shingles = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    begin = np.concatenate(([0], np.cumsum(shingles)))
    out = np.zeros(int(begin[-1]), dtype=U64)
    factors = constants(width, 1)
    with np.errstate(over="ignore"):
        if len(words) >= width:
            rolled = np.zeros(len(words) - width + 1, dtype=U64)
            for k in range(width):
                rolled += words[k : k + len(rolled)] * factors[k]
            # Shift each long text's word positions to its shingle positions.
            long = count >= width
            shift = np.repeat(first[:-1][long] - begin[:-1][long], shingles[long])
            to = np.flatnonzero(np.repeat(long, shingles))
            out[to] = rolled[to + shift]
        for row in np.flatnonzero((count > 0) & (count < width)):
            own = words[first[row] : first[row + 1]]
            out[begin[row]] = (own * factors[: len(own)]).sum() + U64(len(own))
        return mix(out), begin
