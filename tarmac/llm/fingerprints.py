"""Document fingerprints by one-permutation MinHash.

Each word shingle is hashed once and falls into one of 128 bins, which keeps its minimum. An empty bin
copies the first filled one of a fixed random sequence of its own (optimal densification), so that two
texts agree in a bin with the probability of their similarity. The low 8 bits of each bin are packed into
the fingerprint; comparing two fingerprints corrects for bits that agree by chance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.words import U64, constants, mix, shingle_hashes, text_slices, word_hashes

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
EMPTY = U64(0xFFFFFFFFFFFFFFFF)


def _densify(bins: np.ndarray) -> None:
    """Fill the empty bins of each row from its filled ones, in place; rows without any stay empty."""
    filled = bins != EMPTY
    open_rows, open_bins = np.nonzero(~filled & filled.any(axis=1)[:, None])
    own = constants(BINS, 3)
    turn = 0
    while len(open_rows):
        turn += 1
        with np.errstate(over="ignore"):
            donor = (mix(own * U64(turn)) >> U64(64 - BIN_BITS)).astype(np.int64)[open_bins]
        found = filled[open_rows, donor]
        bins[open_rows[found], open_bins[found]] = bins[open_rows[found], donor[found]]
        open_rows, open_bins = open_rows[~found], open_bins[~found]


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of 128 bytes for each text; zeros for a text without words."""
    out = [np.zeros((0, BINS), dtype=np.uint8)]
    for low, high, data, offsets in text_slices(texts):
        shingles, first = shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS)
        bins = np.full((high - low) * BINS, EMPTY)
        row = np.repeat(np.arange(high - low) * BINS, np.diff(first))
        np.minimum.at(bins, row + (shingles >> U64(64 - BIN_BITS)).astype(np.int64), shingles)
        bins = bins.reshape(-1, BINS)
        _densify(bins)
        with np.errstate(over="ignore"):
            out.append(np.where(bins == EMPTY, 0, mix(bins) & U64(0xFF)).astype(np.uint8))
    return np.concatenate(out)


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated similarity of the shingle sets behind fingerprints, row by row, from 0 to 1."""
    by_chance = 1 / 256
    return np.clip(((one == other).mean(axis=-1) - by_chance) / (1 - by_chance), 0, 1)


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each text column as a hexadecimal string: ``{text column: new column}``.

    Equal texts have equal fingerprints. Words are split at ASCII white space, with A-Z lowered; a text of
    fewer than five words has one shingle, its whole sequence. Null, empty and blank texts have the
    fingerprint of zeros. New columns replace existing ones of the same name.
    """

    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        rows = fingerprints(pa.Array.from_pandas(texts, type=pa.large_string()))
        return pd.Series([row.tobytes().hex() for row in rows], index=texts.index, dtype=object)

    return docs.withColumns({new: fingerprint(F.col(text)) for text, new in columns.items()})


@F.pandas_udf(T.DoubleType())
def fingerprint_likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Estimated similarity, from 0 to 1, of the texts behind two fingerprint columns; null if one is null."""
    known = one.notna() & other.notna()
    out = pd.Series(np.nan, index=one.index, dtype=object).where(known, None)
    if known.any():
        rows = [np.frombuffer(bytes.fromhex("".join(c[known])), dtype=np.uint8).reshape(-1, BINS) for c in (one, other)]
        out[known] = likeness(*rows)
    return out
