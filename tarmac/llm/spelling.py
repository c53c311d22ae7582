"""Groups of spelling variants: words one edit apart, found through a reduced alphabet.

Every letter is replaced by one of a few symbols, so that a word has few reduced neighbours: at each place the
symbol is left out or replaced. The neighbours meet the reduced vocabulary in one join, and the original words of
each meeting are compared letter by letter. A letter inserted into one word is one left out of the other, and of
two words that differ in a symbol the one with the greater symbol replaces it, so that each pair meets once.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.stored import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"

SYMBOLS = 8

# A reduced word is the number sum(symbol * BASE ** place) modulo 2 ** 64. Its neighbours follow by adding, and
# leaving out a place moves all later ones down by a division. Equal numbers of different words only cost a comparison.
BASE = 0x9E3779B97F4A7C15
_DOWN = np.uint64(pow(BASE, -1, 1 << 64))

# Letters of words handled at once in a task; a longer word is handled alone.
SLICE = 200_000


def letter_runs(text: str | Column) -> Column:
    """All maximal runs of letters of a text, in order."""
    return F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))


def lower_ascii(text: str | Column) -> Column:
    """A to Z lowered, all other letters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: every word of the whole texts, A to Z lowered, and how often it occurs."""
    runs = docs.select(F.explode(letter_runs(text_col)).alias("run")).groupBy("run").count()
    # Lowered after a first count, when few are left.
    return runs.groupBy(lower_ascii("run").alias("word")).agg(F.sum("count").alias("n"))


def _reduced(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Positions of words and reduced numbers: each word's own (True), then those of its neighbours (False)."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in map(int, np.unique(lengths)):
        powers = np.multiply.accumulate(np.array([1] + [BASE] * (length - 1), dtype=np.uint64))
        alike = np.flatnonzero(lengths == length)
        step = max(1, SLICE // length)
        for rows in (alike[at : at + step] for at in range(0, len(alike), step)):
            letters = np.frombuffer("".join(words.take(pa.array(rows)).to_pylist()).encode("utf-32-le"), dtype="<u4")
            symbols = letters.reshape(-1, length).astype(np.uint64) % np.uint64(SYMBOLS)
            parts = (symbols + np.uint64(1)) * powers
            upto = np.cumsum(parts, axis=1)
            own = upto[:, -1:]
            yield rows, own[:, 0], True
            # Leaving out any of several equal symbols in a row gives the same word: take the last one.
            last = np.ones(symbols.shape, dtype=bool)
            last[:, :-1] = symbols[:, :-1] != symbols[:, 1:]
            yield rows[last.nonzero()[0]], (upto - parts + (own - upto) * _DOWN)[last], False
            for symbol in range(SYMBOLS - 1):
                greater = symbols > symbol
                yield rows[greater.nonzero()[0]], (own - (symbols - np.uint64(symbol)) * powers)[greater], False


def _by_reduced(words: DataFrame, neighbours: bool) -> DataFrame:
    """The words under their own reduced number, and with ``neighbours`` also under all one edit away."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, numbers, own in _reduced(batch.column("word")):
                if own or neighbours:
                    found = batch.take(pa.array(rows))
                    columns = [pa.array(numbers.view(np.int64)), *found.columns, pa.array(np.full(len(rows), own))]
                    yield pa.RecordBatch.from_arrays(columns, ["reduced", "word", "n", "own"])

    return words.select("word", "n").mapInArrow(place, "reduced long, word string, n long, own boolean")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: every pair of words that differ by one inserted, deleted or replaced letter, once.

    ``words`` holds distinct, non-empty words and their counts ``n``.
    """
    vocabulary = _by_reduced(words, neighbours=False).select("reduced", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = _by_reduced(words, neighbours=True).join(vocabulary, "reduced")
    # Words of equal reduced form meet from both sides.
    met = met.where(~F.col("own") | (F.col("word") < F.col("near")))
    return met.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for the words with a form: the end of the chain of forms. Each step doubles the reach."""
    reached = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("end"))
        further = stored(reached.join(onward, "root", "left").select("word", "root", "end"), "word-roots")
        if further.where("end is not null").isEmpty():
            return reached
        reached = further.select("word", F.coalesce("end", "root").alias("root"))


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3, dominance: float = 2.0
) -> DataFrame:
    """The vocabulary of the whole texts, and for every word the form that it is a variant of.

    A word is a maximal run of letters (A to Z, and the accented letters from U+00C0 to U+00FF) with A to Z lowered.
    Words of at least ``min_letters`` letters and ``min_count`` occurrences are compared; two are near if they differ by
    one inserted, deleted or replaced letter. Returns one row per word: ``word``, ``n`` (occurrences), ``n_near`` (near
    words), ``form`` and ``form_n`` (its near word with most occurrences, the smallest of several, if these are at least
    ``dominance`` times its own, else null), and ``root`` (where forms lead in the end; a word without form is its own).

    A null or empty text and one without letters have no words; repeated rows count each time; no text, no rows.
    Other columns are ignored.
    """
    counted = count_words(docs, text_col).where((F.length("word") >= max(1, min_letters)) & (F.col("n") >= min_count))
    words = stored(counted, "vocabulary")
    pairs = stored(near_words(words), "near-words")
    sides = pairs.unionByName(pairs.toDF("near", "near_n", "word", "n"))
    best = sides.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    )
    strong = -F.col("best.rank") >= dominance * F.col("n")
    forms = stored(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(strong, F.col("best.form")).alias("form"),
            F.when(strong, -F.col("best.rank")).alias("form_n"),
        ),
        "word-forms",
    )
    return forms.join(_roots(forms), "word", "left").withColumn("root", F.coalesce("root", "word"))
