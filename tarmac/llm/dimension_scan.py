"""Approximate nearest neighbours by an adaptive scan over dimensions.

Vectors lie in lists around centroids, and a query scans the lists most likely to hold its neighbours. Inside a list
the rotated vectors are compared in blocks of columns. After each block a test decides from the partial distance
whether a candidate can still be near enough: under a random rotation, the share of a squared distance that falls
into the first d of D dimensions follows a beta distribution, and a candidate whose partial distance is beyond
nearly all of it is abandoned. What is left is scored on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.matrices import all_finite, matrix
from tarmac.llm.stored import stored

# Distinct vectors at most, by a hash of their values, that centroids, probes and first limits are taken from.
SAMPLE = 10_000
MOST_LISTS = 1_024
STEPS = 10

# Neighbours within the sample that lie in the probed lists. In the whole table they are nearer, and more do.
REACHED = 0.96

# Ends of the column blocks as shares of the dimensions, and the chance that one test abandons a true neighbour.
BLOCKS = (0.5, 0.75, 1.0)
MISSED = 0.005

# Numbers in the vectors of one side of a task, and pairs compared at once.
NUMBERS = 4_000_000
PAIRS = 500_000


class _Index:
    """What is learned from the sample: centroids, how many of them to probe, a rotation and the tests."""

    def __init__(self, sample: np.ndarray, lists: int, k: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.sample, self.k, self.width = sample, k, sample.shape[1]
        self.centroids = sample[rng.permutation(len(sample))[:lists]]
        for _ in range(STEPS):
            own = self.nearest_list(sample)
            sums = np.zeros_like(self.centroids)
            np.add.at(sums, own, sample)
            size = np.bincount(own, minlength=lists)[:, None]
            self.centroids = np.where(size > 0, sums / np.maximum(size, 1), self.centroids)
        self.sample_lists = self.nearest_list(sample)
        self.probes = self._probes(rng.permutation(len(sample))[:500])
        self.rotation = np.linalg.qr(rng.standard_normal((self.width, self.width)))[0]
        self.ends = sorted({max(1, round(share * self.width)) for share in BLOCKS})
        # The share of the squared distance that a block's end is under, but for MISSED of all rotations.
        self.shares = [np.quantile(rng.beta(d / 2, (self.width - d) / 2, 200_000), 1 - MISSED) for d in self.ends[:-1]] + [1.0]

    def nearest_list(self, rows: np.ndarray) -> np.ndarray:
        return np.argmin((self.centroids**2).sum(axis=1) - 2 * rows @ self.centroids.T, axis=1)

    def _probes(self, rows: np.ndarray) -> int:
        """Lists to probe, in order of their centroids' products, to reach enough neighbours of these sample rows."""
        products = self.sample[rows] @ self.sample.T
        products[np.arange(len(rows)), rows] = -np.inf
        near = np.argsort(-products, axis=1)[:, : min(self.k, len(self.sample) - 1)]
        place = np.argsort(np.argsort(-self.sample[rows] @ self.centroids.T, axis=1), axis=1)
        places = np.take_along_axis(place, self.sample_lists[near], axis=1).ravel()
        return int(np.quantile(places, REACHED, method="higher")) + 1 if len(places) else len(self.centroids)

    def plan(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query a product that its k nearest reach at least, and a mask of the lists to scan.

        The best of the sample, without the query's own row, are at least k, with some more in case a test abandons
        one. Their lists are scanned too, so that no query ends with fewer than k neighbours.
        """
        reserve = self.k + self.k // 2 + 5
        products = queries @ self.sample.T
        scan = np.zeros((len(queries), len(self.centroids)), dtype=bool)
        if len(self.sample) <= reserve:
            return np.full(len(queries), -np.inf), ~scan
        best = np.argpartition(-products, reserve, axis=1)[:, : reserve + 1]
        np.put_along_axis(scan, self.sample_lists[best], True, axis=1)
        np.put_along_axis(scan, np.argsort(-queries @ self.centroids.T, axis=1)[:, : self.probes], True, axis=1)
        return np.take_along_axis(products, best, axis=1).min(axis=1), scan

    def survivors(self, rows: np.ndarray, queries: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of queries and rows whose product may reach the query's ``least``."""
        turned_rows, turned = rows @ self.rotation, queries @ self.rotation
        size_rows, size = (rows**2).sum(axis=1), (queries**2).sum(axis=1)
        first = self.ends[0]
        first_rows = (turned_rows[:, :first] ** 2).sum(axis=1)
        step = max(1, PAIRS // len(rows))
        for at in range(0, len(queries), step):
            part = slice(at, at + step)
            sizes = size[part, None] + size_rows
            # A product of at least ``least`` is a squared distance of at most ``limit``.
            limit = sizes * (1 + 1e-9) - 2 * least[part, None]
            head = turned[part, :first]
            partial = (head**2).sum(axis=1)[:, None] + first_rows - 2 * head @ turned_rows[:, :first].T
            query, row = np.nonzero(partial <= self.shares[0] * limit)
            partial, limit = partial[query, row], limit[query, row]
            for begin, end, share in zip(self.ends, self.ends[1:], self.shares[1:]):
                partial += ((turned[at + query, begin:end] - turned_rows[row, begin:end]) ** 2).sum(axis=1)
                left = partial <= share * limit
                query, row, partial, limit = query[left], row[left], partial[left], limit[left]
            yield at + query, row


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` best scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    ordered = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each query the ``k`` rows of ``vectors`` with the largest inner product, found approximately.

    Returns ``query_id``, ``rank`` (from 1), the id and ``score``, the product in double precision; ties go to the smaller
    id. A query has as many rows as ``vectors`` has others, ``k`` at most. Rows of the query's own id are not its
    candidates; repeated rows are candidates each, and of several queries with one id the smallest vector counts. Rows
    without an id and vectors that are null, zero or hold a null or non-finite entry take no part. A shorter vector
    counts as ending in zeros. Other columns are ignored.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & all_finite("vector") & F.exists("vector", lambda x: x != 0))

    rows = usable(vectors)
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    # Equal vectors have one hash, so that a large group of copies is one entry of the sample.
    part = F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < min(1.0, 2 * SAMPLE / max(n, 1)) * (1 << 30)
    sample = rows.where(part).select("vector").distinct().orderBy(F.xxhash64("vector", F.lit(1))).limit(SAMPLE).toArrow()
    sample = matrix(sample["vector"].combine_chunks(), width or 1)
    lists = int(max(1, min(MOST_LISTS, n**0.5 / 4, len(sample) / (4 * k))))
    index = _Index(sample if len(sample) else np.zeros((1, width or 1)), lists, k)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = index.nearest_list(matrix(batch.column(1), index.width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.int32())], ["id", "vector", "list"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 1_000) for at in range(0, batch.num_rows, 1_000)):
                least, scan = index.plan(matrix(part.column(1), index.width))
                query, lists = np.nonzero(scan)
                columns = [*part.take(pa.array(query)).columns, pa.array(least[query]), pa.array(lists.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "least", "list"])

    def scan(rows: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", id_col, "score"]
        x, y = (matrix(side["vector"].combine_chunks(), index.width) for side in (rows, queries))
        ids, query_ids, least = rows["id"].to_numpy(), queries["id"].to_numpy(), queries["least"].to_numpy()
        found = [pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)]
        for query, row in index.survivors(x, y, least) if len(x) and len(y) else ():
            other = ids[row] != query_ids[query]
            query, row = query[other], row[other]
            score = (y[query] * x[row]).sum(axis=1)
            best = _best(query, ids[row], score, k)
            found.append(pa.table([query_ids[query[best]], ids[row[best]], score[best]], names))
        return pa.concat_tables(found)

    placed = stored(rows.mapInArrow(place, "id long, vector array<double>, list int"), "vector-lists")
    # Large lists are cut into pieces, and many queries into batches; each task holds one of either.
    most = max(1, min(NUMBERS // index.width, max(500, 2 * n // lists)))
    pieces = F.broadcast(placed.groupBy("list").agg(F.ceil(F.count("*") / most).cast("int").alias("pieces")))
    batches = -(-asked.count() // max(1, NUMBERS // index.width)) or 1
    spread = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts) if isinstance(parts, int) else F.col(parts)).cast("int")
    left = placed.join(pieces, "list").withColumn("piece", spread("pieces")).withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
    right = asked.mapInArrow(probe, "id long, vector array<double>, least double, list int").join(pieces, "list")
    right = right.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).withColumn("batch", spread(batches))
    key = ["list", "piece", "batch"]
    grouped = left.select(*key, "id", "vector").groupBy(*key).cogroup(right.select(*key, "id", "vector", "least").groupBy(*key))
    found = grouped.applyInArrow(scan, f"query_id long, `{id_col}` long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
