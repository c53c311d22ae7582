"""Whitening of embeddings that weighs each distinct vector by its number of copies.

Equal vectors are grouped first. The covariance is a sum of weighted products of the distinct vectors, centred
before they are multiplied; each distinct vector is whitened once, and the rows take their result by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.matrices import matrix, vectors
from tarmac.llm.stored import stored

# Components with less than this share of the variance are rounding errors and have no whitened values.
LEAST_SHARE = 1e-12


def _sums(distinct: DataFrame, column: str, kind: str) -> list:
    """Weighted sum of each dimension. One row for each dimension reaches the driver."""
    cells = distinct.select("weight", F.posexplode(column).alias("dimension", "value"))
    weighted = F.sum(F.col("weight").cast(kind) * F.col("value").cast(kind))
    return [r.total for r in cells.groupBy("dimension").agg(weighted.alias("total")).orderBy("dimension").collect()]


def _covariance(distinct: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Weighted covariance with divisor ``n``. Each task sends one sum for each pair of dimensions."""
    width = len(mean)
    upper = np.triu_indices(width)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = matrix(batch.column(1), width) - mean
            total += (centred * batch.column(0).to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["pair", "total"])

    pairs = distinct.select("weight", column).mapInArrow(products, "pair long, total double").groupBy("pair").agg(F.sum("total").alias("total"))
    found = pairs.orderBy("pair").toPandas()
    covariance = np.zeros((width, width))
    covariance[upper] = found["total"] / n
    return covariance + np.triu(covariance, 1).T


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "x", components: int = 8, weigh_copies: bool = True) -> DataFrame:
    """Project vectors of whole numbers on the main axes of their spread, each scaled to unit variance.

    With ``weigh_copies`` every row counts in the fit, else every distinct vector counts once. Returns one row for
    each row with a vector: the id, ``n`` (rows or vectors fitted), ``deviation`` (the exact sum over the dimensions
    of (n * x - their sum) ** 2; null from 39 digits on), ``whitened`` (up to ``components`` values, of the widest axis first), ``explained``
    (each axis's share of the variance) and ``identity_error`` (how far the fitted rows' whitened covariance is from
    the identity at most).

    Rows whose vector is null or holds a null are left out; without any, no rows are returned. A shorter vector counts
    as ending in zeros. Along an axis without spread the whitened value is null, as if all vectors are equal. Rows
    with a null or repeated id are treated like all others. Other columns are ignored.
    """
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("x")).where(F.forall("x", lambda x: x.isNotNull()))
    weight = F.count("*") if weigh_copies else F.lit(1).cast("long")
    distinct = stored(rows.groupBy("x").agg(weight.alias("weight")), "distinct-vectors")

    sums = [int(total) for total in _sums(distinct, "x", "decimal(19,0)")]
    n = distinct.agg(F.sum("weight")).first()[0] or 0
    mean = np.array([total / n for total in sums])
    covariance = _covariance(distinct, "x", mean, n) if sums else np.zeros((0, 0))
    spread, axes = np.linalg.eigh(covariance)
    spread, axes, trace = spread[::-1][:components], axes[:, ::-1][:, :components], np.trace(covariance)
    with np.errstate(divide="ignore", invalid="ignore"):
        projection = axes / np.where(spread > LEAST_SHARE * trace, np.sqrt(spread), np.nan)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(0), len(sums))
            # Python's integers: the squares pass 64 bits in a large table.
            exact = ((x.astype(object) * n - np.array(sums, dtype=object)) ** 2).sum(axis=1)
            deviation = [Decimal(d) if d < 10**38 else None for d in exact]
            columns = [batch.column(0), batch.column(1), pa.array(deviation, pa.decimal128(38, 0)), vectors((x - mean) @ projection)]
            yield pa.RecordBatch.from_arrays(columns, ["x", "weight", "deviation", "whitened"])

    schema = "x array<long>, weight long, deviation decimal(38,0), whitened array<double>"
    done = stored(distinct.mapInArrow(project, schema), "whitened-vectors")
    real = int(np.isfinite(projection).all(axis=0).sum())
    error = None
    if real:
        measured = done.select("weight", F.slice("whitened", 1, real).alias("whitened"))
        centre = np.array(_sums(measured, "whitened", "double")) / n
        error = float(np.abs(_covariance(measured, "whitened", centre, n) - np.eye(real)).max())
    shares = [float(share / trace) for share in np.maximum(spread, 0)] if trace > 0 else [None] * len(spread)
    return rows.join(done, "x").select(
        F.col("id").alias(id_col),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*[F.lit(share) for share in shares]).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
