"""Whitened principal components of vectors, by shifted CholeskyQR.

Whitening needs the singular values and right singular vectors of the centred rows C.  They are those
of R in C = QR, which is as small as a vector is long.  CholeskyQR finds R in passes over the rows:
each task sums up the Gram matrix of its rows, the sum's Cholesky factor is a triangular R, and rows
solved against it are nearly orthogonal.  One pass loses half of the digits, and may fail where the
columns nearly depend on each other.  So the first pass shifts the Gram matrix a little, two more
orthogonalise what the passes before left over, and the product of the factors is R to full precision.

Only sums of the size of a vector's Gram matrix reach the driver, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.tables import stored
from snapline.llm.whole_vectors import SCALE, finite, matrix, whole
from snapline.sources.tables import read_table

COMPONENTS = 4
PASSES = 3
_NO_VARIANCE = 1e-12    # share of the largest variance below which a component is rounding noise


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum over all rows of a matrix that ``part`` gives for a block of them, as a flat array.

    Every task adds up its own blocks first.  ``kind`` is long or double.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(matrix(batch.column(0), size)).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["cell", "value"])

    cells = rows.select("x").mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(cells.collect())])


class Whitening:
    """Mean and scaled components of the distinct vectors ``fit`` (column x), each of ``size`` whole numbers."""

    def __init__(self, fit: DataFrame, size: int, components: int = COMPONENTS) -> None:
        sums = _total(fit, lambda x: np.append(x.sum(axis=0), len(x)), size, "long")
        self.sums, self.n = sums[:-1], int(sums[-1])
        factors: list[np.ndarray] = []
        for i in range(PASSES):
            gram = _total(fit, self._gram(list(factors)), size, "double").reshape(size, size)
            factors.append(self._factor(gram, shifted=i == 0))
        r = factors[0]
        for factor in factors[1:]:
            r = factor @ r
        _, singular, axes = np.linalg.svd(r)
        variance = singular**2 / self.n
        real = variance > _NO_VARIANCE * max(variance[0], np.finfo(float).tiny)
        self.explained = (variance / max(variance.sum(), np.finfo(float).tiny))[real][:components]
        axes = axes[real][:components]
        # Either direction of an axis would do; the largest entry is made positive.
        axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
        self.project = (axes / np.sqrt(variance[real][:components])[:, None]).T

        def spread(x: np.ndarray) -> np.ndarray:
            w = self.whiten(x)
            return np.vstack([w.T @ w, w.sum(axis=0)])

        self.identity_error = 0.0
        if len(axes):
            moments = _total(fit, spread, size, "double").reshape(-1, len(axes)) / self.n
            covariance = moments[:-1] - np.outer(moments[-1], moments[-1])
            self.identity_error = float(np.abs(covariance - np.eye(len(axes))).max())

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.project

    def _gram(self, factors: list[np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
        def part(x: np.ndarray) -> np.ndarray:
            columns = self.centred(x).T
            for factor in factors:
                columns = np.linalg.solve(factor.T, columns)  # factor.T is lower triangular
            return columns @ columns.T
        return part

    def _factor(self, gram: np.ndarray, shifted: bool) -> np.ndarray:
        """Upper triangular R with R'R = gram, shifted if asked or where dependent columns need it."""
        size = len(gram)
        shift = 11 * (size + 1) * size * np.finfo(float).eps * max(np.trace(gram), np.finfo(float).tiny) * np.eye(size)
        if not shifted:
            try:
                return np.linalg.cholesky(gram).T
            except np.linalg.LinAlgError:
                pass
        return np.linalg.cholesky(gram + shift).T

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum over dimensions of (n x - S)^2 per row, exact however large n is."""
        squares, mixed = (x * x).sum(axis=1).astype(object), (x @ self.sums).astype(object)
        fixed = sum(int(s) ** 2 for s in self.sums)
        return (self.n**2 * squares - 2 * self.n * mixed + fixed).tolist()


_RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _rows(model: Whitening, size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.explained)
        for batch in batches:
            x, m = matrix(batch.column(1), size), len(batch)
            each = np.repeat(np.arange(m), k)
            yield pa.record_batch([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                pa.array(np.full(m * k, model.n)), pa.array(model.deviations(x), pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(model.whiten(x).ravel()), pa.array(np.tile(model.explained, m)),
                pa.array(np.full(m * k, model.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Every row's whitened values on the first principal components, fitted on the distinct vectors.

    ``vectors`` has vec_id and embedding.  Components c count as floor(scale * c).  Rows whose vector is
    null, empty or holds null or non-finite components are left out; copies are fitted once but each has its
    rows in the result, also where vec_id repeats or is null.  Vectors of different lengths are fitted
    apart.  Components without variance have no rows, so a table whose vectors are all equal gives none.
    Other columns are not used.

    Returns vec_id, component (from 1), n (distinct vectors), deviation (sum over dimensions of
    (n x - S)^2, S being their sums), whitened, explained (the component's share of all variance) and
    identity_error (how far the whitened covariance is from the identity).
    """
    spark = vectors.sparkSession
    rows = stored(finite(vectors).select(F.col("vec_id").cast("long").alias("vec_id"), whole("embedding", scale).alias("x")), "whole-vectors")
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    out = spark.createDataFrame([], _RESULT)
    for size in sorted(r.size for r in fit.select(F.size("x").alias("size")).distinct().collect()):
        same = F.size("x") == size
        model = Whitening(fit.where(same), size, components)
        if len(model.explained):
            out = out.union(rows.where(same).mapInArrow(_rows(model, size), _RESULT))
    return out


def run_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of every stored vector; deviation fits 64 bits up to tens of millions of vectors."""
    return whiten(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
