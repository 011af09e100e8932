"""Whitening of embeddings: uncorrelated components of variance 1.

Entries are put on a grid of whole numbers, so equal vectors are equal and sums
are exact.  Distinct vectors are the sample.  Tasks sum its products around the
mean, which leaves one small matrix per task and column pair; its eigenvectors
come from :mod:`tillroll.llm.eigen`.  Only numbers per dimension, or pair of
dimensions, reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.eigen import HIGH, eigenvectors
from tillroll.session import materialize

COMPONENTS = 16
# An entry becomes floor(STEPS * entry) + SHIFT.
STEPS, SHIFT = 64, 1_000_000
# Doubles hold whole numbers exactly up to here.
EXACT = 1 << 53
# Components with less of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-13
_ROWS = 4096


def _on_grid(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and grid vectors of the rows that have ``dims`` finite entries."""
    for batch in batches:
        vectors = batch.column("vector")
        good = pc.fill_null(pc.equal(pc.list_value_length(vectors), dims), False)
        ids, vectors = batch.column("vec_id").filter(good), vectors.filter(good)
        entries = pc.fill_null(vectors.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False).reshape(-1, dims)
        scaled = np.floor(entries * STEPS)
        finite = (np.abs(scaled) < EXACT).all(1)
        yield ids.filter(pa.array(finite)), scaled[finite].astype(np.int64) + SHIFT


def _vectors(column: pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, dims)


def _products(x: np.ndarray) -> np.ndarray:
    """The exact sum of ``outer(row, row)`` over whole-numbered rows."""
    largest = int(np.abs(x).max(initial=1)) or 1
    rows = EXACT // largest**2
    if not rows:
        return x.T.astype(object) @ x.astype(object)
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for at in range(0, len(x), rows):
        part = x[at : at + rows].astype(float)
        total += (part.T @ part).astype(np.int64)
    return total


def _summed(sample: DataFrame, dims: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all tasks of the array that ``of`` makes of a block of rows."""
    exact = kind.startswith("decimal")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((of(_vectors(part.column("x"), dims)) for b in batches for part in (b.slice(i, _ROWS) for i in range(0, len(b), _ROWS))), start=0)
        flat = np.ravel(total) if np.ndim(total) else np.zeros(0)
        values = pa.array([Decimal(int(v)) for v in flat], pa.decimal128(38, 0)) if exact else pa.array(flat, pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), values], ["i", "value"])

    rows = sample.mapInArrow(sums, f"i long, value {kind}").groupBy("i").agg(F.sum("value").cast(kind).alias("value")).collect()
    return np.array([int(r.value) if exact else r.value for r in sorted(rows)], object if exact else float)


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with ``sums`` per dimension; the variances and unit
    ``axes`` (as columns) of their largest components; ``explained``, the share
    of all variance that each has."""

    n: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray
    explained: list[float]

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of grid vectors."""
        near = np.array([round(s / self.n) for s in self.sums], np.int64)
        rest = np.array([(s - self.n * int(c)) / self.n for s, c in zip(self.sums, near)])
        return ((x - near) - rest) @ (self.axes / np.sqrt(self.variances))

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Exact squared distances from the mean, times ``n`` squared."""
        near = [s // self.n for s in self.sums]
        left = [s - self.n * c for s, c in zip(self.sums, near)]
        x = x - np.array(near)
        if (self.n * (int(np.abs(x).max(initial=0)) + 1)) ** 2 * len(near) < 1 << 63:
            return pa.array(((self.n * x - np.array(left)) ** 2).sum(1)).cast(pa.decimal128(38, 0))
        far = ((self.n * x.astype(object) - np.array(left, object)) ** 2).sum(1)
        return pa.array([Decimal(int(v)) for v in far], pa.decimal128(38, 0))

    def apply(self, vectors: DataFrame) -> DataFrame:
        """``vec_id, deviation, whitened`` (an array) for the rows that
        :func:`fit_whitening` would use."""
        dims = len(self.sums)

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, x in _on_grid(batches, dims):
                flat = np.ravel(self.project(x))
                offsets = pa.array(np.arange(len(x) + 1) * len(self.variances), pa.int32())
                yield pa.RecordBatch.from_arrays([ids, self.deviations(x), pa.ListArray.from_arrays(offsets, pa.array(flat))], ["vec_id", "deviation", "whitened"])

        return _columns(vectors).mapInArrow(whiten, "vec_id long, deviation decimal(38,0), whitened array<double>")


def _columns(vectors: DataFrame) -> DataFrame:
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> tuple[Whitening, float] | None:
    """The whitening of ``vectors`` (``vec_id, embedding``) and its error, the
    largest entry by which the covariance of the whitened sample misses identity.

    Vectors that are null or have null, infinite or missing entries are left out,
    as are entries beyond the whole numbers of a double and vectors of another
    length than most.  Copies count once.  Directions without variance give no
    component.  Without any vector the result is None.  Other columns are ignored.
    """
    sizes = _columns(vectors).where("size(vector) > 0").groupBy(F.size("vector").alias("dims")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("dims")).first()
    if usual is None:
        return None
    dims = usual.dims

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in _on_grid(batches, dims):
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in x], pa.binary())], ["x"])

    sample = materialize(_columns(vectors).mapInArrow(packed, "x binary").distinct(), "distinct-vectors")
    count_and_sums = _summed(sample, dims, lambda x: np.append(len(x), x.sum(0)).astype(object), "decimal(38,0)")
    if not len(count_and_sums):
        return None
    n, sums = int(count_and_sums[0]), [int(s) for s in count_and_sums[1:]]
    near = np.array([round(s / n) for s in sums])
    left = np.array([s - n * int(c) for s, c in zip(sums, near)], object)
    products = _summed(sample, dims, lambda x: _products(x - near), "decimal(38,0)").reshape(dims, dims)
    scaled = n * products - np.outer(left, left)  # the covariance times n squared, exactly
    covariance = np.array([HIGH(str(v)) for v in scaled.flat]).reshape(dims, dims) / HIGH(n) / HIGH(n)
    variances, axes = eigenvectors(covariance)
    kept = np.flatnonzero(variances > LEAST_VARIANCE * max(variances[0], 0))[:components]
    whitening = Whitening(n, sums, variances[kept], axes[:, kept], (variances[kept] / float(np.trace(covariance))).tolist() if len(kept) else [])
    if not len(kept):
        return whitening, 0.0
    found = _summed(sample, dims, lambda x: (w := whitening.project(x)).T @ w, "double").reshape(len(kept), -1) / n
    return whitening, float(np.abs(found - np.eye(len(kept))).max())


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per embedding of ``folder`` and component."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    fitted = fit_whitening(vectors)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    whitening, error = fitted
    shares = F.array(*map(F.lit, whitening.explained)).cast("array<double>")
    return whitening.apply(vectors).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(whitening.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
