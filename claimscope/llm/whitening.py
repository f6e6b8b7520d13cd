"""Whitening of embeddings: principal components whose values have variance 1 and no correlation.

Spark sums the vectors, then the products of their centred entries. The matrix of these
sums (dimensions by dimensions) is small enough for the driver, which factorises it by
pivoted Cholesky and turns the columns of the triangular factor by one-sided Jacobi
rotations until they are orthogonal. Their squared lengths are the eigenvalues, their
directions the components. The factor is never multiplied out, so small
eigenvalues keep their precision.

Entries are counted in whole steps of 1/1024. Sums of whole numbers don't depend on their order,
so a repeated task changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.documents import read_table

#: An entry c becomes the whole number floor(STEPS * c) + SHIFT.
STEPS, SHIFT = 1024, 100_000
COMPONENTS = 8
#: Larger entries would overflow the sums.
LARGEST = 2.0**40
#: Vectors that a task holds as numbers at once.
BLOCK_ROWS = 20_000


@dataclass
class Whitening:
    """Number and sums of the fitted vectors, eigenvalues in falling order, and a component in each column."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    total_variance: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened values of vectors, one row for each."""
        near = self.sums // self.count
        return ((x - near) - (self.sums - near * self.count) / self.count) @ (self.components / np.sqrt(self.values))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == matrix``, by falling pivots; as many columns as the matrix has rank."""
    left, columns = np.diag(matrix).copy(), []
    least = len(matrix) * np.finfo(float).eps * left.max(initial=0)
    while len(columns) < len(matrix) and left.max() > least:
        pivot = int(left.argmax())
        done = np.array(columns).reshape(-1, len(matrix))
        column = (matrix[:, pivot] - done[:, pivot] @ done) / np.sqrt(left[pivot])
        column[left == -np.inf] = 0  # earlier pivots
        columns.append(column)
        left -= column**2
        left[pivot] = -np.inf
    return np.array(columns).reshape(-1, len(matrix)).T


def jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of ``factor @ factor.T``.

    Columns are turned two by two until all are orthogonal. Half of the columns are
    turned against the other half at once, and places change so that all meet in a sweep.
    """
    x = np.column_stack((factor, np.zeros((len(factor), factor.shape[1] % 2))))
    half = x.shape[1] // 2
    for _ in range(sweeps if half else 0):
        worst = 0.0
        for _ in range(2 * half - 1):
            a, b = x[:, :half], x[:, half:][:, ::-1]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            size = np.sqrt(aa * bb)
            turn = np.abs(ab) > 1e-16 * size
            worst = max(worst, float((np.abs(ab) / np.where(size > 0, size, 1)).max()))
            z = (bb - aa) / np.where(turn, 2 * ab, 1)
            t = np.where(turn, np.where(z < 0, -1, 1) / (np.abs(z) + np.hypot(1, z)), 0)
            c = 1 / np.hypot(1, t)
            a, b = c * (a - t * b), c * (t * a + b)
            # the first column stays, the others move on by one place
            x = np.column_stack((a, b[:, ::-1]))
            x = np.column_stack((x[:, :1], np.roll(x[:, 1:], 1, axis=1)))
        if worst < 1e-15:
            break
    values = (x * x).sum(0)
    order = np.argsort(-values, kind="stable")[: factor.shape[1]]
    return values[order], x[:, order] / np.sqrt(values[order])


def _usable(vector: Column) -> Column:
    return F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST))


def _steps(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(STEPS * flat).astype(np.int64) + SHIFT).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), BLOCK_ROWS):
            yield batch.slice(k, BLOCK_ROWS)


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the rows that ``measure`` makes of a block of them.

    Each task sends its sums row by row, so a row is the most that is added up in one place.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in _blocks(batches):
            made = measure(_steps(block.column("vector")))
            total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["line", "sums"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": rows["line"].iloc[:1], "sums": [np.sum(np.stack(rows["sums"]), 0)]})

    kind = "line int, sums array<double>"
    rows = vectors.select("vector").mapInArrow(part, kind).groupBy("line").applyInPandas(add, kind).toPandas()
    return np.stack(rows.sort_values("line")["sums"])


def usable_vectors(table: DataFrame, column: str = "embedding") -> DataFrame:
    """``document`` (the row without its vector) and ``vector`` of the rows whose vector has the commonest length.

    Vectors that are null or empty, or that hold null, infinite or huge entries (from 2**40), are left out.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in table.columns if c != column]).alias("document")
    rows = table.select(kept, F.col(f"`{column}`").cast("array<double>").alias("vector")).filter(_usable(F.col("vector")) & (F.size("vector") > 0))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.filter(F.size("vector") == (size.size if size else 0))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening fitted on all ``usable_vectors``; None if there are none, fewer components if they span less."""
    sizes = vectors.agg(F.count("*"), F.first(F.size("vector"))).first()
    if not sizes[0]:
        return None
    # the sums of high and low parts stay exact as floating-point numbers
    parts = _summed(vectors, lambda x: np.stack((x >> 16, x & 0xFFFF)).sum(1).astype(float)).astype(np.int64)
    count, sums = sizes[0], (parts[0] << 16) + parts[1]
    near = (sums + count // 2) // count
    off = (sums - near * count) / count
    products = _summed(vectors, lambda x: (y := (x - near).astype(float)).T @ y)
    covariance = products / count - np.outer(off, off)
    values, axes = jacobi(pivoted_cholesky(covariance))
    return Whitening(count, sums, values[:components], axes[:, :components], float(np.trace(covariance)))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of all whitened vectors and the identity."""

    def measure(x: np.ndarray) -> np.ndarray:
        y = np.column_stack((np.ones(len(x)), fitted.apply(x)))  # the ones give the sums
        return y.T @ y

    moments = _summed(vectors, measure) / fitted.count
    return float(np.abs(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(len(moments) - 1)).max(initial=0))


def whiten(table: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``document, component, n, deviation, whitened, explained, identity_error`` for each usable vector and component.

    ``deviation`` is the squared distance of a vector from the mean, times the squared number of
    vectors, as an exact decimal number (null beyond 38 digits). Repeated rows each count and each get their rows.
    Vectors that are all equal have no components, so they and an empty table give no rows.
    """
    vectors = usable_vectors(table, column)
    fitted = fit_whitening(vectors, components)
    names = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    kinds = ["int", "bigint", "decimal(38,0)", "double", "double", "double"]
    nothing = vectors.limit(0).select("document", *[F.lit(None).cast(kind).alias(name) for name, kind in zip(names, kinds)])
    if fitted is None or not len(fitted.values):
        return nothing
    error, count = identity_error(vectors, fitted), fitted.count
    near = fitted.sums // count
    rest, explained = fitted.sums - near * count, fitted.values / fitted.total_variance

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            x = _steps(block.column("vector"))
            y, size = x - near, len(fitted.values)
            # the sum of (count * y - rest) ** 2, term by term; in numbers of any size where 64 bits could overflow
            most = int(np.abs(y).max(initial=0))
            y = y.astype(object) if y.shape[1] * most * max(most, count) >= 1 << 62 else y
            squares, products = (y * y).sum(1).astype(object), (y @ rest.astype(y.dtype)).astype(object)
            apart = count * (count * squares - 2 * products) + sum(int(r) ** 2 for r in rest)
            each = np.repeat(np.arange(len(x)), size)
            columns = [
                block.column("document").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, size + 1), len(x)), pa.int32()),
                pa.array(np.full(len(each), count)),
                pa.array([v if v < 10**38 else None for v in apart], pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(fitted.apply(x).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["document", *names])

    return vectors.mapInArrow(run, nothing.schema)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole embedding table whitened; a deviation beyond 64 bits is null."""
    found = whiten(read_table(spark, base_dir, "embeddings"))
    return found.select("document.vec_id", "component", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened", "explained", "identity_error")
