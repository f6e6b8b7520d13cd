"""The Gaussian kernel as a table of features, so that a linear model can use it on any number of rows.

Some training rows are landmarks. The features of a row are its kernel values with the
landmarks, turned so that products of features give the kernel back (Nyström's method):
exactly between landmarks, nearly between other rows. What is missing in the kernel of a row with
itself bounds the error with any other. It is measured on further rows, and landmarks are
added until it is small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

#: Landmarks to start with and at most; each is a row on the driver and a feature of every row.
FIRST_LANDMARKS, MOST_LANDMARKS = 250, 1000
#: Mean error that is small enough, and rows that it is measured on.
SMALL_ERROR, MEASURED_ROWS = 0.01, 250
#: Rows whose kernel values a task holds at once: 8 MB of them with the most landmarks.
BLOCK_ROWS = 1000


def gaussian(gamma: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function for exp(-gamma * squared distance) between the rows of two arrays; it travels to the workers whole."""

    def kernel(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        apart = (x * x).sum(1)[:, None] + (y * y).sum(1)
        apart -= 2 * x @ y.T
        np.maximum(apart, 0, out=apart)
        apart *= -gamma
        return np.exp(apart, out=apart)

    return kernel


@dataclass
class KernelMap:
    """Landmarks and the matrix that turns kernel values into features; ``error`` is None if all training rows are landmarks."""

    gamma: float
    landmarks: np.ndarray
    turn: np.ndarray
    error: float | None = None

    @classmethod
    def of(cls, landmarks: np.ndarray, gamma: float) -> KernelMap:
        values, axes = np.linalg.eigh(gaussian(gamma)(landmarks, landmarks))
        there = values > 1e-10 * values[-1]
        return cls(gamma, landmarks, axes[:, there] / np.sqrt(values[there]))

    def features(self, x: np.ndarray) -> np.ndarray:
        return gaussian(self.gamma)(x, self.landmarks) @ self.turn

    def add_to(self, df: DataFrame, name: str = "kernel") -> DataFrame:
        """``df`` with the features of its ``features`` column as the vector ``name``."""
        landmarks, turn, kernel, size = self.landmarks, self.turn, gaussian(self.gamma), BLOCK_ROWS
        rows = df.withColumn("_x", vector_to_array("features")).drop("features")

        def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in (batch.slice(k, size) for k in range(0, len(batch), size)):
                    made = kernel(np.vstack(block.column("_x").to_numpy(zero_copy_only=False)), landmarks) @ turn
                    ends = np.arange(len(made) + 1, dtype=np.int32) * made.shape[1]
                    yield pa.RecordBatch.from_arrays([*block.columns, pa.ListArray.from_arrays(ends, made.ravel())], [*block.schema.names, "_kernel"])

        found = rows.mapInArrow(mapped, StructType([*rows.schema, StructField("_kernel", ArrayType(DoubleType()))]))
        vectors = {"features": "_x", name: "_kernel"}
        return found.select(*[array_to_vector(vectors[c]).alias(c) if c in vectors else c for c in dict.fromkeys([*df.columns, name])])


def fit_kernel_map(train: DataFrame, gamma: float) -> KernelMap:
    """A map whose landmarks are training rows, chosen by a hash of their features."""
    order = train.select(vector_to_array("features").alias("x")).orderBy(F.xxhash64("x"), "x").limit(MOST_LANDMARKS + MEASURED_ROWS)
    rows = np.array([r.x for r in order.collect()], float)
    size = FIRST_LANDMARKS
    while True:
        found, others = KernelMap.of(rows[:size], gamma), rows[size:][-MEASURED_ROWS:]
        if not len(others):
            return found
        found.error = float(1 - (found.features(others) ** 2).sum(1).mean())
        if found.error <= SMALL_ERROR or size >= MOST_LANDMARKS:
            return found
        size *= 2
