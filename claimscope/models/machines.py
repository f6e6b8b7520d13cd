"""Many kernel support vector machines fitted side by side, in common passes over the rows.

A search over costs and folds fits dozens of machines on nearly the same rows. Each pass
works out the kernel values of a block of rows once and sums the hinge loss and its slope
for all machines. The driver takes their steps (a weight for each landmark and an offset). Kernel values are
never stored, so a task holds one block of them, however many rows there are.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.models.kernel import BLOCK_ROWS, KernelMap, gaussian
from claimscope.session import checkpoint_root

#: Tasks of a pass at most; each sends a number per landmark and machine to the driver.
MOST_TASKS = 64
#: Steps that the curvature is guessed from, and steps that must gain something together.
MEMORY = 10


def descent(at: np.ndarray, max_iter: int, tol: float) -> Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]:
    """Quasi-Newton (L-BFGS) steps to a minimum: yields points, is sent the value and slope there, and returns the lowest point.

    It ends when the last ``MEMORY`` steps lowered the value by less than ``tol`` of it.
    """
    value, slope = yield at
    values, steps = [value], deque(maxlen=MEMORY)
    for _ in range(max_iter):
        way, shares = -slope, []
        for step, change in reversed(steps):
            shares.append((step @ way) / (step @ change))
            way = way - shares[-1] * change
        if steps:
            step, change = steps[-1]
            way = way * ((step @ change) / (change @ change))
        for (step, change), share in zip(steps, reversed(shares)):
            way = way + (share - (change @ way) / (step @ change)) * step
        down, size, low, high = way @ slope, 1.0 if steps else 1 / max(np.linalg.norm(slope), 1.0), 0.0, np.inf
        # a step must lower the value and leave a kink behind, or the next one learns nothing
        for _ in range(25):
            new_value, new_slope = yield at + size * way
            if not new_value <= value + 1e-4 * size * down:
                high = size
            elif new_slope @ way < 0.9 * down:
                low = size
            else:
                break
            size = 2 * low if high == np.inf else (low + high) / 2
        if not new_value < value:
            break
        step, change = size * way, new_slope - slope
        at, value, slope = at + step, new_value, new_slope
        if step @ change > 0:
            steps.append((step, change))
        values.append(value)
        if len(values) > MEMORY and values[-1 - MEMORY] - value <= tol * value:
            break
    return at


@dataclass
class FoldMachines:
    """One machine for each of ``costs`` and each of ``folds``, which it is fitted without.

    Each minimises half the squared weights plus its cost times the summed hinge loss.
    """

    kernel: KernelMap
    costs: Sequence[float]
    folds: int
    max_iter: int
    tol: float

    def accuracies(self, train: DataFrame) -> list[float]:
        """For each cost, the share of ``features, label, fold`` rows that the machines fitted without them get right: the mean over the folds."""
        checkpoint_root(train.sparkSession)
        rows = train.select(vector_to_array("features").alias("x"), F.col("label").cast("double").alias("y"), "fold")
        sizes = np.zeros(self.folds)
        for r in train.groupBy("fold").count().collect():
            sizes[r.fold] = r["count"]
        tasks = min(MOST_TASKS, train.sparkSession.sparkContext.defaultParallelism, math.ceil(sizes.sum() / BLOCK_ROWS))
        rows = rows.repartition(max(tasks, 1)).checkpoint()
        left_out = np.tile(np.arange(self.folds), len(self.costs))
        n = np.maximum(sizes.sum() - sizes[left_out], 1)
        decay = 1 / (np.repeat(self.costs, self.folds) * n)
        turn = self.kernel.turn
        weights = np.zeros((turn.shape[1] + 1, len(left_out)))
        ways = [descent(w, self.max_iter, self.tol) for w in weights.T]
        looks = {m: next(way) for m, way in enumerate(ways)}
        while looks:
            which = list(looks)
            at = np.stack([looks[m] for m in which], 1)
            loss, slope, _ = machine_sums(rows, self.kernel, at, left_out[which])
            values = loss / n[which] + decay[which] * (at[:-1] ** 2).sum(0) / 2
            slopes = np.vstack((turn.T @ slope[:-1], slope[-1:])) / n[which]
            slopes[:-1] += decay[which] * at[:-1]
            looks = {}
            for k, m in enumerate(which):
                try:
                    looks[m] = ways[m].send((values[k], slopes[:, k]))
                except StopIteration as end:
                    weights[:, m] = end.value
        right = machine_sums(rows, self.kernel, weights, left_out)[2].reshape(-1, self.folds)
        there = sizes > 0
        return [float(a) for a in (right[:, there] / sizes[there]).mean(1)]


def machine_sums(rows: DataFrame, kernel: KernelMap, at: np.ndarray, left_out: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For machines with the columns of ``at`` as weights and offset, sums over ``x, y, fold`` rows.

    They are the hinge loss and its slope by kernel value and offset, without the fold that a machine
    leaves out, and how many rows of that fold it gets right.
    """
    landmarks, values, size = kernel.landmarks, gaussian(kernel.gamma), BLOCK_ROWS
    by_value, offset = kernel.turn @ at[:-1], at[-1]

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(landmarks) + 3, len(offset)))
        for batch in batches:
            for k in range(0, len(batch), size):
                b = batch.iloc[k : k + size]
                near, side = values(np.vstack(b.x.to_numpy()), landmarks), np.where(b.y.to_numpy() > 0, 1.0, -1.0)[:, None]
                decision, unseen = near @ by_value + offset, b.fold.to_numpy()[:, None] == left_out
                short = np.where(unseen, 0.0, np.maximum(1 - side * decision, 0))
                push = -side * (short > 0)
                sums[0] += short.sum(0)
                sums[1] += (unseen & ((decision > 0) == (side > 0))).sum(0)
                sums[2] += push.sum(0)
                sums[3:] += near.T @ push
        yield pd.DataFrame({"sums": [sums.ravel()]})

    total = np.sum([r.sums for r in rows.mapInPandas(part, "sums array<double>").collect()], axis=0)
    loss, right, by_offset, *slope = total.reshape(-1, len(offset))
    return loss, np.vstack((*slope, by_offset)), right
