"""A network with one layer of logistic hidden units and weight decay.

Spark ML's perceptron has no penalty on its weights, and without one it learns a
small training set by heart. Here Spark sums loss and gradient over the rows, the
driver takes the steps (there are about a hundred weights), and the result is handed
to Spark's perceptron model, which scores and saves it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.session import checkpoint_root


def network_loss(hidden: int) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """A function of weights, inputs and labels: the summed log loss of these rows, followed by its gradient.

    The weights are the input weights (input by hidden unit), the biases of the hidden
    units, their output weights and the output bias. As an inner function it travels to
    the workers whole.
    """

    def loss_and_gradient(w: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        into, bias, out, last = np.split(w, np.cumsum([x.shape[1] * hidden, hidden, hidden]))
        units = 1 / (1 + np.exp(-np.clip(x @ into.reshape(-1, hidden) + bias, -500, 500)))
        z = units @ out + last
        error = 1 / (1 + np.exp(-np.clip(z, -500, 500))) - y
        back = error[:, None] * out * units * (1 - units)
        loss = np.logaddexp(0, z).sum() - y @ z
        return np.concatenate(([loss], (x.T @ back).ravel(), back.sum(0), units.T @ error, [error.sum()]))

    return loss_and_gradient


def minimise(f: Callable[[np.ndarray], tuple[float, np.ndarray]], w: np.ndarray, max_iter: int, tol: float = 1e-7) -> np.ndarray:
    """Quasi-Newton (BFGS) minimum of ``f``, which returns value and gradient."""
    value, slope = f(w)
    one = np.eye(len(w))
    inverse = one / max(np.linalg.norm(slope), 1.0)
    for _ in range(max_iter):
        way, size = -inverse @ slope, 1.0
        new_value, new_slope = f(w + way)
        while not new_value <= value + 1e-4 * size * (way @ slope) and size > 1e-9:
            size /= 4
            new_value, new_slope = f(w + size * way)
        if not new_value < value:
            break
        step, change, gain = size * way, new_slope - slope, value - new_value
        w, value, slope = w + step, new_value, new_slope
        if gain <= tol * max(abs(value), 1.0):
            break
        if (curve := step @ change) > 1e-12:
            turn = one - np.outer(step, change) / curve
            inverse = turn @ inverse @ turn.T + np.outer(step, step) / curve
    return w


def fit_network(train: DataFrame, hidden: int = 5, decay: float = 1.0, max_iter: int = 250, seed: int = 100) -> MultilayerPerceptronClassificationModel:
    """Minimise the summed log loss of ``label`` given ``features``, plus ``decay`` times the sum of squared weights."""
    checkpoint_root(train.sparkSession)
    rows = train.select(vector_to_array("features").alias("x"), F.col("label").cast("double").alias("y")).checkpoint()
    inputs, loss = len(rows.first().x), network_loss(hidden)
    start = np.random.default_rng(seed).uniform(-0.5, 0.5, (inputs + 2) * hidden + 1)

    def objective(w: np.ndarray) -> tuple[float, np.ndarray]:
        def part(batches):
            sums = np.zeros(len(w) + 1)
            for b in batches:
                if len(b):
                    sums += loss(w, np.vstack(b.x.to_numpy()), b.y.to_numpy())
            yield pd.DataFrame({"sums": [sums]})

        # one row of weight-sized sums per partition
        total = np.sum([r.sums for r in rows.mapInPandas(part, "sums array<double>").collect()], axis=0)
        return total[0] + decay * (w @ w), total[1:] + 2 * decay * w

    w = minimise(objective, start, max_iter)
    # the model has two outputs, whose difference decides: the second gets the weights, the first stays at 0
    first, out = np.split(w, [(inputs + 1) * hidden])
    both = np.concatenate((first, np.stack((np.zeros(hidden + 1), out), 1).ravel()))
    holder = MultilayerPerceptronClassifier(layers=[inputs, hidden, 2], maxIter=0, initialWeights=Vectors.dense(both))
    return holder.fit(train)


def input_derivatives(model: MultilayerPerceptronClassificationModel, rows: DataFrame) -> np.ndarray:
    """Mean and mean square of the derivative of the class 1 probability by each input, over the ``features`` of all rows."""
    inputs, hidden, _ = model.getLayers()
    into, bias, out, last = np.split(model.weights.toArray(), np.cumsum([inputs * hidden, hidden, 2 * hidden]))
    into, out, last = into.reshape(inputs, hidden), np.diff(out.reshape(hidden, 2))[:, 0], float(np.diff(last)[0])

    def part(batches):
        for b in batches:
            if len(b):
                units = 1 / (1 + np.exp(-np.clip(np.vstack(b.x.to_numpy()) @ into + bias, -500, 500)))
                p = 1 / (1 + np.exp(-np.clip(units @ out + last, -500, 500)))
                slope = (p * (1 - p))[:, None] * ((units * (1 - units) * out) @ into.T)
                yield pd.DataFrame({"n": [len(b)], "sums": [slope.sum(0)], "squares": [(slope**2).sum(0)]})

    sums = rows.select(vector_to_array("features").alias("x")).mapInPandas(part, "n bigint, sums array<double>, squares array<double>")
    each = sums.select("n", F.posexplode(F.arrays_zip("sums", "squares")).alias("input", "s"))
    found = each.groupBy("input").agg(F.sum("s.sums") / F.sum("n"), F.sum("s.squares") / F.sum("n")).collect()
    return np.array([tuple(r)[1:] for r in sorted(found)]).reshape(-1, 2)
