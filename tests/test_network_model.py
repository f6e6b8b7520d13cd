"""The network with weight decay: gradient, effect of the decay, and what it learns."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimscope.models import fraud
from claimscope.models.network import fit_network, input_derivatives, network_loss


def test_gradient_matches_differences():
    some = np.random.default_rng(1)
    x, y, w = some.normal(size=(9, 3)), some.integers(0, 2, 9).astype(float), some.normal(size=11)
    loss = network_loss(2)
    near = [(loss(w + d, x, y)[0] - loss(w - d, x, y)[0]) / 2e-5 for d in np.eye(11) * 1e-5]
    assert loss(w, x, y)[1:] == pytest.approx(near, abs=1e-6)


def test_derivatives_match_differences(spark):
    some = np.random.default_rng(3)
    # Made-up points: the label follows the first two inputs.
    rows = [(i, float(a), float(b), float(c), int(a - b > 0.2)) for i, (a, b, c) in enumerate(some.normal(size=(200, 3)))]
    df = spark.createDataFrame(rows, "id int, a double, b double, c double, label int")
    model = fit_network(fraud.assemble(df, ["a", "b", "c"]), max_iter=30)
    found = input_derivatives(model, fraud.assemble(df, ["a", "b", "c"]))
    for k, name in enumerate("abc"):
        step = [model.transform(fraud.assemble(df.withColumn(name, F.col(name) + d), ["a", "b", "c"])).select("id", fraud.p_fraud()).collect() for d in (-1e-4, 1e-4)]
        slopes = np.array([(high[1] - low[1]) / 2e-4 for low, high in zip(*map(sorted, step))])
        assert found[k] == pytest.approx([slopes.mean(), (slopes**2).mean()], abs=1e-6)
    assert found[0][0] > 0.05 > -0.05 > found[1][0]
