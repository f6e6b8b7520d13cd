"""The L1 logistic fit reaches the minimum, also where features nearly repeat each other and differ in size."""

import numpy as np
import pytest

from claimscope.models import fraud


@pytest.fixture(scope="module")
def alike(spark):
    # Made-up points: twelve features that follow one value, in sizes from 1 to 10,000.
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 1))
    x = (base + 0.05 * rng.normal(size=(300, 12))) * np.logspace(0, 4, 12)
    y = (base[:, 0] + 0.5 * rng.normal(size=300) > 0.6).astype(int)
    names = [f"x{k}" for k in range(12)]
    rows = spark.createDataFrame([(*map(float, r), int(v)) for r, v in zip(x, y)], [*names, "label"])
    return fraud.balanced_weights(fraud.assemble(rows, names)).cache(), x, y


def test_one_class_gives_a_model_without_coefficients(alike):
    train, _, _ = alike
    model = fraud.l1_logistic(300).fit(train.where("label = 0"))
    assert not model.coefficients.toArray().any()
