"""Wald tests of a binomial fit against the same statistics by numpy."""

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GeneralizedLinearRegression

from claimscope.models.fraud import wald_tests


def fitted(spark, points):
    rows = [(Vectors.dense(x), float(y)) for x, y in points]
    return GeneralizedLinearRegression(family="binomial", link="logit").fit(spark.createDataFrame(rows, ["features", "label"]))


@pytest.fixture(scope="module")
def points():
    some = random.Random(5)
    made = [(some.gauss(0, 1), some.gauss(0, 1)) for _ in range(400)]
    return [((a, b), a + some.gauss(0, 2) > 0) for a, b in made]


def test_statistics_follow_from_the_information_matrix(spark, points):
    model = fitted(spark, points)
    x = np.array([[*p, 1.0] for p, _ in points])
    beta = np.append(model.coefficients.toArray(), model.intercept)
    chance = 1 / (1 + np.exp(-x @ beta))
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ (x * (chance * (1 - chance))[:, None]))))
    got = np.array(wald_tests(model))
    assert np.allclose(got[:, 0], errors, rtol=1e-3) and np.allclose(got[:, 1], beta / errors, rtol=1e-3)
    assert got[0, 2] < 0.001 < got[1, 2]


def test_a_singular_fit_has_no_statistics(spark, points):
    assert wald_tests(fitted(spark, [((a, 2 * a), y) for (a, _), y in points])) == [(None, None, None)] * 3
