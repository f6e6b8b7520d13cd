"""Model building blocks on made-up data with a known answer, and held-out checks on the claim tables."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimscope.models import fraud
from claimscope.models.kernel import fit_kernel_map


def _split(df):
    return df.where(F.col("id") % 4 != 0), df.where(F.col("id") % 4 == 0)


@pytest.fixture(scope="module")
def linear_rows(spark):
    rng = random.Random(11)
    rows = []
    # Made-up points: the label follows x1 (with a little noise); x2 is pure noise.
    for i in range(800):
        x1, x2 = rng.gauss(0, 1), rng.gauss(0, 1)
        y = int(x1 + rng.gauss(0, 0.3) > 0.8)
        rows.append((i, x1, x2, y))
    df = spark.createDataFrame(rows, "id int, x1 double, x2 double, label int")
    return fraud.assemble(df, ["x1", "x2"])


def test_strong_l1_penalty_zeroes_every_coefficient(linear_rows):
    train = fraud.balanced_weights(linear_rows)
    model = fraud.l1_logistic(train.count(), c=1e-6).fit(train)
    assert np.allclose(model.coefficients.toArray(), 0.0)


def test_kernel_svm_learns_a_ring(spark):
    rng = random.Random(5)
    rows = []
    # Made-up ring data: positives inside radius 1, negatives outside; no linear boundary exists.
    for i in range(1200):
        r = math.sqrt(rng.random()) * 2.0
        a = rng.random() * 2 * math.pi
        rows.append((i, r * math.cos(a), r * math.sin(a), int(r < 1.0)))
    df = fraud.assemble(spark.createDataFrame(rows, "id int, x double, y double, label int"), ["x", "y"])
    mapped = fit_kernel_map(df, 1.0).add_to(df)
    train, test = _split(mapped)
    model = fraud.linear_svm(train.count(), cost=10.0).fit(train)
    pred = fraud.svm_scores(model, test).select("label", F.when(F.col("decision") > 0, 1).otherwise(0).alias("p"))
    acc = pred.where(F.col("label") == F.col("p")).count() / pred.count()
    assert acc > 0.85


def test_votes_are_the_share_of_trees_that_predict_the_class(linear_rows):
    train, test = _split(linear_rows)
    model = fraud.forest(trees=7, n_features=2).fit(train)
    rows = fraud.with_votes(model, test.where("id < 80")).collect()
    assert len(rows) == 20
    for r in rows:
        assert r.votes == pytest.approx(sum(tree.predict(r.features) for tree in model.trees) / 7)


def test_forest_scores_every_labelled_provider(spark, mid_dir):
    out = fraud.fit_rf(spark, mid_dir)
    rows = out.collect()
    n = spark.read.parquet(f"{mid_dir}/provider_labels.parquet").count()
    assert len(rows) == n == len({r.Provider for r in rows})
    assert all(0.0 <= r.probability <= 1.0 for r in rows)


def test_garson_importance_is_a_distribution():
    rng = np.random.default_rng(3)
    n_in, n_hidden = 6, 5
    w = rng.normal(size=n_in * n_hidden + n_hidden + n_hidden * 2 + 2)
    imp = fraud.garson_importance(w, n_in, n_hidden)
    assert imp.shape == (n_in,) and np.all(imp >= 0) and abs(imp.sum() - 1.0) < 1e-12
