"""The landmark kernel against the full one, and its SVM against an exact solver."""

import numpy as np
import pytest

from claimscope.models import fraud, kernel


def exact_svm(k, y, cost):
    """Weights and offset of the kernel SVM, by moving the two weights that violate optimality most."""
    a, slope = np.zeros(len(y)), -np.ones(len(y))
    for _ in range(50_000):
        v = -y * slope
        up, down = np.where(y > 0, a < cost, a > 0), np.where(y > 0, a > 0, a < cost)
        i, j = np.where(up, v, -np.inf).argmax(), np.where(down, v, np.inf).argmin()
        if v[i] - v[j] < 1e-4:
            break
        step = (v[i] - v[j]) / max(k[i, i] + k[j, j] - 2 * k[i, j], 1e-12)
        step = min(step, cost - a[i] if y[i] > 0 else a[i], a[j] if y[j] > 0 else cost - a[j])
        a[i], a[j] = a[i] + y[i] * step, a[j] - y[j] * step
        slope += y * (k[:, i] - k[:, j]) * step
    return a * y, (v[i] + v[j]) / 2


@pytest.fixture(scope="module")
def points(spark):
    # Made-up points in four dimensions; the label depends on two of them, with some noise.
    some = np.random.default_rng(6)
    x = some.normal(size=(900, 4))
    y = np.hypot(x[:, 0], x[:, 1]) + some.normal(scale=0.2, size=900) < 1
    rows = [(i, *map(float, p), int(label)) for i, (p, label) in enumerate(zip(x, y))]
    return x, y, fraud.assemble(spark.createDataFrame(rows, "id int, a double, b double, c double, d double, label int"), list("abcd")).cache()


def test_features_give_the_kernel_back(points, monkeypatch):
    x, _, df = points
    exact = kernel.gaussian(0.1)(x, x)
    assert exact[3, 5] == pytest.approx(np.exp(-0.1 * ((x[3] - x[5]) ** 2).sum()))
    found = kernel.fit_kernel_map(df, 0.1)
    made = found.features(x)
    assert found.error < 0.01 and np.abs(made @ made.T - exact).mean() < 0.01
    assert sorted((r.id, tuple(np.round(r.kernel.toArray(), 6))) for r in found.add_to(df).where("id < 5").collect())[4][1] == tuple(np.round(made[4], 6))
    narrow = kernel.fit_kernel_map(df, 5.0)  # hardly any row resembles another, so all become landmarks
    assert narrow.error is None and len(narrow.landmarks) == 900


@pytest.mark.parametrize("gamma", [0.1, 0.5])
def test_decisions_agree_with_an_exact_solver(points, gamma):
    x, y, df = points
    train = np.arange(900) % 3 > 0
    weights, offset = exact_svm(kernel.gaussian(gamma)(x[train], x[train]), np.where(y[train], 1.0, -1.0), 5.0)
    exact = kernel.gaussian(gamma)(x, x[train]) @ weights + offset > 0
    mapped = kernel.fit_kernel_map(df.where("id % 3 > 0"), gamma).add_to(df).cache()
    model = fraud.linear_svm(int(train.sum())).fit(mapped.where("id % 3 > 0"))
    decisions = {r.id: r.decision > 0 for r in fraud.svm_scores(model, mapped).select("id", "decision").collect()}
    assert np.mean([decisions[i] == exact[i] for i in range(900)]) >= 0.95


def test_kernel_values_leave_a_task_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(kernel, "BLOCK_ROWS", 7)
    x = np.random.default_rng(8).normal(size=(20, 2))
    df = fraud.assemble(spark.createDataFrame([(k, *map(float, r)) for k, r in enumerate(x)], "id int, a double, b double"), ["a", "b"]).coalesce(1)
    fitted = kernel.KernelMap.of(x[:5], 0.5)
    mapped = fitted.add_to(df)
    assert mapped.columns == ["id", "a", "b", "features", "kernel"]
    assert np.allclose([r.kernel.toArray() for r in mapped.orderBy("id").collect()], fitted.features(x))
    assert "MapInArrow" in mapped._jdf.queryExecution().executedPlan().toString()
