"""Machines fitted side by side against exact ones fitted one by one."""

import numpy as np
import pytest

from claimscope.models import fraud, kernel, machines
from tests.test_kernel import exact_svm


def test_folds_are_judged_as_by_exact_machines_in_common_passes(spark, monkeypatch):
    # Made-up points: the label depends on the distance from the middle, with some noise.
    some = np.random.default_rng(7)
    x = some.normal(size=(600, 2))
    y, fold, costs = np.hypot(*x.T) + some.normal(scale=0.2, size=600) < 1, np.arange(600) % 2, [1.0, 5.0]
    train = fraud.assemble(spark.createDataFrame([(*map(float, p), int(c), int(f)) for p, c, f in zip(x, y, fold)], "a double, b double, label int, fold int"), ["a", "b"]).cache()
    sums, passes = machines.machine_sums, []

    def counted(rows, kernel_map, at, left_out):
        passes.append(at.shape[1])
        return sums(rows, kernel_map, at, left_out)

    monkeypatch.setattr(machines, "machine_sums", counted)
    found = machines.FoldMachines(kernel.fit_kernel_map(train, 0.5), costs, 2, 100, 1e-3).accuracies(train)
    assert passes[0] == passes[-1] == 4 and len(passes) < 250
    values = kernel.gaussian(0.5)(x, x)
    for cost, accuracy in zip(costs, found):
        right = []
        for f in (0, 1):
            seen = fold != f
            weights, offset = exact_svm(values[np.ix_(seen, seen)], np.where(y[seen], 1.0, -1.0), cost)
            right.append(np.mean((values[np.ix_(~seen, seen)] @ weights + offset > 0) == y[~seen]))
        assert accuracy == pytest.approx(np.mean(right), abs=0.02)


def test_descent_finds_a_minimum_with_a_kink():
    way = machines.descent(np.array([3.0, -2.0]), 100, 1e-9)
    at = next(way)
    with pytest.raises(StopIteration) as end:
        while True:
            at = way.send((abs(at[0] - 1) + (at[1] - 2) ** 2 + 1, np.array([np.sign(at[0] - 1), 2 * (at[1] - 2)])))
    assert end.value.value == pytest.approx([1, 2], abs=1e-3)
