"""Density curves against the kernel summed over every value."""

import random

import numpy as np
from pyspark.sql import functions as F

from claimscope.plans.densities import claim_densities, densities
from claimscope.sources.claims import claim_rows


def plain(values):
    """Bandwidth and exact density function."""
    v = np.array(values, float)
    q1, q3 = np.quantile(v, [0.25, 0.75])
    s = v.std(ddof=1)
    h = 0.9 * (min(s, (q3 - q1) / 1.34) if q3 > q1 else s) * len(v) ** -0.2
    return h, lambda x: np.exp(-0.5 * ((x[:, None] - v) / h) ** 2).mean(1) / (h * np.sqrt(2 * np.pi))


def check(rows, values):
    """``values``: measure -> label -> list of values."""
    curves = {}
    for r in rows:
        curves.setdefault((r[0], r[1]), []).append(tuple(r)[2:])
    assert set(curves) == {(m, g) for m, groups in values.items() for g, v in groups.items() if len(set(v)) > 1}
    for (measure, group), points in curves.items():
        every = [v for g in values[measure].values() for v in g]
        number, x, width, density = map(np.array, zip(*sorted(points)))
        h, exact = plain(values[measure][group])
        assert number.tolist() == list(range(512)) and np.allclose(x, np.linspace(min(every), max(every), 512)) and np.allclose(width, h)
        assert np.abs(density - exact(x)).max() < 0.004 * exact(x).max()


def test_curves(spark):
    some = random.Random(2)
    values = {
        "tail": {"a": [some.lognormvariate(8, 1.5) for _ in range(3000)], "b": [some.gauss(0, 1) for _ in range(40)]},
        "steps": {"a": [float(some.randrange(5)) for _ in range(2000)], "b": [7.0, 7.0], "c": [3.0], "d": [0.0] * 50 + [9.0]},
    }
    rows = [(m, g, v) for m, groups in values.items() for g, vs in groups.items() for v in [*vs, None]]
    check(densities(spark.createDataFrame(rows, "measure string, label string, value double"), "label").collect(), values)


def test_claims(spark, small_dir):
    labels = {r.Provider: r.PotentialFraud for r in spark.read.parquet(f"{small_dir}/provider_labels.parquet").collect()}
    values = {m: {} for m in ("InscClaimAmtReimbursed", "ClaimDuration", "InhospitalDuration")}
    for r in claim_rows(spark, small_dir, outpatient=False).collect():
        if r.Provider in labels:
            found = (r.InscClaimAmtReimbursed, (r.ClaimEndDt - r.ClaimStartDt).days, (r.DischargeDt - r.AdmissionDt).days)
            for m, v in zip(values, found):
                values[m].setdefault(labels[r.Provider], []).append(float(v))
    found = claim_densities(spark, small_dir)
    assert dict(found.dtypes) == {"measure": "string", "PotentialFraud": "string", "point": "int", "x": "double", "bandwidth": "double", "density": "double"}
    check(found.collect(), values)
    assert found.where(F.col("density") < 0).isEmpty()
