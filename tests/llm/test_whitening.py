"""Whitened embeddings against numpy's eigenvectors and exact whole numbers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimscope.llm import whitening as wh


@pytest.mark.parametrize("size, rank", [(1, 1), (5, 3), (12, 12), (33, 33)])
def test_factors(size, rank):
    some = np.random.default_rng(size)
    half = some.normal(size=(size, rank)) * some.uniform(0.1, 10, rank)
    matrix = half @ half.T
    factor = wh.pivoted_cholesky(matrix)
    assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix, atol=1e-12 * matrix.max())
    values, axes = wh.jacobi(factor)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9)
    assert np.allclose(axes.T @ axes, np.eye(rank), atol=1e-12) and np.allclose(axes * values @ axes.T, matrix, atol=1e-11 * matrix.max())


def check(rows, vectors):
    """``rows`` of ``whitened_embeddings``-like columns against the vectors by id."""
    x = {i: [math.floor(1024 * c) + 100_000 for c in v] for i, v in vectors.items()}
    n, sums = len(x), [sum(column) for column in zip(*x.values())]
    centred = np.array(list(x.values())) - np.array(sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    wanted = dict(zip(x, centred @ axes / np.sqrt(np.maximum(values, 1e-9))))
    signs = {}
    assert len(rows) == n * min(8, len(sums))
    for r in rows:
        k = r.component - 1
        assert r.n == n and r.deviation == sum((n * c - s) ** 2 for c, s in zip(x[r.vec_id], sums))
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
        sign = signs.setdefault(k, 1 if abs(r.whitened - wanted[r.vec_id][k]) < 1e-6 else -1)
        assert r.whitened == pytest.approx(sign * wanted[r.vec_id][k], abs=1e-6)


def test_table(spark, small_dir, monkeypatch):
    monkeypatch.setattr(wh, "BLOCK_ROWS", 70)
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()}
    check(wh.whitened_embeddings(spark, small_dir).collect(), vectors)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = {1: [1.0, 2.0, -3.5], 2: [0.5, 3000.0, 0.0], 3: [0.25, 2.0, 1.0], 4: [-1.0, 2.5, 1.0], 5: [0.25, 2.0, 1.0]}
    bad = {6: None, 7: [], 8: [1.0, None, 2.0], 9: [1.0, nan, 2.0], 10: [inf, 0.0, 0.0], 11: [1.0, 2.0]}
    rows = spark.createDataFrame([(i, v, i) for i, v in (good | bad).items()], "vec_id bigint, embedding array<double>, component bigint")
    found = wh.whiten(rows).select("document.vec_id", *[c for c in wh.whiten(rows).columns if c != "document"])
    check(found.collect(), good)
    assert wh.whiten(rows.limit(0)).count() == 0
    assert wh.whiten(rows.filter("vec_id in (3, 5)")).count() == 0  # equal vectors have no components
    flat = wh.whiten(rows.filter("vec_id in (1, 3, 5)")).agg(F.max("component"), F.max("identity_error")).first()
    assert flat[0] == 1 and flat[1] < 1e-9  # three points, two of them equal, lie on a line
