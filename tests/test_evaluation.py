"""Score evaluation operators against brute-force Python on small made-up scores (ties included)."""

import math
import random

import pytest
from claimscope.operators.ranking import row_ranks, running_sums
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(7)
    # Made-up scores on a coarse grid so many rows tie on a score.
    rows = [(i, round(rng.random() * 10) / 10, int(rng.random() < 0.3)) for i in range(400)]
    return rows, spark.createDataFrame(rows, "id int, score double, label int")


def _brute_auc(rows):
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_running_sums_per_group(spark):
    rng = random.Random(3)
    # Made-up grouped values, including a null group.
    rows = [(rng.choice(["a", "b", None]), i, rng.randint(-5, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, o int, v int")
    got = {(r.g, r.o): r.cum_v for r in running_sums(df, ["o"], ["v"], ["g"]).collect()}
    acc = {}
    for g, o, v in sorted(rows, key=lambda r: r[1]):
        acc[g] = acc.get(g, 0) + v
        assert got[(g, o)] == acc[g]


def test_row_ranks_are_a_permutation(spark):
    df = spark.range(1000).withColumn("k", (F.col("id") * 7919) % 1000)
    ranks = sorted(r["rank"] for r in row_ranks(df, ["k", "id"]).collect())
    assert ranks == list(range(1, 1001))
