"""Laws of the jobs whose output is open (sampling, splits, folds, approximate quantiles)."""

import math

import pytest
from pyspark.sql import functions as F

from claimscope.operators import sampling
from claimscope.plans import claims, distributions, evaluation
from claimscope.sources.claims import claim_rows, labelled_providers


def _claims(spark, d):
    return claim_rows(spark, d, ["ClaimID", "Provider", "InscClaimAmtReimbursed"])


def test_split_complement_is_the_rest(spark, small_dir):
    all_ids = {r.ClaimID for r in _claims(spark, small_dir).collect()}
    test = claims.split_complement(spark, small_dir)
    train = claims.training_claims(_claims(spark, small_dir))
    t_ids = [r.ClaimID for r in test.collect()]
    tr_ids = {r.ClaimID for r in train.collect()}
    n = len(all_ids)
    assert len(t_ids) == len(set(t_ids)) == n - math.floor(0.8 * n + 0.5)
    assert not tr_ids & set(t_ids)
    assert tr_ids | set(t_ids) == all_ids


def test_sample_n_is_distinct_and_fixed(spark, small_dir):
    a = claims.sample_n(spark, small_dir, n=300)
    rows = a.collect()
    assert len(rows) == len({r.ClaimID for r in rows}) == 300
    assert sorted(r.ClaimID for r in rows) == sorted(r.ClaimID for r in claims.sample_n(spark, small_dir, n=300).collect())
    total = _claims(spark, small_dir).count()
    assert claims.sample_n(spark, small_dir, n=total + 10).count() == total


def test_downsample_balances_classes(spark, small_dir):
    out = claims.downsample(spark, small_dir)
    sizes = {r.PotentialFraud: r["count"] for r in out.groupBy("PotentialFraud").count().collect()}
    labelled = _claims(spark, small_dir).join(labelled_providers(spark, small_dir), "Provider")
    full = {r.PotentialFraud: r["count"] for r in labelled.groupBy("PotentialFraud").count().collect()}
    m = min(full.values())
    assert set(sizes.values()) == {m}
    assert out.select("ClaimID").distinct().count() == out.count()


def test_split_stratified_sizes(spark, small_dir):
    out = evaluation.split_stratified(spark, small_dir)
    labels = labelled_providers(spark, small_dir)
    assert out.count() == labels.count() == out.select("Provider").distinct().count()
    per = out.groupBy("PotentialFraud").agg(F.count("*").alias("c"), F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).alias("t"))
    for r in per.collect():
        assert r.t == math.floor(0.8 * r.c + 0.5)


def test_split_random_sizes(spark, small_dir):
    out = evaluation.split_random(spark, small_dir)
    n = out.count()
    sizes = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert sizes.get("train", 0) == math.floor(0.6 * n)
    assert sizes.get("valid", 0) == math.floor(0.2 * n)
    assert sizes.get("test", 0) == n - math.floor(0.6 * n) - math.floor(0.2 * n)


def test_cv_folds_balanced(spark, small_dir):
    out = evaluation.cv_folds(spark, small_dir)
    per = out.groupBy("PotentialFraud", "fold").count().groupBy("PotentialFraud").agg(
        (F.max("count") - F.min("count")).alias("spread"), F.countDistinct("fold").alias("folds"), F.sum("count").alias("n")
    )
    for r in per.collect():
        assert r.spread <= 1
        assert r.folds == min(10, r.n)


def test_approx_quantiles_within_rank_error(spark, small_dir):
    out = {(r.Provider, r.p): (r.n, r.value) for r in distributions.amount_quantiles_approx(spark, small_dir).collect()}
    amounts = {}
    for r in _claims(spark, small_dir).collect():
        amounts.setdefault(r.Provider, []).append(r.InscClaimAmtReimbursed)
    for prov, vals in amounts.items():
        vals.sort()
        n = len(vals)
        for p in (0.1, 0.5, 0.9, 0.99):
            got_n, v = out[(prov, p)]
            assert got_n == n
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("n", [0, 1, 250, 400, 1000])
def test_first_rows_are_the_first_in_hash_order(spark, n):
    rows = spark.range(1000).selectExpr("id", "cast(if(id < 400, 'a', 'b') as string) as kind")
    got = sampling.first_rows(rows, ["id"], F.lit(n), 5, ["kind"]).collect()
    ranked = sampling.hash_order(rows, ["id"], 5, ["kind"]).where(F.col("rank") <= n).collect()
    assert sorted(r.id for r in got) == sorted(r.id for r in ranked)
    assert len(got) == min(n, 400) + min(n, 600)


def test_shares_of_large_counts_are_exact(spark):
    shares = [sampling.round_half_up_share(F.lit(n), 800, 1000) for n in (2_810_027, 5)]
    assert tuple(spark.range(1).select(*shares).first()) == (2_248_022, 4)
