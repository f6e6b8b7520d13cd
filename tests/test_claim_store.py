"""Stored claims and totals after deliveries, against totals counted afresh."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from claimscope.sources.buckets import BucketTable
from claimscope.sources.claim_store import ClaimStore, provider_totals_refresh
from claimscope.sources.deliveries import claims_refresh
from claimscope.sources.tables import INPATIENT_SCHEMA, read_table


def totals(claims):
    sums = claims.distinct().groupBy("Provider").agg(F.count_distinct("ClaimID"), F.count_distinct("BeneID"), F.sum("InscClaimAmtReimbursed"))
    return {r[0]: tuple(r)[1:] for r in sums.collect()}


def files(table):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table.path}/**/*.parquet", recursive=True) if "/places/" not in f}


def test_only_touched_buckets_are_written(spark, scratch):
    rows = spark.createDataFrame([(i, str(i)) for i in range(300)], "key int, value string")
    table = BucketTable.create(rows, f"{scratch}/t", ["key"], 40)
    old, places = files(table), table.places()
    change = spark.createDataFrame([(7, "new"), (1000, "more")], "key int, value string")
    touched = table.touched(change)
    table.replace(table.read(touched).where("key <> 7").union(change), touched)
    assert {r.key: r.value for r in table.read().collect()} == {i: str(i) for i in range(300)} | {7: "new", 1000: "more"}
    assert {b for b, folder in table.places().items() if folder != places.get(b)} == set(touched) and len(touched) == 2
    assert old.items() <= files(table).items() and len(files(table)) == len(old) + 2


def test_empty_buckets(spark, scratch):
    table = BucketTable.create(spark.createDataFrame([(1,)], "key int"), f"{scratch}/t", ["key"], 3)
    table.replace(table.read().limit(0), list(table.places()))
    assert table.read().count() == 0 and table.places() == {}
    assert BucketTable.create(table.read(), f"{scratch}/none", ["key"], 3).read().count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_totals_after_a_delivery(spark, scratch, request, folder):
    base = request.getfixturevalue(folder)
    stored, lines = read_table(spark, base, "inpatient_claims"), read_table(spark, base, "claim_delivery")
    store = ClaimStore.create(stored, f"{scratch}/store", bucket_rows=40)
    found = store.apply(lines, f"{scratch}/unusable").collect()
    fresh = claims_refresh(spark, base, f"{scratch}/fresh", f"{scratch}/fresh-unusable").drop("change")
    columns = INPATIENT_SCHEMA.fieldNames()
    assert sorted(map(str, store.claims.read().select(*columns).collect())) == sorted(map(str, fresh.select(*columns).collect()))
    assert spark.read.parquet(f"{scratch}/unusable").count() == spark.read.parquet(f"{scratch}/fresh-unusable").count() > 0
    before, after = totals(stored), totals(fresh)
    assert {r.Provider: (tuple(r)[1::2], tuple(r)[2::2]) for r in found} == {p: (before.get(p, (0, 0, 0)), after.get(p, (0, 0, 0))) for p in before | after}
    assert before != after
    again = store.apply(lines, f"{scratch}/again").collect()  # a delivery that comes twice changes nothing
    assert {r.Provider: tuple(r)[1::2] for r in again} == {r.Provider: tuple(r)[2::2] for r in again} == after


def test_registered_job(spark, small_dir):
    found = provider_totals_refresh(spark, small_dir)
    assert found.columns == ["Provider", "claims_before", "claims_after", "beneficiaries_before", "beneficiaries_after", "reimbursed_before", "reimbursed_after"]
    assert {t for c, t in found.dtypes if c != "Provider"} == {"bigint"} and found.count() > 10
