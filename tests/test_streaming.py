"""The streaming provider totals equal the batch totals and survive restarts without double counting."""

import os

from pyspark.sql import functions as F

from claimscope.sources.tables import INPATIENT_SCHEMA, OUTPATIENT_SCHEMA
from claimscope.streaming.claims_stream import provider_running_totals, run_totals_stream

COLS = ["Provider", "claims", "ip_claims", "reimb", "last_start"]


def _batch(spark, d):
    ip = spark.read.schema(INPATIENT_SCHEMA).parquet(f"{d}/inpatient_claims.parquet")
    op = spark.read.schema(OUTPATIENT_SCHEMA).parquet(f"{d}/outpatient_claims.parquet")
    rows = ip.select("ClaimID", "Provider", "InscClaimAmtReimbursed", "ClaimStartDt", F.lit(1).alias("admitted")).unionByName(
        op.select("ClaimID", "Provider", "InscClaimAmtReimbursed", "ClaimStartDt", F.lit(0).alias("admitted"))
    )
    return sorted(tuple(r) for r in provider_running_totals(rows).select(*COLS).collect())


def _result(spark, out):
    return sorted(tuple(r) for r in spark.read.parquet(out).select(*COLS).collect())


def test_stream_equals_batch_and_restarts(spark, small_dir, scratch):
    # Copy the claim tables into folders so later files can be added.
    src = os.path.join(scratch, "tables")
    for name, schema in (("inpatient_claims", INPATIENT_SCHEMA), ("outpatient_claims", OUTPATIENT_SCHEMA)):
        spark.read.schema(schema).parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{src}/{name}.parquet")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    run_totals_stream(spark, src, out, ckpt, files_per_batch=2)
    first = _result(spark, out)
    assert first == _batch(spark, small_dir)

    # Restart on the same progress with no new files: nothing changes.
    run_totals_stream(spark, src, out, ckpt)
    assert _result(spark, out) == first

    # A late file repeating earlier claims (copies) and adding one made-up claim.
    ip = spark.read.parquet(f"{src}/inpatient_claims.parquet")
    extra = ip.limit(5).unionByName(
        ip.limit(1).withColumn("ClaimID", F.lit("CLM-LATE-TEST")).withColumn("InscClaimAmtReimbursed", F.lit(7).cast("long"))
    )
    extra.write.mode("append").parquet(f"{src}/inpatient_claims.parquet")
    run_totals_stream(spark, src, out, ckpt)
    after = _result(spark, out)
    assert after == _batch(spark, src)
    assert sum(r[1] for r in after) == sum(r[1] for r in first) + 1


def test_many_small_files_make_one_batch(spark, small_dir, scratch):
    src = os.path.join(scratch, "tables")
    for name, schema in (("inpatient_claims", INPATIENT_SCHEMA), ("outpatient_claims", OUTPATIENT_SCHEMA)):
        spark.read.schema(schema).parquet(f"{small_dir}/{name}.parquet").repartition(4).write.parquet(f"{src}/{name}.parquet")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_totals_stream(spark, src, out, ckpt)
    assert _result(spark, out) == _batch(spark, small_dir)
    assert [f for f in os.listdir(f"{ckpt}/offsets") if f.isdigit()] == ["0"]
