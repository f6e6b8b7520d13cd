"""Stored inpatient claims and provider totals that deliveries keep up to date.

A delivery reads and rewrites only the buckets of the claims that it names. The totals aren't
counted again: each changed claim leaves those of its old provider and enters those of
its new one. For the number of beneficiaries that takes the claims that tie each of them to a
provider, so these are stored as well, in buckets of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.session import work_dir
from claimscope.sources.buckets import BucketTable
from claimscope.sources.deliveries import refreshed, typed_rows, usable_row
from claimscope.sources.tables import INPATIENT_SCHEMA, read_table

#: Claims in a bucket (about 20 MB).
BUCKET_ROWS = 200_000
TOTALS = ["claims", "beneficiaries", "reimbursed"]


@dataclass
class ClaimStore:
    """Claims by ``ClaimID``, ties (``Provider, BeneID, claims, reimbursed``) by their pair, and provider totals as a table."""

    path: str
    claims: BucketTable
    ties: BucketTable
    totals: DataFrame

    @classmethod
    def create(cls, claims: DataFrame, path: str, bucket_rows: int = BUCKET_ROWS) -> ClaimStore:
        """A new store; exact repeats of a claim are kept once."""
        claims = claims.select(*INPATIENT_SCHEMA.fieldNames())
        buckets = claims.count() // bucket_rows + 1
        table = BucketTable.create(claims.distinct(), f"{path}/claims", ["ClaimID"], buckets)
        one = table.read().select("Provider", "BeneID", F.lit(1).alias("sign"), "InscClaimAmtReimbursed")
        ties = BucketTable.create(_tie_sums(one), f"{path}/ties", ["Provider", "BeneID"], buckets)
        totals = ties.read().groupBy("Provider").agg(F.sum("claims").alias("claims"), F.count("*").alias("beneficiaries"), F.sum("reimbursed").alias("reimbursed"))
        return cls(path, table, ties, _written(totals, f"{path}/totals"))

    def apply(self, lines: DataFrame, quarantine: str) -> DataFrame:
        """Apply delivered lines; ``Provider`` and each total before and after. Unusable lines go to ``quarantine``."""
        spark = lines.sparkSession
        rows = _written(typed_rows(lines), work_dir(spark, "delivered-claims"))
        rows.where(~usable_row()).write.parquet(quarantine)
        news = rows.where(usable_row())
        touched = self.claims.touched(news)
        old = self.claims.read(touched)
        new = _written(refreshed(old, news), work_dir(spark, "changed-claims"))
        out = old.join(news.select("ClaimID").distinct(), "ClaimID", "left_semi").withColumn("sign", F.lit(-1))
        into = new.where("change <> 'kept'").withColumn("sign", F.lit(1))
        columns = ["Provider", "BeneID", "sign", "InscClaimAmtReimbursed"]
        moved = _written(_tie_sums(out.select(*columns).union(into.select(*columns))).where("claims <> 0 or reimbursed <> 0"), work_dir(spark, "moved-ties"))

        loose = self.ties.touched(moved)
        both = self.ties.read(loose).withColumn("before", F.col("claims")).unionByName(moved.withColumn("before", F.lit(0).cast("long")))
        ties = both.groupBy("Provider", "BeneID").agg(*[F.sum(c).alias(c) for c in ("claims", "reimbursed", "before")])
        ties = _written(ties, work_dir(spark, "changed-ties"))
        gained = ties.groupBy("Provider").agg(F.sum((F.col("claims") > 0).cast("long") - (F.col("before") > 0).cast("long")).alias("beneficiaries"))
        change = moved.groupBy("Provider").agg(F.sum("claims").alias("claims"), F.sum("reimbursed").alias("reimbursed")).join(gained, "Provider")

        before = self.totals.select("Provider", *[F.col(c).alias(f"{c}_before") for c in TOTALS])
        known = lambda c: F.coalesce(F.col(c), F.lit(0))
        pairs = [pair for c in TOTALS for pair in (known(f"{c}_before").alias(f"{c}_before"), (known(f"{c}_before") + known(c)).alias(f"{c}_after"))]
        result = _written(before.join(change, "Provider", "full").select("Provider", *pairs), work_dir(spark, "provider-changes"))

        self.claims.replace(new.drop("change"), touched)
        self.ties.replace(ties.where("claims > 0").drop("before"), loose)
        after = result.where("claims_after > 0").select("Provider", *[F.col(f"{c}_after").alias(c) for c in TOTALS])
        self.totals = _written(after, work_dir(spark, "provider-totals"))
        return result


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _tie_sums(signed: DataFrame) -> DataFrame:
    """Claims and money by provider and beneficiary; ``sign`` is -1 for claims that are taken away."""
    money = F.sum(F.col("sign") * F.col("InscClaimAmtReimbursed")).alias("reimbursed")
    return signed.groupBy("Provider", "BeneID").agg(F.sum("sign").cast("long").alias("claims"), money)


def provider_totals_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring stored claims and provider totals up to date with a delivery; what it changed for each provider.

    The store, the refreshed totals and the unusable lines are written under the checkpoint folder.
    """
    store = ClaimStore.create(read_table(spark, base_dir, "inpatient_claims"), work_dir(spark, "claim-store"))
    return store.apply(read_table(spark, base_dir, "claim_delivery"), work_dir(spark, "quarantined-claims"))
