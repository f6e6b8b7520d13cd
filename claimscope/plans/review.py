"""Figures for reviewing providers and physicians: unusual amounts for like cases, and impossible workloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.functions.columns import code_rollup
from claimscope.plans.sql import STACKED_CLAIMS_SQL
from claimscope.sources.claims import claim_rows
from claimscope.sources.tables import PHYSICIAN_COLUMNS


def expected_reimbursement(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each provider was reimbursed, and what other providers got for like claims.

    Like claims come from the same table and have the same group of first diagnosis. What a
    claim's peers got on average follows from the totals of its group less those of its
    provider, so claims are summed once and never compared with each other.
    """
    claims = claim_rows(spark, base_dir, ["ClaimID", "Provider", "ClmDiagnosisCode_1", "InscClaimAmtReimbursed", "admitted"])
    # claims without a diagnosis are like each other
    group = F.coalesce(F.concat(F.lit("="), code_rollup("ClmDiagnosisCode_1")), F.lit("")).alias("group")
    own = claims.groupBy("admitted", group, "Provider").agg(F.count("*").alias("n"), F.sum("InscClaimAmtReimbursed").alias("sum"))
    every = own.groupBy("admitted", "group").agg(F.sum("n").alias("all_n"), F.sum("sum").alias("all_sum"))
    peers = F.col("all_n") - F.col("n")
    compared = own.join(every, ["admitted", "group"]).withColumn("peers", peers)
    there = F.col("peers") > 0
    expected = F.col("n") * ((F.col("all_sum") - F.col("sum")) / F.col("peers"))
    sums = compared.groupBy("Provider").agg(
        F.sum("n").alias("claims"),
        F.sum(F.when(there, F.col("n")).otherwise(0)).alias("compared"),
        F.sum(F.when(there, F.col("sum")).otherwise(0)).alias("reimbursed"),
        F.sum(F.when(there, expected).otherwise(0.0)).alias("expected"),
    )
    return sums.withColumn("ratio", F.when(F.col("expected") != 0, F.col("reimbursed") / F.col("expected")))


EXPECTED_REIMBURSEMENT_SQL = f"""
WITH c AS (SELECT ClaimID, Provider, admitted, InscClaimAmtReimbursed AS paid,
             CASE WHEN ClmDiagnosisCode_1 LIKE 'E%' THEN left(ClmDiagnosisCode_1, 4) ELSE left(ClmDiagnosisCode_1, 3) END AS g
           FROM ({STACKED_CLAIMS_SQL})),
p AS (SELECT a.ClaimID, any_value(a.Provider) AS Provider, any_value(a.paid) AS paid, avg(b.paid) AS peers
      FROM c a LEFT JOIN c b ON a.admitted = b.admitted AND a.g IS NOT DISTINCT FROM b.g AND a.Provider <> b.Provider GROUP BY a.ClaimID)
SELECT Provider, count(*) AS claims, count(peers) AS compared, CAST(coalesce(sum(CASE WHEN peers IS NOT NULL THEN paid END), 0) AS BIGINT) AS reimbursed,
  coalesce(sum(peers), 0) AS expected, CASE WHEN sum(peers) <> 0 THEN sum(CASE WHEN peers IS NOT NULL THEN paid END) / sum(peers) END AS ratio
FROM p GROUP BY 1
"""


def physician_peak_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each physician the earliest day with the most patients under care, and how many days had any.

    A claim counts on each of its days for each physician that it names. Days aren't listed:
    the number of patients changes only where one comes or leaves, and these changes are summed by
    day before a physician's days are put in order. Claims delivered twice change nothing.
    """
    claims = claim_rows(spark, base_dir, ["BeneID", "Provider", "ClaimStartDt", "ClaimEndDt", *PHYSICIAN_COLUMNS], dedupe=False)
    claims = claims.where("ClaimStartDt <= ClaimEndDt")
    named = claims.select("BeneID", "Provider", "ClaimStartDt", "ClaimEndDt", F.explode(F.array_distinct(F.array_compact(F.array(*PHYSICIAN_COLUMNS)))).alias("physician"))
    top = peak_days(named.select("physician", "BeneID", F.col("ClaimStartDt").alias("first"), F.col("ClaimEndDt").alias("last")))
    there = named.join(top, "physician").where("peak_day between ClaimStartDt and ClaimEndDt")
    return there.groupBy("physician", "peak", "peak_day", "days").agg(F.count_distinct("Provider").alias("peak_providers")).select("physician", "peak", "peak_day", "peak_providers", "days")


def peak_days(care: DataFrame) -> DataFrame:
    """``physician, peak, peak_day, days`` from ``physician, BeneID, first, last``: the days on which a patient is under care."""
    earlier = Window.partitionBy("physician", "BeneID").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    # what an earlier claim of the patient covers is left out, so a patient counts once a day
    new = care.withColumn("first", F.greatest("first", F.date_add(F.max("last").over(earlier), 1))).where("first <= last")
    comes, leaves = F.struct(F.col("first").alias("day"), F.lit(1).alias("change")), F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("change"))
    changes = new.select("physician", F.explode(F.array(comes, leaves)).alias("c")).groupBy("physician", "c.day").agg(F.sum("c.change").alias("change"))
    by_day = Window.partitionBy("physician").orderBy("day")
    loads = changes.select("physician", "day", F.sum("change").over(by_day).alias("patients"), F.date_diff(F.lead("day").over(by_day), "day").alias("length"))
    most = loads.groupBy("physician").agg(
        F.max(F.struct("patients", (-F.unix_date("day")).alias("early"), "day")).alias("top"), F.sum(F.when(F.col("patients") > 0, F.col("length"))).alias("days")
    )
    return most.select("physician", F.col("top.patients").alias("peak"), F.col("top.day").alias("peak_day"), "days")


PHYSICIAN_PEAK_LOAD_SQL = f"""
WITH c AS ({STACKED_CLAIMS_SQL}),
p AS ({" UNION ALL ".join(f"SELECT {p} AS physician, BeneID, Provider, ClaimStartDt, ClaimEndDt FROM c WHERE {p} IS NOT NULL" for p in PHYSICIAN_COLUMNS)}),
d AS (SELECT physician, BeneID, Provider, unnest(range(ClaimStartDt, ClaimEndDt + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day FROM p),
l AS (SELECT physician, day, count(DISTINCT BeneID) AS peak, count(DISTINCT Provider) AS providers FROM d GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY physician ORDER BY peak DESC, day) AS k, count(*) OVER (PARTITION BY physician) AS days FROM l)
SELECT physician, peak, day AS peak_day, providers AS peak_providers, days FROM r WHERE k = 1
"""
