"""Claim-level jobs: ingestion, derived columns, code reshaping, filters and samples."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.functions import code_numeric, code_rollup, days_between, n_distinct_null_as_value
from claimscope.operators.ranking import row_ranks
from claimscope.operators.reshape import dummies, long_form
from claimscope.operators.sampling import first_rows, round_half_up_share, sample_rows
from claimscope.plans.sql import BENES_SQL, INPATIENT_SQL, STACKED_CLAIMS_SQL
from claimscope.session import work_dir
from claimscope.sources.claims import beneficiaries, claim_rows, labelled_providers
from claimscope.sources.tables import (
    CLAIM_COLUMNS,
    DIAGNOSIS_COLUMNS,
    INPATIENT_SCHEMA,
    OUTPATIENT_SCHEMA,
    PROCEDURE_COLUMNS,
    read_table,
)

CODE_COLUMNS = ["ClmAdmitDiagnosisCode"] + DIAGNOSIS_COLUMNS + PROCEDURE_COLUMNS
DIAGNOSIS_CELLS = ["ClmAdmitDiagnosisCode"] + DIAGNOSIS_COLUMNS

LOG = logging.getLogger(__name__)


# --------------------------------------------------------------------------- ingest
def stacked_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every claim once, with every inpatient column and ``admitted`` (1 inpatient, 0 outpatient)."""
    return claim_rows(spark, base_dir, CLAIM_COLUMNS + ["admitted"])


def claims_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read both claim tables under their declared schemas, stack, de-duplicate and write the claim table.

    Returns the written table read back, so later stages start from storage
    rather than from the raw deliveries.
    """
    path = work_dir(spark, "claims")
    stacked_claims(spark, base_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


CLAIMS_INGEST_SQL = f"SELECT * FROM ({STACKED_CLAIMS_SQL})"


# --------------------------------------------------------------------------- derived columns
def claim_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim length and stay length in days (stay null for outpatient claims)."""
    c = claim_rows(spark, base_dir, ["ClaimID", "ClaimStartDt", "ClaimEndDt", "AdmissionDt", "DischargeDt", "admitted"])
    return c.select(
        "ClaimID",
        "admitted",
        days_between("ClaimEndDt", "ClaimStartDt").alias("claim_duration"),
        days_between("DischargeDt", "AdmissionDt").alias("admit_duration"),
    )


CLAIM_DURATIONS_SQL = f"""
SELECT ClaimID, admitted,
       CAST(ClaimEndDt - ClaimStartDt AS INTEGER) AS claim_duration,
       CAST(DischargeDt - AdmissionDt AS INTEGER) AS admit_duration
FROM ({STACKED_CLAIMS_SQL})
"""


def avg_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total paid per claim and the amount per claim day (zero-day claims keep the total).

    The per-day amount is rounded to cents half away from zero in exact integer
    arithmetic, then typed as decimal(20,2).
    """
    c = claim_rows(spark, base_dir, ["ClaimID", "ClaimStartDt", "ClaimEndDt", "InscClaimAmtReimbursed", "DeductibleAmtPaid"])
    length = days_between("ClaimEndDt", "ClaimStartDt")
    total = F.col("InscClaimAmtReimbursed") + F.col("DeductibleAmtPaid")
    t, d = F.col("total_amt"), F.col("claim_length")
    cents = F.floor((F.abs(t) * 200 + F.abs(d)) / (F.abs(d) * 2)) * F.signum(t) * F.signum(d)
    per_day = F.when(d != 0, cents.cast("decimal(20,0)") / F.lit(100)).otherwise(t.cast("decimal(20,0)"))
    return c.select("ClaimID", length.alias("claim_length"), total.alias("total_amt")).select(
        "ClaimID", "claim_length", "total_amt", per_day.cast("decimal(20,2)").alias("avg_per_day")
    )


AVG_PER_DAY_SQL = f"""
WITH c AS (
  SELECT ClaimID, CAST(ClaimEndDt - ClaimStartDt AS INTEGER) AS claim_length,
         InscClaimAmtReimbursed + DeductibleAmtPaid AS total_amt
  FROM ({STACKED_CLAIMS_SQL}))
SELECT ClaimID, claim_length, total_amt,
  CAST(CASE WHEN claim_length <> 0
       THEN CAST(((abs(total_amt) * 200 + abs(claim_length)) // (2 * abs(claim_length)))
                 * sign(total_amt) * sign(claim_length) AS DECIMAL(20,0)) / 100
       ELSE total_amt END AS DECIMAL(20,2)) AS avg_per_day
FROM c
"""


# --------------------------------------------------------------------------- code reshaping
def code_rollup_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-null diagnosis code 1..10 of every claim with its group code."""
    c = claim_rows(spark, base_dir, ["ClaimID"] + DIAGNOSIS_COLUMNS)
    lf = long_form(c, ["ClaimID"], DIAGNOSIS_COLUMNS, "position", "code", labels=list(range(1, 11)), keep_nulls=False)
    return lf.select("ClaimID", F.col("position").cast("int"), "code", code_rollup("code").alias("rollup"))


def _code_union_sql(columns, extra: str = "", label_positions: bool = False) -> str:
    parts = []
    for i, col in enumerate(columns, start=1):
        lab = str(i) if label_positions else f"'{col}'"
        parts.append(f"SELECT ClaimID{extra}, {lab} AS k, {col} AS code FROM claims")
    return " UNION ALL ".join(parts)


CODE_ROLLUP_SQL = f"""
WITH claims AS ({STACKED_CLAIMS_SQL}),
l AS ({_code_union_sql(DIAGNOSIS_COLUMNS, label_positions=True)})
SELECT ClaimID, CAST(k AS INTEGER) AS position, code,
  CASE WHEN starts_with(code, 'E') THEN substr(code, 1, 4) ELSE substr(code, 1, 3) END AS rollup
FROM l WHERE code IS NOT NULL
"""


def code_numeric_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric value of every admit and diagnosis code cell (first V, then first E removed)."""
    c = claim_rows(spark, base_dir, ["ClaimID"] + DIAGNOSIS_CELLS)
    lf = long_form(c, ["ClaimID"], DIAGNOSIS_CELLS, "code_column", "code")
    return lf.select("ClaimID", "code_column", "code", code_numeric("code").alias("value"))


_STRIP_SQL = "regexp_replace(regexp_replace(code, '^([^V]*)V', '\\1'), '^([^E]*)E', '\\1')"

CODE_NUMERIC_SQL = f"""
WITH claims AS ({STACKED_CLAIMS_SQL}),
l AS ({_code_union_sql(DIAGNOSIS_CELLS)}),
s AS (SELECT ClaimID, k AS code_column, code, {_STRIP_SQL} AS rest FROM l)
SELECT ClaimID, code_column, code,
  CASE WHEN regexp_full_match(rest, '[0-9]+(\\.[0-9]+)?') THEN CAST(rest AS DOUBLE) END AS value
FROM s
"""


def unpivot_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long form of the 17 code columns: one row per claim and column, missing codes kept."""
    c = claim_rows(spark, base_dir, ["ClaimID", "Provider"] + CODE_COLUMNS)
    return long_form(c, ["ClaimID", "Provider"], CODE_COLUMNS, "code_column", "code")


UNPIVOT_CODES_SQL = f"""
WITH claims AS ({STACKED_CLAIMS_SQL})
{_code_union_sql(CODE_COLUMNS, extra=", Provider").replace(" AS k,", " AS code_column,")}
"""


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer codes 1..k for the distinct diagnosis group codes in code-point order."""
    codes = (
        read_table(spark, base_dir, "inpatient_claims")
        .select("DiagnosisGroupCode")
        .where(F.col("DiagnosisGroupCode").isNotNull())
        .distinct()
    )
    ranked = row_ranks(codes, ["DiagnosisGroupCode"], rank_col="code_id")
    return ranked.select("DiagnosisGroupCode", F.col("code_id").cast("int"))


LABEL_ENCODE_SQL = """
SELECT DiagnosisGroupCode, CAST(row_number() OVER (ORDER BY DiagnosisGroupCode) AS INTEGER) AS code_id
FROM (SELECT DISTINCT DiagnosisGroupCode FROM inpatient_claims WHERE DiagnosisGroupCode IS NOT NULL)
"""


def _dictionary_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (group code, trimmed top-level name) pairs of the code dictionary (fixed size)."""
    d = read_table(spark, base_dir, "diagnosis_codes")
    return d.select(F.col("GROUP_L3_CODE").alias("rollup"), F.trim("GROUP_L1_NAME").alias("group_name")).distinct()


def join_code_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level group name of every diagnosis code of every claim (null when the roll-up is unknown).

    The dictionary is a fixed-size reference table (one row per code of the
    classification); Spark broadcasts its few distinct groups by itself.
    """
    codes = code_rollup_rows(spark, base_dir)
    groups = _dictionary_groups(spark, base_dir)
    return codes.join(groups, on="rollup", how="left").select("ClaimID", "position", "code", "rollup", "group_name")


_GROUPS_SQL = "SELECT DISTINCT GROUP_L3_CODE AS rollup, trim(GROUP_L1_NAME) AS group_name FROM diagnosis_codes"

JOIN_CODE_GROUP_SQL = f"""
WITH r AS ({CODE_ROLLUP_SQL}), g AS ({_GROUPS_SQL})
SELECT r.ClaimID, r.position, r.code, r.rollup, g.group_name FROM r LEFT JOIN g ON r.rollup = g.rollup
"""


def code_group_freq(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims per top-level group of their first diagnosis code, ranked within each fraud label."""
    c = claim_rows(spark, base_dir, ["ClaimID", "Provider", "ClmDiagnosisCode_1"])
    labels = labelled_providers(spark, base_dir).select("Provider", "PotentialFraud")
    groups = _dictionary_groups(spark, base_dir)
    rows = (
        c.join(labels, "Provider")
        .withColumn("rollup", code_rollup("ClmDiagnosisCode_1"))
        .join(groups, "rollup")
        .groupBy("PotentialFraud", "group_name")
        .agg(F.count_distinct("ClaimID").alias("claims"))
    )
    ranked = row_ranks(rows, [F.col("claims").desc(), F.col("group_name")], ["PotentialFraud"], "rank")
    return ranked.select("PotentialFraud", "group_name", "claims", F.col("rank").cast("int"))


CODE_GROUP_FREQ_SQL = f"""
WITH c AS ({STACKED_CLAIMS_SQL}), g AS ({_GROUPS_SQL}),
j AS (
  SELECT l.PotentialFraud, g.group_name, count(DISTINCT c.ClaimID) AS claims
  FROM c JOIN provider_labels l ON c.Provider = l.Provider
  JOIN g ON (CASE WHEN starts_with(c.ClmDiagnosisCode_1, 'E') THEN substr(c.ClmDiagnosisCode_1, 1, 4)
                  ELSE substr(c.ClmDiagnosisCode_1, 1, 3) END) = g.rollup
  GROUP BY 1, 2)
SELECT PotentialFraud, group_name, claims,
  CAST(row_number() OVER (PARTITION BY PotentialFraud ORDER BY claims DESC, group_name) AS INTEGER) AS rank
FROM j
"""


# --------------------------------------------------------------------------- joins and filters
def outer_nullsafe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null-safe full outer match of inpatient and outpatient claims on every shared column.

    Grouping treats nulls as equal, so grouping the union of both tables on the
    shared columns is the null-safe full outer join without a join: one shuffle,
    with map-side partial aggregation, and copies within a table collapse.
    """
    shared = OUTPATIENT_SCHEMA.fieldNames()
    ip = read_table(spark, base_dir, "inpatient_claims").select(*shared, F.lit(1).alias("_ip"), F.lit(0).alias("_op"))
    op = read_table(spark, base_dir, "outpatient_claims").select(*shared, F.lit(0).alias("_ip"), F.lit(1).alias("_op"))
    g = ip.unionByName(op).groupBy(*shared).agg(F.max("_ip").alias("in_ip"), F.max("_op").alias("in_op"))
    return g.select("ClaimID", F.col("in_ip").cast("int"), F.col("in_op").cast("int"))


_SHARED = ", ".join(OUTPATIENT_SCHEMA.fieldNames())
_ON = " AND ".join(f"i.{c} IS NOT DISTINCT FROM o.{c}" for c in OUTPATIENT_SCHEMA.fieldNames())
OUTER_NULLSAFE_SQL = f"""
WITH i AS (SELECT DISTINCT {_SHARED} FROM inpatient_claims),
     o AS (SELECT DISTINCT {_SHARED} FROM outpatient_claims)
SELECT coalesce(i.ClaimID, o.ClaimID) AS ClaimID,
       CAST(CASE WHEN i.ClaimID IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS in_ip,
       CAST(CASE WHEN o.ClaimID IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS in_op
FROM i FULL OUTER JOIN o ON {_ON}
"""


def filter_membership(spark: SparkSession, base_dir: str, list_table: str = "scoring_providers") -> DataFrame:
    """Claims of the providers named in a provider list (semi join on the exact id)."""
    c = claim_rows(spark, base_dir, ["ClaimID", "Provider", "admitted"])
    ids = read_table(spark, base_dir, list_table).select("Provider")
    return c.join(ids, "Provider", "left_semi").select("ClaimID", "Provider", "admitted")


FILTER_MEMBERSHIP_SQL = f"""
SELECT ClaimID, Provider, admitted FROM ({STACKED_CLAIMS_SQL}) c
WHERE Provider IN (SELECT Provider FROM scoring_providers)
"""


def filter_high_amount(spark: SparkSession, base_dir: str, threshold: int = 4500) -> DataFrame:
    """Inpatient claims reimbursed strictly above ``threshold``, with the provider label."""
    c = claim_rows(spark, base_dir, ["ClaimID", "Provider", "InscClaimAmtReimbursed"], outpatient=False)
    labels = labelled_providers(spark, base_dir).select("Provider", "PotentialFraud")
    return (
        c.where(F.col("InscClaimAmtReimbursed") > threshold)
        .join(labels, "Provider")
        .select("ClaimID", "Provider", "PotentialFraud", "InscClaimAmtReimbursed")
    )


FILTER_HIGH_AMOUNT_SQL = f"""
SELECT c.ClaimID, c.Provider, l.PotentialFraud, c.InscClaimAmtReimbursed
FROM ({INPATIENT_SQL}) c JOIN provider_labels l ON c.Provider = l.Provider
WHERE c.InscClaimAmtReimbursed > 4500
"""


def matched_bene_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims left-joined to their beneficiary, keeping those with birth date, gender and race."""
    c = claim_rows(spark, base_dir, ["ClaimID", "BeneID"])
    b = beneficiaries(spark, base_dir, ["BeneID", "DOB", "Gender", "Race"])
    j = c.join(b, "BeneID", "left")
    return j.where(F.col("DOB").isNotNull() & F.col("Gender").isNotNull() & F.col("Race").isNotNull()).select(
        "ClaimID", "BeneID", "DOB", "Gender", "Race"
    )


def dropped_beneficiaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: the number of distinct claim BeneIDs without a beneficiary row."""
    c = claim_rows(spark, base_dir, ["ClaimID", "BeneID"]).select("BeneID").distinct()
    b = beneficiaries(spark, base_dir, ["BeneID"])
    return c.join(b, "BeneID", "left_anti").agg(F.count(F.lit(1)).alias("dropped_benes"))


def filter_matched_bene(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims of known beneficiaries; the number of unknown ones that fall out is logged."""
    LOG.info("beneficiaries without a record: %d", dropped_beneficiaries(spark, base_dir).first()[0])
    return matched_bene_claims(spark, base_dir)


FILTER_MATCHED_BENE_SQL = f"""
SELECT c.ClaimID, c.BeneID, b.DOB, b.Gender, b.Race
FROM ({STACKED_CLAIMS_SQL}) c LEFT JOIN ({BENES_SQL}) b ON c.BeneID = b.BeneID
WHERE b.DOB IS NOT NULL AND b.Gender IS NOT NULL AND b.Race IS NOT NULL
"""


def first_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest claim of each beneficiary (ties: smallest ClaimID), as one grouped minimum."""
    c = claim_rows(spark, base_dir, ["ClaimID", "BeneID", "ClaimStartDt", "Provider", "InscClaimAmtReimbursed"])
    first = c.groupBy("BeneID").agg(
        F.min(F.struct("ClaimStartDt", "ClaimID", "Provider", "InscClaimAmtReimbursed")).alias("f")
    )
    return first.select("BeneID", "f.ClaimID", "f.ClaimStartDt", "f.Provider", "f.InscClaimAmtReimbursed")


FIRST_PER_KEY_SQL = f"""
SELECT BeneID, ClaimID, ClaimStartDt, Provider, InscClaimAmtReimbursed FROM (
  SELECT *, row_number() OVER (PARTITION BY BeneID ORDER BY ClaimStartDt, ClaimID) AS rn
  FROM ({STACKED_CLAIMS_SQL})) WHERE rn = 1
"""


def distinct_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct beneficiary-provider pairs with their claim count and first claim start."""
    c = claim_rows(spark, base_dir, ["ClaimID", "BeneID", "Provider", "ClaimStartDt"])
    return c.groupBy("BeneID", "Provider").agg(
        F.count(F.lit(1)).alias("claims"), F.min("ClaimStartDt").alias("first_start")
    )


DISTINCT_PAIRS_SQL = f"""
SELECT BeneID, Provider, count(DISTINCT ClaimID) AS claims, min(ClaimStartDt) AS first_start
FROM ({STACKED_CLAIMS_SQL}) GROUP BY 1, 2
"""


def one_hot_drop_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dummy columns per claim for gender (2 recoded to 0), race, claim type and recorded death.

    Levels come from the data (a small distinct scan of the beneficiary table);
    the first sorted level of each variable is dropped and an absent level gives no column.
    """
    c = claim_rows(spark, base_dir, ["ClaimID", "BeneID", "admitted"])
    b = beneficiaries(spark, base_dir, ["BeneID", "Gender", "Race", "DOD"]).select(
        "BeneID",
        F.when(F.col("Gender") == 2, 0).otherwise(F.col("Gender")).alias("g"),
        F.col("Race").alias("r"),
        F.when(F.col("DOD").isNotNull(), 1).otherwise(0).alias("d"),
    )
    j = c.join(b, "BeneID")
    levels = j.select(
        F.array_sort(F.collect_set("g")).alias("g"),
        F.array_sort(F.collect_set("r")).alias("r"),
        F.array_sort(F.collect_set("admitted")).alias("a"),
        F.array_sort(F.collect_set("d")).alias("d"),
    ).first()
    cols = (
        dummies("g", [v for v in levels["g"] if v != 0], "Gender")
        + dummies("r", [v for v in levels["r"] if v != 1], "Race")
        + dummies("admitted", [v for v in levels["a"] if v != 0], "admitted")
        + dummies("d", [v for v in levels["d"] if v != 0], "has_dod")
    )
    return j.select("ClaimID", *cols)


ONE_HOT_DROP_FIRST_SQL = f"""
SELECT c.ClaimID,
  CAST(CASE WHEN (CASE WHEN b.Gender = 2 THEN 0 ELSE b.Gender END) = 1 THEN 1 ELSE 0 END AS INTEGER) AS Gender_1,
  CAST(CASE WHEN b.Race = 2 THEN 1 ELSE 0 END AS INTEGER) AS Race_2,
  CAST(CASE WHEN b.Race = 3 THEN 1 ELSE 0 END AS INTEGER) AS Race_3,
  CAST(CASE WHEN b.Race = 5 THEN 1 ELSE 0 END AS INTEGER) AS Race_5,
  CAST(c.admitted AS INTEGER) AS admitted_1,
  CAST(CASE WHEN b.DOD IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS has_dod_1
FROM ({STACKED_CLAIMS_SQL}) c JOIN ({BENES_SQL}) b ON c.BeneID = b.BeneID
"""


# --------------------------------------------------------------------------- profile and counts
def claims_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of the delivered claim rows: kind, nulls, distinct non-null values, min and max as text.

    Nulls and typed min/max come from one wide aggregate; distinct counts from
    a long form (column, value) grouped with map-side partial aggregation.
    """
    rows = claim_rows(spark, base_dir, CLAIM_COLUMNS, dedupe=False)
    types = {f.name: f.dataType.simpleString() for f in INPATIENT_SCHEMA.fields}
    kinds = {c: ("numeric" if types[c] in ("bigint", "int") else "date" if types[c] == "date" else "text") for c in CLAIM_COLUMNS}
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(CLAIM_COLUMNS):
        aggs += [
            F.count(c).alias(f"_c{i}"),
            F.min(c).cast("string").alias(f"_lo{i}"),
            F.max(c).cast("string").alias(f"_hi{i}"),
        ]
    wide = rows.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(kinds[c]).alias("kind"),
            F.col("_n").alias("n"),
            (F.col("_n") - F.col(f"_c{i}")).alias("nulls"),
            F.col(f"_lo{i}").alias("min_value"),
            F.col(f"_hi{i}").alias("max_value"),
        )
        for i, c in enumerate(CLAIM_COLUMNS)
    ]
    stats = wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    lf = long_form(rows, [], CLAIM_COLUMNS, "column_name", "v", cast="string", keep_nulls=False)
    distinct = lf.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))
    out = stats.join(distinct, "column_name", "left")
    return out.select(
        "column_name", "kind", "n", "nulls", F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
        "min_value", "max_value",
    )


def _profile_sql() -> str:
    types = {f.name: f.dataType.simpleString() for f in INPATIENT_SCHEMA.fields}
    parts = []
    for c in CLAIM_COLUMNS:
        kind = "numeric" if types[c] in ("bigint", "int") else "date" if types[c] == "date" else "text"
        parts.append(
            f"SELECT '{c}' AS column_name, '{kind}' AS kind, count(*) AS n, count(*) - count({c}) AS nulls, "
            f"count(DISTINCT {c}) AS \"distinct\", CAST(min({c}) AS VARCHAR) AS min_value, "
            f"CAST(max({c}) AS VARCHAR) AS max_value FROM rows"
        )
    stacked = " UNION ALL ".join(
        [
            f"SELECT {', '.join(CLAIM_COLUMNS)} FROM inpatient_claims",
            "SELECT "
            + ", ".join(
                c if c not in ("AdmissionDt", "DischargeDt", "DiagnosisGroupCode") else
                (f"CAST(NULL AS DATE) AS {c}" if c != "DiagnosisGroupCode" else f"CAST(NULL AS VARCHAR) AS {c}")
                for c in CLAIM_COLUMNS
            )
            + " FROM outpatient_claims",
        ]
    )
    return f"WITH rows AS ({stacked}) " + " UNION ALL ".join(parts)


CLAIMS_PROFILE_SQL = _profile_sql()


def value_counts(spark: SparkSession, base_dir: str, column: str = "ClmDiagnosisCode_1") -> DataFrame:
    """Frequency and share of each non-null value of one claim or beneficiary column."""
    from claimscope.sources.tables import BENEFICIARY_SCHEMA

    if column in BENEFICIARY_SCHEMA.fieldNames():
        src = beneficiaries(spark, base_dir, ["BeneID", column])
    else:
        src = claim_rows(spark, base_dir, ["ClaimID", column])
    vals = src.select(F.col(column).cast("string").alias("value")).where(F.col("value").isNotNull())
    counts = vals.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.select(F.lit(column).alias("column_name"), "value", "n", (F.col("n") / total).alias("share"))


VALUE_COUNTS_SQL = f"""
WITH v AS (SELECT ClmDiagnosisCode_1 AS value FROM ({STACKED_CLAIMS_SQL}) WHERE ClmDiagnosisCode_1 IS NOT NULL),
c AS (SELECT value, count(*) AS n FROM v GROUP BY 1)
SELECT 'ClmDiagnosisCode_1' AS column_name, value, n, n / (SELECT sum(n) FROM c) AS share FROM c
"""


# --------------------------------------------------------------------------- sampling
def split_complement(spark: SparkSession, base_dir: str, share: float = 0.8, seed: int = 100) -> DataFrame:
    """Claims outside a seeded training subset of exactly round(share * n) claims."""
    c = claim_rows(spark, base_dir, ["ClaimID", "Provider"])
    train = training_claims(c, share, seed)
    return c.join(train.select("ClaimID"), "ClaimID", "left_anti").select("ClaimID", "Provider")


def training_claims(claims: DataFrame, share: float = 0.8, seed: int = 100) -> DataFrame:
    """The seeded training subset: the first round(share * n) claims in hash order."""
    num, den = int(round(share * 1000)), 1000
    n = F.lit(claims.count())
    return first_rows(claims, ["ClaimID"], round_half_up_share(n, num, den), seed)


def sample_n(spark: SparkSession, base_dir: str, n: int = 1000, seed: int = 123456) -> DataFrame:
    """A seeded uniform sample of ``n`` distinct claims without replacement (for plotting)."""
    c = claim_rows(spark, base_dir, ["ClaimID", "Provider", "InscClaimAmtReimbursed"])
    return sample_rows(c, ["ClaimID"], n, seed)


def downsample(spark: SparkSession, base_dir: str, seed: int = 39) -> DataFrame:
    """Keep every claim of the smaller fraud class and as many seeded claims of the larger one."""
    c = claim_rows(spark, base_dir, ["ClaimID", "Provider"])
    labels = labelled_providers(spark, base_dir).select("Provider", "PotentialFraud")
    j = c.join(labels, "Provider")
    m = j.groupBy("PotentialFraud").count().agg(F.min("count")).first()[0] or 0
    return first_rows(j, ["ClaimID"], F.lit(m), seed, ["PotentialFraud"]).select("ClaimID", "Provider", "PotentialFraud")


def billed_during_stay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outpatient claims of one provider that start while the beneficiary is in hospital at another.

    The days of admission and discharge do not conflict. ``stays`` counts the hospital stays concerned.
    """
    stays = claim_rows(spark, base_dir, ["BeneID", "Provider", "AdmissionDt", "DischargeDt"], outpatient=False)
    stays = stays.filter(F.date_add("AdmissionDt", 1) < F.col("DischargeDt")).select(
        "BeneID", F.col("ClaimID").alias("stay"), F.col("Provider").alias("hospital"), "AdmissionDt", "DischargeDt"
    )
    billed = ["ClaimID", "BeneID", "Provider", "ClaimStartDt", "InscClaimAmtReimbursed"]
    during = (F.col("ClaimStartDt") > F.col("AdmissionDt")) & (F.col("ClaimStartDt") < F.col("DischargeDt"))
    both = claim_rows(spark, base_dir, billed, inpatient=False).join(stays, "BeneID").filter(during & (F.col("Provider") != F.col("hospital")))
    return both.groupBy(*billed).agg(F.count_distinct("stay").alias("stays"))


BILLED_DURING_STAY_SQL = """
SELECT o.ClaimID, o.BeneID, o.Provider, o.ClaimStartDt, o.InscClaimAmtReimbursed, count(DISTINCT i.ClaimID) AS stays
FROM outpatient_claims o JOIN inpatient_claims i ON o.BeneID = i.BeneID AND o.Provider <> i.Provider
  AND o.ClaimStartDt > i.AdmissionDt AND o.ClaimStartDt < i.DischargeDt
GROUP BY ALL
"""
