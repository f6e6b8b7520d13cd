"""Provider-level roll-ups of the claim rows and per-claim group features.

Every roll-up is a ``groupBy`` with map-side partial aggregation, so a provider
holding a large share of the claims is pre-reduced in every map task before the
shuffle.  Features that attach a group total to each claim (physician, code and
beneficiary totals) are computed as aggregate-then-join rather than as windows:
AQE can split a skewed join partition, but a window must hold a whole group in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.functions import (
    count_if,
    days_between,
    n_distinct_null_as_value,
    strict_sum,
    sum0,
)
from claimscope.operators.reshape import long_form
from claimscope.plans.sql import BENES_SQL, STACKED_CLAIMS_SQL
from claimscope.sources.claims import beneficiaries, claim_rows, dealt_claims, labelled_providers
from claimscope.sources.tables import (
    ANNUAL_COLUMNS,
    CHRONIC_COLUMNS,
    CLAIM_COLUMNS,
    DIAGNOSIS_COLUMNS,
    PHYSICIAN_COLUMNS,
    PHYSICIAN_ROLES,
    PROCEDURE_COLUMNS,
)


def claims_with_benes(
    spark: SparkSession,
    base_dir: str,
    claim_columns: Sequence[str],
    bene_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """De-duplicated claims joined to one row per beneficiary (a sort-merge join on BeneID; AQE splits hot keys)."""
    c = claim_rows(spark, base_dir, list(dict.fromkeys(["ClaimID", "BeneID", *claim_columns])))
    b = beneficiaries(spark, base_dir, ["BeneID", *bene_columns])
    return c.join(b, "BeneID", how)


# Beneficiary columns the provider roll-ups read.
BASE_BENE_COLUMNS = ["DOB", "RenalDiseaseIndicator", "Race", "Gender", "State", "County", *CHRONIC_COLUMNS, *ANNUAL_COLUMNS]


def provider_claim_base(
    spark: SparkSession, base_dir: str, claim_columns: Sequence[str] | None = None, bene_columns: Sequence[str] = BASE_BENE_COLUMNS
) -> DataFrame:
    """One row per claim with its columns (default: all), left-joined to its beneficiary.

    ``bene_found`` marks claims whose beneficiary is known.  Jobs that compute
    several roll-ups (such as the model features) build
    this once, store it, and pass it as ``rows`` to each roll-up, so the
    claim tables are scanned and de-duplicated once instead of once per roll-up.
    Name the columns that the roll-ups read: whole rows are compared to find
    copies, so a column dropped later is still shuffled.
    """
    columns = CLAIM_COLUMNS + ["admitted"] if claim_columns is None else list(dict.fromkeys(["ClaimID", "BeneID", *claim_columns]))
    c = dealt_claims(spark, base_dir, columns)
    b = beneficiaries(spark, base_dir, bene_columns).withColumn("bene_found", F.lit(True))
    return c.join(b, "BeneID", "left").withColumn("bene_found", F.coalesce(F.col("bene_found"), F.lit(False)))


def _claims(spark: SparkSession, base_dir: str, rows: DataFrame | None, columns: Sequence[str]) -> DataFrame:
    return rows if rows is not None else claim_rows(spark, base_dir, list(columns))


def _with_benes(
    spark: SparkSession,
    base_dir: str,
    rows: DataFrame | None,
    claim_columns: Sequence[str],
    bene_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    if rows is None:
        return claims_with_benes(spark, base_dir, claim_columns, bene_columns, how)
    return rows.where(F.col("bene_found")) if how == "inner" else rows


# --------------------------------------------------------------------------- counts
def claims_per_provider(spark: SparkSession, base_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Claims, inpatient claims and distinct beneficiaries per provider, with its label when known."""
    c = _claims(spark, base_dir, rows, ["ClaimID", "Provider", "BeneID", "admitted"])
    g = c.groupBy("Provider").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("admitted").cast("bigint").alias("ip_claims"),
        F.count_distinct("BeneID").alias("benes"),
    )
    labels = labelled_providers(spark, base_dir).select("Provider", "PotentialFraud")
    return g.join(labels, "Provider", "left").select("Provider", "PotentialFraud", "claims", "ip_claims", "benes")


CLAIMS_PER_PROVIDER_SQL = f"""
WITH c AS ({STACKED_CLAIMS_SQL}),
g AS (SELECT Provider, count(DISTINCT ClaimID) AS claims, CAST(sum(admitted) AS BIGINT) AS ip_claims,
             count(DISTINCT BeneID) AS benes FROM c GROUP BY 1)
SELECT g.Provider, l.PotentialFraud, g.claims, g.ip_claims, g.benes
FROM g LEFT JOIN provider_labels l ON g.Provider = l.Provider
"""


def provider_physician_counts(spark: SparkSession, base_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Claims naming an attending, operating and other physician per provider, and their sum."""
    c = _claims(spark, base_dir, rows, ["ClaimID", "Provider", *PHYSICIAN_COLUMNS])
    g = c.groupBy("Provider").agg(
        F.count("AttendingPhysician").alias("att"),
        F.count("OperatingPhysician").alias("opr"),
        F.count("OtherPhysician").alias("oth"),
    )
    return g.withColumn("all_phys", F.col("att") + F.col("opr") + F.col("oth"))


PROVIDER_PHYSICIAN_COUNTS_SQL = f"""
SELECT Provider, count(AttendingPhysician) AS att, count(OperatingPhysician) AS opr, count(OtherPhysician) AS oth,
  count(AttendingPhysician) + count(OperatingPhysician) + count(OtherPhysician) AS all_phys
FROM ({STACKED_CLAIMS_SQL}) GROUP BY 1
"""


def provider_distinct_codes(spark: SparkSession, base_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Distinct admit codes, group codes and beneficiary birth years per provider (nulls not counted)."""
    j = _with_benes(spark, base_dir, rows, ["Provider", "ClmAdmitDiagnosisCode", "DiagnosisGroupCode"], ["DOB"])
    return j.groupBy("Provider").agg(
        F.count_distinct("ClmAdmitDiagnosisCode").alias("admit_codes"),
        F.count_distinct("DiagnosisGroupCode").alias("group_codes"),
        F.count_distinct(F.year("DOB")).alias("dob_years"),
    )


PROVIDER_DISTINCT_CODES_SQL = f"""
SELECT c.Provider, count(DISTINCT c.ClmAdmitDiagnosisCode) AS admit_codes,
  count(DISTINCT c.DiagnosisGroupCode) AS group_codes, count(DISTINCT year(b.DOB)) AS dob_years
FROM ({STACKED_CLAIMS_SQL}) c JOIN ({BENES_SQL}) b ON c.BeneID = b.BeneID GROUP BY 1
"""

_SUM_NAMES = ["ip_annual_reimb", "ip_annual_deduct", "op_annual_reimb", "op_annual_deduct"]


def provider_amount_sums(spark: SparkSession, base_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Per provider sums of amounts, renal patients, beneficiary annual amounts and durations."""
    j = _with_benes(
        spark,
        base_dir,
        rows,
        ["Provider", "InscClaimAmtReimbursed", "DeductibleAmtPaid", "ClaimStartDt", "ClaimEndDt", "AdmissionDt", "DischargeDt"],
        ["RenalDiseaseIndicator", *ANNUAL_COLUMNS],
    )
    return j.groupBy("Provider").agg(
        sum0("InscClaimAmtReimbursed").cast("bigint").alias("reimb"),
        sum0("DeductibleAmtPaid").cast("bigint").alias("deduct"),
        count_if(F.col("RenalDiseaseIndicator") == "Y").alias("renal"),
        *[sum0(c).cast("bigint").alias(n) for c, n in zip(ANNUAL_COLUMNS, _SUM_NAMES)],
        sum0(days_between("ClaimEndDt", "ClaimStartDt")).cast("bigint").alias("claim_days"),
        sum0(days_between("DischargeDt", "AdmissionDt")).cast("bigint").alias("admit_days"),
    )


PROVIDER_AMOUNT_SUMS_SQL = f"""
SELECT c.Provider,
  CAST(coalesce(sum(InscClaimAmtReimbursed), 0) AS BIGINT) AS reimb,
  CAST(coalesce(sum(DeductibleAmtPaid), 0) AS BIGINT) AS deduct,
  CAST(count(*) FILTER (WHERE RenalDiseaseIndicator = 'Y') AS BIGINT) AS renal,
  {", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {n}" for c, n in zip(ANNUAL_COLUMNS, _SUM_NAMES))},
  CAST(coalesce(sum(ClaimEndDt - ClaimStartDt), 0) AS BIGINT) AS claim_days,
  CAST(coalesce(sum(DischargeDt - AdmissionDt), 0) AS BIGINT) AS admit_days
FROM ({STACKED_CLAIMS_SQL}) c JOIN ({BENES_SQL}) b ON c.BeneID = b.BeneID GROUP BY 1
"""


def provider_distincts(spark: SparkSession, base_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Distinct beneficiaries, physicians per role, admit and group codes per provider; a missing value counts once."""
    cols = ["BeneID", *PHYSICIAN_COLUMNS, "ClmAdmitDiagnosisCode", "DiagnosisGroupCode"]
    names = ["benes", "att", "opr", "oth", "admit_codes", "group_codes"]
    c = _claims(spark, base_dir, rows, ["ClaimID", "Provider", *cols])
    return c.groupBy("Provider").agg(*[n_distinct_null_as_value(col).alias(n) for col, n in zip(cols, names)])


PROVIDER_DISTINCTS_SQL = f"""
SELECT Provider,
{", ".join(f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS {n}" for c, n in zip(["BeneID", *PHYSICIAN_COLUMNS, "ClmAdmitDiagnosisCode", "DiagnosisGroupCode"], ["benes", "att", "opr", "oth", "admit_codes", "group_codes"]))}
FROM ({STACKED_CLAIMS_SQL}) GROUP BY 1
"""

_DIAG_CELLS = ["ClmAdmitDiagnosisCode", *DIAGNOSIS_COLUMNS]
_FAMILIES = {"diag_codes": _DIAG_CELLS, "proc_codes": PROCEDURE_COLUMNS, "physicians": PHYSICIAN_COLUMNS}


def code_distincts(spark: SparkSession, base_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Distinct codes per provider across the diagnosis, procedure and physician column families.

    The 20 cells of a claim go to long form tagged by family; one grouped distinct
    over (provider, family, value) counts a value found in two columns once.
    """
    cells = [*_DIAG_CELLS, *PROCEDURE_COLUMNS, *PHYSICIAN_COLUMNS]
    fam = [f for f, cs in _FAMILIES.items() for _ in cs]
    c = _claims(spark, base_dir, rows, ["ClaimID", "Provider", *cells])
    lf = long_form(c, ["Provider"], cells, "family", "value", labels=fam)
    per = lf.groupBy("Provider", "family").agg(n_distinct_null_as_value("value").alias("n"))
    return per.groupBy("Provider").agg(
        *[F.max(F.when(F.col("family") == f, F.col("n"))).cast("bigint").alias(f) for f in _FAMILIES]
    )


def _family_sql(name: str, cols: Sequence[str]) -> str:
    union = " UNION ALL ".join(f"SELECT Provider, {c} AS v FROM c" for c in cols)
    return (
        f"{name} AS (SELECT Provider, count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS n "
        f"FROM ({union}) GROUP BY 1)"
    )


CODE_DISTINCTS_SQL = f"""
WITH c AS ({STACKED_CLAIMS_SQL}),
{", ".join(_family_sql(f"f_{k}", v) for k, v in _FAMILIES.items())}
SELECT d.Provider, d.n AS diag_codes, p.n AS proc_codes, h.n AS physicians
FROM f_diag_codes d JOIN f_proc_codes p ON d.Provider = p.Provider JOIN f_physicians h ON d.Provider = h.Provider
"""

CATEGORY_ATTRIBUTES = ["Race", "Gender", "State", "County"]


def category_counts(spark: SparkSession, base_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Claims per provider from beneficiaries of each race, gender, state and county level (long form)."""
    j = _with_benes(spark, base_dir, rows, ["Provider"], CATEGORY_ATTRIBUTES)
    lf = long_form(j, ["Provider"], CATEGORY_ATTRIBUTES, "attribute", "level", cast="string", keep_nulls=False)
    return lf.groupBy("Provider", "attribute", "level").agg(F.count(F.lit(1)).alias("claims"))


CATEGORY_COUNTS_SQL = f"""
WITH j AS (SELECT c.Provider, b.* FROM ({STACKED_CLAIMS_SQL}) c JOIN ({BENES_SQL}) b ON c.BeneID = b.BeneID)
SELECT Provider, attribute, level, count(*) AS claims FROM (
{" UNION ALL ".join(f"SELECT Provider, '{a}' AS attribute, CAST({a} AS VARCHAR) AS level FROM j" for a in CATEGORY_ATTRIBUTES)}
) WHERE level IS NOT NULL GROUP BY 1, 2, 3
"""

CONDITION_NAMES = [c.replace("ChronicCond_", "") for c in CHRONIC_COLUMNS]


def chronic_sums(spark: SparkSession, base_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Per provider and condition: sum of the raw 1/2 codes and claims whose beneficiary has it."""
    j = _with_benes(spark, base_dir, rows, ["Provider"], CHRONIC_COLUMNS)
    lf = long_form(j, ["Provider"], CHRONIC_COLUMNS, "condition", "code", labels=CONDITION_NAMES)
    return lf.groupBy("Provider", "condition").agg(
        sum0("code").cast("bigint").alias("code_sum"), count_if(F.col("code") == 1).alias("with_condition")
    )


CHRONIC_SUMS_SQL = f"""
WITH j AS (SELECT c.Provider, b.* FROM ({STACKED_CLAIMS_SQL}) c JOIN ({BENES_SQL}) b ON c.BeneID = b.BeneID)
SELECT Provider, condition, CAST(coalesce(sum(code), 0) AS BIGINT) AS code_sum,
  CAST(count(*) FILTER (WHERE code = 1) AS BIGINT) AS with_condition FROM (
{" UNION ALL ".join(f"SELECT Provider, '{n}' AS condition, {c} AS code FROM j" for c, n in zip(CHRONIC_COLUMNS, CONDITION_NAMES))}
) GROUP BY 1, 2
"""


def provider_strict_sums(spark: SparkSession, base_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Per provider sums that turn null when any contributing value is missing, plus a lenient variant."""
    j = _with_benes(
        spark, base_dir, rows, ["Provider", "InscClaimAmtReimbursed", "DeductibleAmtPaid"], ["IPAnnualReimbursementAmt"], "left"
    )
    return j.groupBy("Provider").agg(
        strict_sum("InscClaimAmtReimbursed").cast("bigint").alias("reimb"),
        strict_sum("DeductibleAmtPaid").cast("bigint").alias("deduct"),
        strict_sum("IPAnnualReimbursementAmt").cast("bigint").alias("ip_annual"),
        sum0("IPAnnualReimbursementAmt").cast("bigint").alias("ip_annual_lenient"),
    )


def _strict_sql(c: str) -> str:
    return f"CAST(CASE WHEN count({c}) = count(*) THEN sum({c}) END AS BIGINT)"


PROVIDER_STRICT_SUMS_SQL = f"""
SELECT c.Provider, {_strict_sql("c.InscClaimAmtReimbursed")} AS reimb, {_strict_sql("c.DeductibleAmtPaid")} AS deduct,
  {_strict_sql("b.IPAnnualReimbursementAmt")} AS ip_annual,
  CAST(coalesce(sum(b.IPAnnualReimbursementAmt), 0) AS BIGINT) AS ip_annual_lenient
FROM ({STACKED_CLAIMS_SQL}) c LEFT JOIN ({BENES_SQL}) b ON c.BeneID = b.BeneID GROUP BY 1
"""


def complete_case_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled providers whose strict sums are all present."""
    s = provider_strict_sums(spark, base_dir)
    labels = labelled_providers(spark, base_dir).select("Provider", "PotentialFraud")
    return (
        s.join(labels, "Provider")
        .na.drop(subset=["reimb", "deduct", "ip_annual"])
        .select("Provider", "PotentialFraud", "reimb", "deduct", "ip_annual")
    )


COMPLETE_CASE_PROVIDERS_SQL = f"""
SELECT s.Provider, l.PotentialFraud, s.reimb, s.deduct, s.ip_annual
FROM ({PROVIDER_STRICT_SUMS_SQL}) s JOIN provider_labels l ON s.Provider = l.Provider
WHERE s.reimb IS NOT NULL AND s.deduct IS NOT NULL AND s.ip_annual IS NOT NULL
"""


def reduce_full_outer(spark: SparkSession, base_dir: str, tables: Sequence[tuple[str, DataFrame]] | None = None) -> DataFrame:
    """Fold per-provider tables into one by full outer joins on Provider, prefixing their columns."""
    if tables is None:
        tables = [
            ("cpp_", claims_per_provider(spark, base_dir).drop("PotentialFraud")),
            ("pd_", provider_distincts(spark, base_dir)),
            ("pss_", provider_strict_sums(spark, base_dir)),
        ]
    out = None
    for prefix, df in tables:
        renamed = df.select("Provider", *[F.col(c).alias(prefix + c) for c in df.columns if c != "Provider"])
        out = renamed if out is None else out.join(renamed, "Provider", "full")
    return out.select("Provider", "cpp_claims", "pd_benes", "pss_reimb", "pss_deduct")


REDUCE_FULL_OUTER_SQL = f"""
WITH a AS ({CLAIMS_PER_PROVIDER_SQL}), b AS ({PROVIDER_DISTINCTS_SQL}), s AS ({PROVIDER_STRICT_SUMS_SQL})
SELECT coalesce(a.Provider, b.Provider, s.Provider) AS Provider, a.claims AS cpp_claims, b.benes AS pd_benes,
  s.reimb AS pss_reimb, s.deduct AS pss_deduct
FROM a FULL OUTER JOIN b ON a.Provider = b.Provider FULL OUTER JOIN s ON coalesce(a.Provider, b.Provider) = s.Provider
"""


def provider_matrix_resum(spark: SparkSession, base_dir: str) -> DataFrame:
    """The provider matrix summed as the row-level pipeline does: provider totals re-summed per claim.

    Attaching a provider total to each of its n claims and summing again gives
    n times the total, so the result is computed from one grouped aggregate
    instead of a provider-wide window.
    """
    j = claims_with_benes(spark, base_dir, ["Provider", "InscClaimAmtReimbursed"], ["RenalDiseaseIndicator"])
    labels = labelled_providers(spark, base_dir).select("Provider", F.col("label").alias("PotentialFraud"))
    g = j.join(labels, "Provider").groupBy("Provider", "PotentialFraud").agg(
        F.count(F.lit(1)).alias("claims"),
        sum0("InscClaimAmtReimbursed").cast("bigint").alias("reimb"),
        count_if(F.col("RenalDiseaseIndicator") == "Y").alias("_renal"),
    )
    return g.select(
        "Provider",
        "PotentialFraud",
        "claims",
        "reimb",
        (F.col("claims") * F.col("reimb")).alias("prv_reimb_sum"),
        (F.col("claims") * F.col("_renal")).alias("prv_renal_sum"),
    )


PROVIDER_MATRIX_RESUM_SQL = f"""
WITH j AS (
  SELECT c.ClaimID, c.Provider, c.InscClaimAmtReimbursed, b.RenalDiseaseIndicator,
    CAST(CASE WHEN l.PotentialFraud = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS PotentialFraud
  FROM ({STACKED_CLAIMS_SQL}) c JOIN ({BENES_SQL}) b ON c.BeneID = b.BeneID
  JOIN provider_labels l ON c.Provider = l.Provider),
w AS (SELECT *, sum(InscClaimAmtReimbursed) OVER (PARTITION BY Provider) AS prv_reimb,
        count(*) FILTER (WHERE RenalDiseaseIndicator = 'Y') OVER (PARTITION BY Provider) AS prv_renal FROM j)
SELECT Provider, PotentialFraud, count(*) AS claims, CAST(sum(InscClaimAmtReimbursed) AS BIGINT) AS reimb,
  CAST(sum(prv_reimb) AS BIGINT) AS prv_reimb_sum, CAST(sum(prv_renal) AS BIGINT) AS prv_renal_sum
FROM w GROUP BY 1, 2
"""


def log_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims and reimbursement per provider with their base-10 logarithms."""
    c = claim_rows(spark, base_dir, ["ClaimID", "Provider", "InscClaimAmtReimbursed"])
    g = c.groupBy("Provider").agg(F.count(F.lit(1)).alias("claims"), sum0("InscClaimAmtReimbursed").cast("bigint").alias("reimb"))
    return g.select(
        "Provider",
        "claims",
        F.log10("claims").alias("log10_claims"),
        "reimb",
        F.when(F.col("reimb") > 0, F.log10("reimb")).alias("log10_reimb"),
    )


LOG_COUNTS_SQL = f"""
WITH g AS (SELECT Provider, count(*) AS claims, CAST(coalesce(sum(InscClaimAmtReimbursed), 0) AS BIGINT) AS reimb
           FROM ({STACKED_CLAIMS_SQL}) GROUP BY 1)
SELECT Provider, claims, log10(claims) AS log10_claims, reimb,
  CASE WHEN reimb > 0 THEN log10(reimb) END AS log10_reimb FROM g
"""


# --------------------------------------------------------------------------- per-claim group features
def physician_claim_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per claim: claims carried by its attending, operating and other physician in that role, and the total.

    Counts per (role, physician) are aggregated once, joined to the claims' long
    form, and folded back to one row per claim; claims naming no physician get 0.
    """
    c = claim_rows(spark, base_dir, ["ClaimID", *PHYSICIAN_COLUMNS])
    lf = long_form(c, ["ClaimID"], PHYSICIAN_COLUMNS, "role", "physician", labels=PHYSICIAN_ROLES, keep_nulls=False)
    counts = lf.groupBy("role", "physician").agg(F.count(F.lit(1)).alias("n"))
    per_claim = lf.join(counts, ["role", "physician"]).select("ClaimID", "role", "n")
    zeros = c.select("ClaimID", F.lit(None).cast("string").alias("role"), F.lit(0).cast("bigint").alias("n"))
    g = per_claim.unionByName(zeros).groupBy("ClaimID").agg(
        *[sum0(F.when(F.col("role") == r, F.col("n"))).cast("bigint").alias(a) for r, a in zip(PHYSICIAN_ROLES, ["att_claims", "opr_claims", "oth_claims"])]
    )
    return g.withColumn("total_claims", F.col("att_claims") + F.col("opr_claims") + F.col("oth_claims"))


PHYSICIAN_CLAIM_COUNTS_SQL = f"""
WITH c AS ({STACKED_CLAIMS_SQL}),
a AS (SELECT AttendingPhysician AS p, count(*) AS n FROM c WHERE AttendingPhysician IS NOT NULL GROUP BY 1),
o AS (SELECT OperatingPhysician AS p, count(*) AS n FROM c WHERE OperatingPhysician IS NOT NULL GROUP BY 1),
t AS (SELECT OtherPhysician AS p, count(*) AS n FROM c WHERE OtherPhysician IS NOT NULL GROUP BY 1)
SELECT c.ClaimID, coalesce(a.n, 0) AS att_claims, coalesce(o.n, 0) AS opr_claims, coalesce(t.n, 0) AS oth_claims,
  coalesce(a.n, 0) + coalesce(o.n, 0) + coalesce(t.n, 0) AS total_claims
FROM c LEFT JOIN a ON c.AttendingPhysician = a.p LEFT JOIN o ON c.OperatingPhysician = o.p
LEFT JOIN t ON c.OtherPhysician = t.p
"""

MEASURES = [
    "InscClaimAmtReimbursed",
    "DeductibleAmtPaid",
    *ANNUAL_COLUMNS,
    "admit_duration",
    "claim_duration",
]
MEASURE_NAMES = [
    "reimb",
    "deduct",
    "ip_annual_reimb",
    "ip_annual_deduct",
    "op_annual_reimb",
    "op_annual_deduct",
    "admit_duration",
    "claim_duration",
]


def claim_measures(spark: SparkSession, base_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Claims joined to their beneficiary with the eight claim measures used by the group features."""
    j = claims_with_benes(
        spark,
        base_dir,
        ["InscClaimAmtReimbursed", "DeductibleAmtPaid", "ClaimStartDt", "ClaimEndDt", "AdmissionDt", "DischargeDt", *extra],
        ANNUAL_COLUMNS,
    )
    return j.select(
        "ClaimID",
        "BeneID",
        *extra,
        "InscClaimAmtReimbursed",
        "DeductibleAmtPaid",
        *ANNUAL_COLUMNS,
        days_between("DischargeDt", "AdmissionDt").alias("admit_duration"),
        days_between("ClaimEndDt", "ClaimStartDt").alias("claim_duration"),
    )


def _group_sums(rows: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[sum0(m).cast("bigint").alias(f"{prefix}_{n}") for m, n in zip(MEASURES, MEASURE_NAMES)])


def agg_feats_beneficiary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each claim with the eight measures summed over all claims of its beneficiary."""
    m = claim_measures(spark, base_dir)
    sums = _group_sums(m, ["BeneID"], "bene")
    return m.select("ClaimID", "BeneID").join(sums, "BeneID").select("ClaimID", "BeneID", *[f"bene_{n}" for n in MEASURE_NAMES])


def agg_feats_physician(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each (claim, physician role) with the eight measures summed over claims naming that physician in that role."""
    m = claim_measures(spark, base_dir, PHYSICIAN_COLUMNS)
    lf = long_form(m, ["ClaimID", *MEASURES], PHYSICIAN_COLUMNS, "role", "physician", labels=PHYSICIAN_ROLES, keep_nulls=False)
    sums = _group_sums(lf, ["role", "physician"], "phys")
    return lf.select("ClaimID", "role", "physician").join(sums, ["role", "physician"]).select(
        "ClaimID", "role", "physician", *[f"phys_{n}" for n in MEASURE_NAMES]
    )


FEATURE_CODE_COLUMNS = ["ClmAdmitDiagnosisCode", "DiagnosisGroupCode", *DIAGNOSIS_COLUMNS, *PROCEDURE_COLUMNS[:3]]


def agg_feats_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each (claim, code column) with the eight measures summed over claims with the same code in that column."""
    m = claim_measures(spark, base_dir, FEATURE_CODE_COLUMNS)
    lf = long_form(m, ["ClaimID", *MEASURES], FEATURE_CODE_COLUMNS, "code_column", "code", keep_nulls=False)
    sums = _group_sums(lf, ["code_column", "code"], "code")
    return lf.select("ClaimID", "code_column", "code").join(sums, ["code_column", "code"]).select(
        "ClaimID", "code_column", "code", *[f"code_{n}" for n in MEASURE_NAMES]
    )


_MEASURE_SQL = f"""
SELECT c.ClaimID, c.BeneID, c.AttendingPhysician, c.OperatingPhysician, c.OtherPhysician,
  {", ".join(f"c.{x}" for x in FEATURE_CODE_COLUMNS)},
  c.InscClaimAmtReimbursed, c.DeductibleAmtPaid, {", ".join(f"b.{x}" for x in ANNUAL_COLUMNS)},
  CAST(c.DischargeDt - c.AdmissionDt AS INTEGER) AS admit_duration,
  CAST(c.ClaimEndDt - c.ClaimStartDt AS INTEGER) AS claim_duration
FROM ({STACKED_CLAIMS_SQL}) c JOIN ({BENES_SQL}) b ON c.BeneID = b.BeneID
"""


def _sums_sql(prefix: str) -> str:
    return ", ".join(f"CAST(coalesce(sum({m}), 0) AS BIGINT) AS {prefix}_{n}" for m, n in zip(MEASURES, MEASURE_NAMES))


AGG_FEATS_BENEFICIARY_SQL = f"""
WITH m AS ({_MEASURE_SQL}), s AS (SELECT BeneID, {_sums_sql("bene")} FROM m GROUP BY 1)
SELECT m.ClaimID, m.BeneID, {", ".join(f"s.bene_{n}" for n in MEASURE_NAMES)} FROM m JOIN s ON m.BeneID = s.BeneID
"""

_MEAS_COLS = ", ".join(MEASURES)
AGG_FEATS_PHYSICIAN_SQL = f"""
WITH m AS ({_MEASURE_SQL}),
l AS ({" UNION ALL ".join(f"SELECT ClaimID, '{r}' AS role, {p} AS physician, {_MEAS_COLS} FROM m WHERE {p} IS NOT NULL" for r, p in zip(PHYSICIAN_ROLES, PHYSICIAN_COLUMNS))}),
s AS (SELECT role, physician, {_sums_sql("phys")} FROM l GROUP BY 1, 2)
SELECT l.ClaimID, l.role, l.physician, {", ".join(f"s.phys_{n}" for n in MEASURE_NAMES)}
FROM l JOIN s ON l.role = s.role AND l.physician = s.physician
"""
AGG_FEATS_CODE_SQL = f"""
WITH m AS ({_MEASURE_SQL}),
l AS ({" UNION ALL ".join(f"SELECT ClaimID, '{c}' AS code_column, {c} AS code, {_MEAS_COLS} FROM m WHERE {c} IS NOT NULL" for c in FEATURE_CODE_COLUMNS)}),
s AS (SELECT code_column, code, {_sums_sql("code")} FROM l GROUP BY 1, 2)
SELECT l.ClaimID, l.code_column, l.code, {", ".join(f"s.code_{n}" for n in MEASURE_NAMES)}
FROM l JOIN s ON l.code_column = s.code_column AND l.code = s.code
"""
