"""Declared schemas of the input tables and typed readers.

Schemas are never inferred: every reader applies a declared ``StructType`` so a
scan reads only the columns a plan uses and a stray file cannot change types.
CSV deliveries are read as text, null tokens are blanked and each column is
converted with ``try_cast`` (a bad value becomes null instead of failing the job).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.session import table_path

S, D, L, I = T.StringType(), T.DateType(), T.LongType(), T.IntegerType()

# Repeated code columns of a claim, in delivery order.
DIAGNOSIS_COLUMNS = [f"ClmDiagnosisCode_{i}" for i in range(1, 11)]
PROCEDURE_COLUMNS = [f"ClmProcedureCode_{i}" for i in range(1, 7)]
PHYSICIAN_COLUMNS = ["AttendingPhysician", "OperatingPhysician", "OtherPhysician"]
# Physician role names used in long-form outputs, in the order of PHYSICIAN_COLUMNS.
PHYSICIAN_ROLES = ["attending", "operating", "other"]

# The eleven chronic-condition columns of a beneficiary (1 = has, 2 = has not).
CHRONIC_COLUMNS = [
    "ChronicCond_Alzheimer",
    "ChronicCond_Heartfailure",
    "ChronicCond_KidneyDisease",
    "ChronicCond_Cancer",
    "ChronicCond_ObstrPulmonary",
    "ChronicCond_Depression",
    "ChronicCond_Diabetes",
    "ChronicCond_IschemicHeart",
    "ChronicCond_Osteoporasis",
    "ChronicCond_stroke",
    "ChronicCond_rheumatoidarthritis",
]
ANNUAL_COLUMNS = [
    "IPAnnualReimbursementAmt",
    "IPAnnualDeductibleAmt",
    "OPAnnualReimbursementAmt",
    "OPAnnualDeductibleAmt",
]


def _schema(fields: Iterable[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_CLAIM_HEAD = [
    ("BeneID", S),
    ("ClaimID", S),
    ("ClaimStartDt", D),
    ("ClaimEndDt", D),
    ("Provider", S),
    ("InscClaimAmtReimbursed", L),
    ("AttendingPhysician", S),
    ("OperatingPhysician", S),
    ("OtherPhysician", S),
]
_CODES = [(c, S) for c in DIAGNOSIS_COLUMNS + PROCEDURE_COLUMNS]

INPATIENT_SCHEMA = _schema(
    _CLAIM_HEAD
    + [
        ("AdmissionDt", D),
        ("ClmAdmitDiagnosisCode", S),
        ("DeductibleAmtPaid", L),
        ("DischargeDt", D),
        ("DiagnosisGroupCode", S),
    ]
    + _CODES
)
OUTPATIENT_SCHEMA = _schema(_CLAIM_HEAD + [("ClmAdmitDiagnosisCode", S), ("DeductibleAmtPaid", L)] + _CODES)
BENEFICIARY_SCHEMA = _schema(
    [
        ("BeneID", S),
        ("DOB", D),
        ("DOD", D),
        ("Gender", I),
        ("Race", I),
        ("RenalDiseaseIndicator", S),
        ("State", I),
        ("County", I),
        ("NoOfMonths_PartACov", I),
        ("NoOfMonths_PartBCov", I),
    ]
    + [(c, I) for c in CHRONIC_COLUMNS]
    + [(c, L) for c in ANNUAL_COLUMNS]
)
PROVIDER_LABEL_SCHEMA = _schema([("Provider", S), ("PotentialFraud", S)])
SCORING_PROVIDER_SCHEMA = _schema([("Provider", S)])
DIAGNOSIS_CODE_SCHEMA = _schema(
    [
        ("DIAGNOSIS_CODE", S),
        ("LONG_DESCRIPTION", S),
        ("SHORT_DESCRIPTION", S),
        ("GROUP_L3_CODE", S),
        ("GROUP_L1_NAME", S),
    ]
)

CLAIM_DELIVERY_SCHEMA = _schema([("line_id", L), ("file_id", L), ("line", S)])

SCHEMAS: dict[str, T.StructType] = {
    "claim_delivery": CLAIM_DELIVERY_SCHEMA,
    "inpatient_claims": INPATIENT_SCHEMA,
    "outpatient_claims": OUTPATIENT_SCHEMA,
    "beneficiaries": BENEFICIARY_SCHEMA,
    "provider_labels": PROVIDER_LABEL_SCHEMA,
    "scoring_providers": SCORING_PROVIDER_SCHEMA,
    "diagnosis_codes": DIAGNOSIS_CODE_SCHEMA,
}

# Column order of the stacked claim table: every inpatient column plus the type flag.
CLAIM_COLUMNS = (
    [
        "ClaimID",
        "BeneID",
        "Provider",
        "ClaimStartDt",
        "ClaimEndDt",
        "InscClaimAmtReimbursed",
        "DeductibleAmtPaid",
        "AttendingPhysician",
        "OperatingPhysician",
        "OtherPhysician",
        "AdmissionDt",
        "DischargeDt",
        "ClmAdmitDiagnosisCode",
        "DiagnosisGroupCode",
    ]
    + DIAGNOSIS_COLUMNS
    + PROCEDURE_COLUMNS
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named parquet table of ``base_dir`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


# Tokens read as missing in delivered CSV text (blank and the usual NA spellings).
NULL_TOKENS = ["", "NA", "N/A", "NaN", "nan", "NULL", "null", "None"]


def typed_schema(
    columns: Iterable[str], default: T.DataType, overrides: Mapping[str, T.DataType] | None = None
) -> T.StructType:
    """A schema from a default type plus per-column overrides."""
    overrides = dict(overrides or {})
    return _schema((c, overrides.get(c, default)) for c in columns)


def _lenient(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.DateType):
        return F.try_to_date(col, "yyyy-MM-dd")
    return col.try_cast(dtype)


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_tokens: Iterable[str] = NULL_TOKENS,
    complete_cases: bool = False,
) -> DataFrame:
    """Read a headered CSV as text, blank null tokens and convert each column leniently.

    Columns are found by their header, in any order; others are left out, and a
    missing one is an error. All files under ``path`` share one header.
    ``complete_cases`` drops every row with a missing value after conversion.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("enforceSchema", False).option("nullValue", "\u0000").csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    tokens = list(null_tokens)
    out = raw.select(
        *[
            _lenient(F.when(~F.trim(F.col(f.name)).isin(tokens), F.col(f.name)), f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
    return out.na.drop("any") if complete_cases else out
