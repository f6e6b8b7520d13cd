"""Shared fragments of the reference SQL (DuckDB dialect) used to check the jobs.

Each job module keeps its full reference query as a ``*_SQL`` constant next to
the job.  The fragments below define the de-duplicated inputs the jobs share,
over views named like the input tables.
"""

from claimscope.sources.tables import DIAGNOSIS_COLUMNS, PROCEDURE_COLUMNS

_IP_ONLY = ["AdmissionDt", "DischargeDt", "DiagnosisGroupCode"]
_ALL = (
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


def _op_select() -> str:
    out = []
    for c in _ALL:
        if c in ("AdmissionDt", "DischargeDt"):
            out.append(f"CAST(NULL AS DATE) AS {c}")
        elif c == "DiagnosisGroupCode":
            out.append(f"CAST(NULL AS VARCHAR) AS {c}")
        else:
            out.append(c)
    return ", ".join(out)


# Both claim tables stacked, copies collapsed, with the inpatient flag.
STACKED_CLAIMS_SQL = (
    f"SELECT {', '.join(_ALL)}, 1 AS admitted FROM inpatient_claims "
    f"UNION SELECT {_op_select()}, 0 AS admitted FROM outpatient_claims"
)
# One row per beneficiary.
BENES_SQL = "SELECT DISTINCT * FROM beneficiaries"
# Inpatient claims with copies collapsed.
INPATIENT_SQL = "SELECT DISTINCT * FROM inpatient_claims"
