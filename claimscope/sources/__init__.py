"""Readers and writers for the claim tables."""

from claimscope.sources.tables import (
    BENEFICIARY_SCHEMA,
    DIAGNOSIS_CODE_SCHEMA,
    INPATIENT_SCHEMA,
    OUTPATIENT_SCHEMA,
    PROVIDER_LABEL_SCHEMA,
    SCORING_PROVIDER_SCHEMA,
    read_table,
)
from claimscope.sources.claims import (
    beneficiaries,
    claim_rows,
    labelled_providers,
)

__all__ = [
    "BENEFICIARY_SCHEMA",
    "DIAGNOSIS_CODE_SCHEMA",
    "INPATIENT_SCHEMA",
    "OUTPATIENT_SCHEMA",
    "PROVIDER_LABEL_SCHEMA",
    "SCORING_PROVIDER_SCHEMA",
    "read_table",
    "claim_rows",
    "beneficiaries",
    "labelled_providers",
]
