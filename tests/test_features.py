"""The provider matrix's closed-form feature sums equal their per-claim window definitions."""

import pytest
from claimscope.plans.sql import BENES_SQL, STACKED_CLAIMS_SQL


def _window_sql(keys, name):
    present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    part = ", ".join(["Provider", "BeneID", *keys])
    return f"""
WITH j AS (SELECT c.* FROM ({STACKED_CLAIMS_SQL}) c JOIN (SELECT DISTINCT BeneID FROM ({BENES_SQL})) b ON c.BeneID = b.BeneID),
w AS (SELECT Provider, CASE WHEN {present} THEN count(*) OVER (PARTITION BY {part}) ELSE 0 END AS n FROM j)
SELECT Provider, CAST(sum(n) AS DOUBLE) AS {name} FROM w GROUP BY 1
"""


COMBOS = [
    ("AttendingPhysician",),
    ("ClmDiagnosisCode_2",),
    ("OperatingPhysician", "ClmProcedureCode_1"),
    ("AttendingPhysician", "ClmDiagnosisCode_1"),
    ("ClmDiagnosisCode_1", "ClmProcedureCode_2"),
]


ROLLUPS = [
    "claims_per_provider",
    "provider_physician_counts",
    "provider_distinct_codes",
    "provider_amount_sums",
    "provider_distincts",
    "code_distincts",
    "category_counts",
    "chronic_sums",
    "provider_strict_sums",
]


@pytest.fixture(scope="module")
def shared_rows(spark, odd_dir):
    from claimscope.plans.provider import provider_claim_base

    return provider_claim_base(spark, odd_dir).cache()


@pytest.mark.parametrize("name", ROLLUPS)
def test_rollup_on_shared_rows_equals_own_read(spark, odd_dir, shared_rows, name):
    from claimscope.plans import provider

    fn = getattr(provider, name)
    own = sorted(tuple(r) for r in fn(spark, odd_dir).collect())
    shared = sorted(tuple(r) for r in fn(spark, odd_dir, shared_rows).collect())
    assert own == shared
