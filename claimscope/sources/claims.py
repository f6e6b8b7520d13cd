"""The stacked claim table and the de-duplicated dimension tables.

Claims arrive in two tables (inpatient and outpatient) and some rows are
delivered twice as exact copies.  ``claim_rows`` projects the columns a job
needs from each table (missing columns become typed nulls), tags the claim type
(``admitted`` = 1 for inpatient) and removes copies with one ``distinct``.

Because a copy repeats every column, ``distinct`` over a projection that keeps
``ClaimID`` yields exactly one row per claim, and it lets the parquet scans read
only the projected columns.  The de-duplication is a hash aggregate with a
map-side partial step, shuffled on the full projected row, so a provider that
holds a large share of the claims does not concentrate in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.sources.tables import (
    CLAIM_COLUMNS,
    INPATIENT_SCHEMA,
    OUTPATIENT_SCHEMA,
    read_table,
)

_TYPES = {f.name: f.dataType for f in INPATIENT_SCHEMA.fields}
_OUT_COLUMNS = set(OUTPATIENT_SCHEMA.fieldNames())


def _project(df: DataFrame, columns: Sequence[str], present: set[str], admitted: int) -> DataFrame:
    cols = []
    for c in columns:
        if c == "admitted":
            cols.append(F.lit(admitted).cast("int").alias("admitted"))
        elif c in present:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast(_TYPES[c]).alias(c))
    return df.select(*cols)


def claim_rows(
    spark: SparkSession,
    base_dir: str,
    columns: Sequence[str] | None = None,
    inpatient: bool = True,
    outpatient: bool = True,
    dedupe: bool = True,
) -> DataFrame:
    """One row per claim over the chosen claim tables, with ``admitted`` as the type flag.

    ``columns`` defaults to every claim column; ``ClaimID`` is always kept so
    copies collapse to one row.  ``dedupe=False`` keeps the rows as delivered.
    """
    wanted = list(columns) if columns is not None else CLAIM_COLUMNS + ["admitted"]
    if "ClaimID" not in wanted:
        wanted = ["ClaimID"] + wanted
    parts = []
    if inpatient:
        parts.append(_project(read_table(spark, base_dir, "inpatient_claims"), wanted, set(_TYPES), 1))
    if outpatient:
        parts.append(_project(read_table(spark, base_dir, "outpatient_claims"), wanted, _OUT_COLUMNS, 0))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct() if dedupe else out


def delivered_claims(spark: SparkSession, base_dir: str) -> int:
    """How many claim rows both tables hold, copies included; only file footers are read."""
    return sum(read_table(spark, base_dir, name).count() for name in ("inpatient_claims", "outpatient_claims"))


def dealt_claims(spark: SparkSession, base_dir: str, columns: Sequence[str]) -> DataFrame:
    """``claim_rows`` dealt out by beneficiary before copies are removed, so a join on BeneID needs no further shuffle."""
    return claim_rows(spark, base_dir, columns, dedupe=False).repartition("BeneID").distinct()


def beneficiaries(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per BeneID (delivered copies collapse), projected to ``columns``."""
    df = read_table(spark, base_dir, "beneficiaries")
    if columns is not None:
        cols = list(columns)
        if "BeneID" not in cols:
            cols = ["BeneID"] + cols
        df = df.select(*cols)
    return df.distinct()


def labelled_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider labels (one row per provider) with ``label`` = 1 for fraud, 0 otherwise."""
    return read_table(spark, base_dir, "provider_labels").select(
        "Provider",
        "PotentialFraud",
        F.when(F.col("PotentialFraud") == "Yes", 1).otherwise(0).cast("int").alias("label"),
    )
