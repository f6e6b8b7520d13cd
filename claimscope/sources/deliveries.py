"""Delivered claim files: reading their lines into typed rows, and applying them to the stored claims.

A delivery is a table of raw CSV lines. Files differ in their columns and column
order, so cells are found by each file's own header. Dates and amounts that can't
be used become null and are counted, and such rows never change a stored claim.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.session import work_dir
from claimscope.sources.tables import INPATIENT_SCHEMA, read_table

#: A cell with the comma before it: quoted (a doubled quote stands for one) or plain.
CELL = r',(\s*+"(?:[^"]++|"")*+"\s*+(?=,|$)|[^,]*+)'
WHITE_SPACE = " \t\r\n\f\x0b"
MISSING = ["", "NA"]
AMOUNT = r"^-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)$"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
#: Stored claims always have these.
REQUIRED = ["BeneID", "ClaimID", "Provider", "InscClaimAmtReimbursed", "ClaimStartDt", "ClaimEndDt", "AdmissionDt", "DischargeDt"]


def _trim(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITE_SPACE))


def cells(line: Column) -> Column:
    """The trimmed cells of a CSV line, without their quotes; missing ones are null."""

    def value(cell: Column) -> Column:
        quoted = (F.length(cell) > 1) & cell.startswith('"') & cell.endswith('"')
        inner = F.replace(cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, _trim(inner)).otherwise(cell)

    found = F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL), F.lit(1)), _trim)
    return F.transform(F.transform(found, value), lambda v: F.when(~v.isin(MISSING), v))


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.DateType):
        return F.when(text.rlike(DATE), text.try_cast("date"))
    if isinstance(kind, T.LongType):
        return F.when(text.rlike(AMOUNT), F.replace(text, F.lit(","), F.lit("")).try_cast("bigint"))
    return text


def delivered_cells(lines: DataFrame, headers: bool = False) -> DataFrame:
    """``line_id, file_id, names, cells`` of each delivered line, or ``file, head_id, names`` of each file's header.

    ``lines`` has ``line_id``, ``file_id`` and ``line``; the first line of a file is
    its header. Blank lines give no row.
    """
    header = lines.groupBy(F.col("file_id").alias("file")).agg(F.min(F.struct("line_id", "line")).alias("head"))
    header = header.select("file", F.col("head.line_id").alias("head_id"), cells(F.col("head.line")).alias("names"))
    if headers:
        return header
    rows = lines.filter(_trim(F.col("line")) != "").join(header, F.col("file_id").eqNullSafe(F.col("file"))).filter("line_id <> head_id")
    return rows.select("line_id", "file_id", "names", cells(F.col("line")).alias("cells"))


def typed_rows(lines: DataFrame) -> DataFrame:
    """One row per delivered line with the columns of the claim table, ``bad_values`` and ``delivered``.

    ``delivered`` lists the columns that the line's file has.
    """
    rows = delivered_cells(lines)
    fields = INPATIENT_SCHEMA.fields
    place = {f.name: F.array_position("names", f.name) for f in fields}
    rows = rows.select("line_id", "file_id", "names", *[F.get("cells", (place[f.name] - 1).cast("int")).alias(f.name) for f in fields])
    bad = [(F.col(f.name).isNotNull() & _typed(F.col(f.name), f.dataType).isNull()).cast("int") for f in fields if not isinstance(f.dataType, T.StringType)]
    return rows.select(
        "line_id", "file_id", *[_typed(F.col(f.name), f.dataType).alias(f.name) for f in fields], sum(bad[1:], bad[0]).alias("bad_values"), F.col("names").alias("delivered")
    )


def scan_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivered claim files as typed rows, with the number of unusable values in each."""
    return typed_rows(read_table(spark, base_dir, "claim_delivery")).drop("delivered")


def usable_row() -> Column:
    """Whether a typed row can change stored claims: no unusable value, and all that stored claims always have."""
    return reduce(and_, [F.col(c).isNotNull() for c in REQUIRED], F.col("bad_values") == 0)


def refreshed(stored: DataFrame, usable: DataFrame) -> DataFrame:
    """Stored claims after the delivered rows, applied by ``line_id``; ``change`` is added, replaced or kept.

    A column takes the value of the last row whose file has that column, so each
    claim needs one aggregate and no row-by-row replay.
    """
    names = INPATIENT_SCHEMA.fieldNames()
    last = [F.max(F.when(F.array_contains("delivered", c), F.struct("line_id", F.col(c).alias("value")))).alias(f"new_{c}") for c in names]
    news = usable.groupBy(F.col("ClaimID").alias("claim")).agg(*last)
    both = stored.distinct().withColumn("stored", F.lit(True)).join(news, F.col("ClaimID") == F.col("claim"), "full")
    change = F.when(F.col("stored").isNull(), "added").when(F.col("claim").isNotNull(), "replaced").otherwise("kept")
    return both.select(*[F.when(F.col(f"new_{c}").isNotNull(), F.col(f"new_{c}.value")).otherwise(F.col(c)).alias(c) for c in names], change.alias("change"))


def claims_refresh(spark: SparkSession, base_dir: str, path: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Apply the delivery to the inpatient claims; write the refreshed table and the unusable rows.

    Both go to new folders under the checkpoint folder unless paths are given.
    """
    rows = typed_rows(read_table(spark, base_dir, "claim_delivery"))
    rows.filter(~usable_row()).write.parquet(quarantine or work_dir(spark, "quarantined-claims"))
    path = path or work_dir(spark, "refreshed-claims")
    refreshed(read_table(spark, base_dir, "inpatient_claims"), rows.filter(usable_row())).write.parquet(path)
    return spark.read.parquet(path)
