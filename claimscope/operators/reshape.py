"""Wide-to-long reshaping of repeated columns and dummy encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def long_form(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name_col: str = "column",
    value_col: str = "value",
    labels: Sequence | None = None,
    keep_nulls: bool = True,
    cast: str | None = None,
) -> DataFrame:
    """One row per input row and listed column: ids, the column's label, its value.

    ``labels`` replace column names in ``name_col`` (for example positions 1..10
    or role names).  Missing values are kept unless ``keep_nulls`` is false.
    The reshape is a single ``explode`` inside the scan stage, no shuffle.
    """
    labels = list(labels) if labels is not None else list(columns)
    entries = [
        F.struct(F.lit(lab).alias(name_col), (F.col(c).cast(cast) if cast else F.col(c)).alias(value_col))
        for lab, c in zip(labels, columns)
    ]
    out = df.select(*ids, F.explode(F.array(*entries)).alias("_e")).select(
        *ids, F.col(f"_e.{name_col}").alias(name_col), F.col(f"_e.{value_col}").alias(value_col)
    )
    return out if keep_nulls else out.where(F.col(value_col).isNotNull())


def dummies(column: str | Column, levels: Sequence, prefix: str) -> list[Column]:
    """0/1 indicator columns ``prefix_level`` for each given level (pass levels[1:] to drop the first)."""
    c = F.col(column) if isinstance(column, str) else column
    return [F.when(c == F.lit(lv), 1).otherwise(0).cast("int").alias(f"{prefix}_{lv}") for lv in levels]
