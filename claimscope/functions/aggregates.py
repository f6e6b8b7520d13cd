"""Aggregates with an explicit null policy.

Claims analyses mix two conventions: a lenient sum that ignores missing values
and is 0 for an all-missing group, and a strict sum that is missing as soon as
one contributing value is missing.  Distinct counts either ignore nulls or count
a missing value as one extra value.  Each policy is a plain aggregate expression
so Spark keeps the partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimscope.functions.columns import col_or

__all__ = ["sum0", "strict_sum", "n_distinct_null_as_value", "count_if"]


def sum0(c: str | Column) -> Column:
    """Sum ignoring nulls; 0 when every value is null."""
    return F.coalesce(F.sum(col_or(c)), F.lit(0))


def strict_sum(c: str | Column) -> Column:
    """Sum that is null when any contributing value is null."""
    x = col_or(c)
    return F.when(F.count(x) == F.count(F.lit(1)), F.sum(x))


def n_distinct_null_as_value(c: str | Column) -> Column:
    """Distinct values where a missing value counts as one more value."""
    x = col_or(c)
    return (F.count_distinct(x) + F.max(F.when(x.isNull(), 1).otherwise(0))).cast("bigint")


def count_if(cond: Column) -> Column:
    """Rows where the condition holds (as bigint)."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
