"""Global running sums and row ranks without gathering rows into one task.

A window ordered over a whole table (``Window.orderBy`` with no partition) sends
every row through a single task.  Here the rows are range-partitioned on the
(group, order) key instead, each partition computes its local running sums, a
small table of per-partition totals gives every partition its starting offset,
and the offsets are joined back.  Work stays spread over all partitions and the
only per-key state is one row per (partition, group).

``running_sums`` is the building block of ranks (a running count over a unique
order), exact quantiles (a running count of value frequencies), ROC and PR
curves (running positives and negatives by descending score) and surrogate ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.session import checkpoint_root


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_sums(
    df: DataFrame,
    order: Sequence[str | Column],
    sums: Sequence[str],
    groups: Sequence[str] = (),
    prefix: str = "cum_",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running sums ``prefix + c`` of each column in ``sums``.

    Rows are ordered by ``order`` within each combination of ``groups`` (null
    group values form their own group).  The order should be unique within a
    group; rows that tie on it receive running sums in an arbitrary order.
    """
    groups = list(groups)
    order_cols = [_as_col(c) for c in order]
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *[_as_col(g) for g in groups], *order_cols).withColumn(
        "_pid", F.spark_partition_id()
    )
    inside = Window.partitionBy("_pid", *groups).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.select("*", *[F.sum(c).over(inside).alias(f"_loc_{c}") for c in sums])
    # The range bounds come from a sample of rows whose order after a shuffle is
    # not fixed, so two evaluations of ``ranged`` (or a retried task) can assign
    # rows to different partitions.  A reliable checkpoint fixes the assignment
    # once; the per-partition totals and the local sums then agree.
    checkpoint_root(df.sparkSession)
    local = local.checkpoint(eager=True)

    totals = local.groupBy("_pid", *groups).agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums])
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_pid").alias("_opid"),
        *[F.col(g).alias(f"_og_{g}") for g in groups],
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
    )
    cond = F.col("_pid") == F.col("_opid")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_og_{g}"))
    joined = local.join(offsets, cond, "inner")
    out_cols = [c for c in df.columns] + [
        (F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"{prefix}{c}") for c in sums
    ]
    return joined.select(*out_cols)


def row_ranks(
    df: DataFrame,
    order: Sequence[str | Column],
    groups: Sequence[str] = (),
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within ``groups`` following ``order`` (make the order unique)."""
    one = "_one"
    ranked = running_sums(df.withColumn(one, F.lit(1).cast("bigint")), order, [one], groups, "cum", num_partitions)
    return ranked.withColumnRenamed(f"cum{one}", rank_col).drop(one)
