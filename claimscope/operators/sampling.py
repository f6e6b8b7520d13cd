"""Deterministic sampling and splitting by a seeded hash of the row key.

``rand()`` gives different rows when a task is retried after an executor loss.
A seeded 64-bit hash of the key is fixed per row, so retries, reruns and other
engines agree.  Exact part sizes come from global ranks in hash order
(``row_ranks``), never from a single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.operators.ranking import row_ranks


def hash_key(cols: Sequence[str], seed: int) -> Column:
    """A seeded 64-bit hash of the key columns (stable across runs and retries)."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def hash_order(df: DataFrame, key: Sequence[str], seed: int, groups: Sequence[str] = (), rank_col="rank") -> DataFrame:
    """Rank rows 1..n (within ``groups``) in seeded hash order; ties broken by the key itself."""
    h = "_h"
    ranked = row_ranks(df.withColumn(h, hash_key(key, seed)), [h, *key], groups, rank_col)
    return ranked.drop(h)


def round_half_up_share(n: Column, num: int, den: int) -> Column:
    """round(n * num / den) with halves rounded up, in exact integer arithmetic."""
    return ((n.cast("bigint") * (2 * num) + den) / F.lit(2 * den)).cast("bigint")


def sample_rows(df: DataFrame, key: Sequence[str], n: int, seed: int) -> DataFrame:
    """``min(n, rows)`` rows without replacement, each row equally likely under the seeded hash."""
    h = "_h"
    return df.withColumn(h, hash_key(key, seed)).orderBy(h, *key).limit(int(n)).drop(h)


def first_rows(df: DataFrame, key: Sequence[str], n: Column, seed: int, groups: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows of each group in seeded hash order; smaller groups are kept whole.

    Rows are counted by the upper 16 bits of their hash. Buckets before the cut are
    kept as they are, and only the rows of the bucket at the cut are ranked. ``key``
    should be unique and ``groups`` not null.
    """
    rows = df.withColumn("_h", hash_key(key, seed)).withColumn("_bucket", F.shiftright("_h", 48))
    sizes = group_counts(rows, [*groups, "_bucket"], "_size")
    to_here = F.sum("_size").over(Window.partitionBy(*groups).orderBy("_bucket"))
    open_ = sizes.withColumn("_left", n - to_here + F.col("_size")).where("_left > 0")
    rows = rows.join(open_, [*groups, "_bucket"])
    at_cut = row_ranks(rows.where("_size > _left"), ["_h", *key], groups, "_rank").where("_rank <= _left")
    return rows.where("_size <= _left").select(*df.columns).unionByName(at_cut.select(*df.columns))


def group_counts(df: DataFrame, groups: Sequence[str], name: str = "_n") -> DataFrame:
    return df.groupBy(*groups).agg(F.count(F.lit(1)).alias(name))


def stratified_split(
    df: DataFrame, key: Sequence[str], strata: Sequence[str], train_num: int, train_den: int, seed: int
) -> DataFrame:
    """Add ``split`` = train/test with exactly round(share * class size) train rows per stratum."""
    ranked = hash_order(df, key, seed, strata, "_r")
    sizes = group_counts(df, strata)
    out = ranked.join(sizes, on=list(strata), how="inner")
    cut = round_half_up_share(F.col("_n"), train_num, train_den)
    return out.withColumn("split", F.when(F.col("_r") <= cut, "train").otherwise("test")).drop("_r", "_n")


def fold_assignment(df: DataFrame, key: Sequence[str], strata: Sequence[str], folds: int, seed: int) -> DataFrame:
    """Add ``fold`` 0..folds-1 dealt round-robin in hash order within each stratum (sizes differ by ≤ 1)."""
    ranked = hash_order(df, key, seed, strata, "_r")
    return ranked.withColumn("fold", ((F.col("_r") - 1) % folds).cast("int")).drop("_r")
