"""Density curves of measures with many distinct values.

Summing a kernel over every value at every point of a curve costs values times points. Here
the values are first shared out between the two nearest of many evenly spaced bins, and the
kernel is summed over the bins near each point. The number of bins follows from the
bandwidth, so however many claims there are, a curve costs a few thousand bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.functions.columns import days_between
from claimscope.operators.stats import exact_quantiles, normal_pdf
from claimscope.session import checkpoint_root
from claimscope.sources.claims import claim_rows, labelled_providers

POINTS = 512
#: Bins in a bandwidth, which keeps the error near 0.2%, and bandwidths beyond which the kernel counts as 0.
BINS, REACH = 8, 6


def bandwidths(values: DataFrame, group: str) -> DataFrame:
    """``measure, <group>, n, bandwidth`` by Silverman's rule for ``measure, <group>, value``; groups without spread have no row."""
    keys = ["measure", group]
    quartiles = exact_quantiles(values, keys, "value", [0.25, 0.75], ["q1", "q3"]).select(*keys, (F.col("q3") - F.col("q1")).alias("r"))
    spread = values.groupBy(*keys).agg(F.count("value").alias("n"), F.stddev_samp("value").alias("s")).where("n > 1 and s > 0")
    width = F.when(F.col("r") > 0, F.least("s", F.col("r") / 1.34)).otherwise(F.col("s"))
    return spread.join(quartiles, keys).select(*keys, "n", (0.9 * width * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("bandwidth"))


def densities(values: DataFrame, group: str, points: int = POINTS) -> DataFrame:
    """``measure, <group>, point, x, bandwidth, density`` for rows of ``measure, <group>, value``; null values don't count.

    All curves of a measure have the same points, from its least to its greatest value.
    """
    keys = ["measure", group]
    checkpoint_root(values.sparkSession)
    values = values.where("value is not null").select(*keys, F.col("value").cast("double").alias("value")).checkpoint()
    ends = values.groupBy("measure").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    curves = bandwidths(values, group).join(ends, "measure").checkpoint()

    # each value is shared out between the bins on both sides of it
    place = (F.col("value") - F.col("low")) / F.col("bandwidth") * BINS
    near = values.join(F.broadcast(curves), keys).select(*keys, F.floor(place).alias("bin"), (place - F.floor(place)).alias("beyond"))
    sums = near.groupBy(*keys, "bin").agg(F.sum(1 - F.col("beyond")).alias("here"), F.sum("beyond").alias("next"))
    both = F.inline(F.array(F.struct(F.col("bin"), F.col("here").alias("weight")), F.struct((F.col("bin") + 1).alias("bin"), F.col("next").alias("weight"))))
    bins = sums.select(*keys, both).groupBy(*keys, "bin").agg(F.sum("weight").alias("weight"))

    step = (F.col("high") - F.col("low")) / (points - 1)
    at = F.col("bin") * F.col("bandwidth") / BINS  # from the lowest value
    first = F.greatest(F.lit(0), F.ceil((at - REACH * F.col("bandwidth")) / step)).cast("int")
    last = F.least(F.lit(points - 1), F.floor((at + REACH * F.col("bandwidth")) / step)).cast("int")
    reached = F.when(first <= last, F.sequence(first, last))
    close = bins.join(F.broadcast(curves), keys).select("*", at.alias("at"), F.explode(reached).alias("point"))
    kernel = normal_pdf((F.col("point") * step - F.col("at")) / F.col("bandwidth")) / F.col("bandwidth")
    found = close.groupBy(*keys, "point").agg(F.sum(F.col("weight") * kernel / F.col("n")).alias("density"))
    grid = curves.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.when(F.col("point") == points - 1, F.col("high")).otherwise(F.col("low") + F.col("point") * step).alias("x")
    return grid.join(found, [*keys, "point"], "left").select(*keys, "point", x, "bandwidth", F.coalesce("density", F.lit(0.0)).alias("density"))


def claim_densities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density curves of reimbursement, claim length and hospital stay of inpatient claims, by fraud label of the provider."""
    dates = ["ClaimStartDt", "ClaimEndDt", "AdmissionDt", "DischargeDt"]
    claims = claim_rows(spark, base_dir, ["ClaimID", "Provider", "InscClaimAmtReimbursed", *dates], outpatient=False)
    claims = claims.join(labelled_providers(spark, base_dir).select("Provider", "PotentialFraud"), "Provider")
    measures = {
        "InscClaimAmtReimbursed": F.col("InscClaimAmtReimbursed"),
        "ClaimDuration": days_between("ClaimEndDt", "ClaimStartDt"),
        "InhospitalDuration": days_between("DischargeDt", "AdmissionDt"),
    }
    rows = F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, value in measures.items()]))
    return densities(claims.select("PotentialFraud", rows), "PotentialFraud")
