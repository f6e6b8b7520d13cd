"""What delivered claim files hold: the types that their columns could have, and profiles that grow file by file."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.functions.columns import days_between
from claimscope.session import work_dir
from claimscope.sources.claims import labelled_providers
from claimscope.sources.deliveries import DATE, delivered_cells, typed_rows
from claimscope.sources.tables import read_table

# --------------------------------------------------------------------------- types of columns
WHOLE = r"-?(0|[1-9][0-9]*|[1-9][0-9]{0,2}(,[0-9]{3})+)"
#: Narrowest first; a number with a needless leading zero would lose it, so it is none.
TYPES = ["bigint", "double", "date", "string"]
#: Misfits are written for types that at least this share of a column's cells fits.
MOSTLY = 0.9


def fits(cell: Column) -> dict[str, Column]:
    """For each type whether a cell is of it."""
    number = F.replace(cell, F.lit(","), F.lit(""))
    tests = {
        "bigint": cell.rlike(f"^{WHOLE}$") & number.try_cast("bigint").isNotNull(),
        "double": cell.rlike(rf"^{WHOLE}(\.[0-9]+)?$"),
        "date": cell.rlike(DATE) & cell.try_cast("date").isNotNull(),
        "string": F.lit(True),
    }
    return {name: F.coalesce(test, F.lit(False)) for name, test in tests.items()}


def _named_cells(lines: DataFrame) -> DataFrame:
    """``line_id, column_name, cell`` for every cell below a name; a name that a header repeats counts where it stands first."""
    rows = delivered_cells(lines).select("line_id", "names", "cells", F.posexplode("names").alias("at", "column_name"))
    first = rows.where(F.array_position("names", F.col("column_name")) == F.col("at") + 1)
    return first.select("line_id", "column_name", F.get("cells", F.col("at")).alias("cell")).where("cell is not null")


def column_types(lines: DataFrame, misfits_path: str) -> DataFrame:
    """``column_name, type, cells, misfits, first_misfit, chosen`` for the columns of all headers.

    ``misfits_path`` gets the cells (``column_name, type, line_id, cell``) that keep a column
    from a type which nearly all of its cells have.
    """
    cells = _named_cells(lines)
    tests = fits(F.col("cell"))
    counts = [F.struct(F.count(F.when(~test, 1)).alias("misfits"), F.min(F.when(~test, F.col("line_id"))).alias("first_misfit"), F.lit(name).alias("type")) for name, test in tests.items()]
    sums = cells.groupBy("column_name").agg(F.count("cell").alias("cells"), *[c.alias(name) for c, name in zip(counts, TYPES)])
    names = delivered_cells(lines, headers=True).select(F.explode("names").alias("column_name")).where("column_name is not null").distinct()
    # the first type without misfits; a column without cells is a string
    chosen = F.when(F.col("cells") > 0, F.coalesce(*[F.when(F.col(f"{t}.misfits") == 0, t) for t in TYPES])).otherwise("string")
    known = names.join(sums, "column_name", "left").withColumn("narrowest", chosen)
    each = F.inline(F.array(*[F.struct(F.lit(t).alias("type"), F.coalesce(f"{t}.misfits", F.lit(0)).alias("misfits"), F.col(f"{t}.first_misfit").alias("first_misfit")) for t in TYPES]))
    table = known.select("column_name", F.coalesce("cells", F.lit(0)).alias("cells"), "narrowest", each)
    table = table.select("column_name", "type", "cells", "misfits", "first_misfit", (F.col("type") == F.col("narrowest")).alias("chosen"))
    path = work_dir(lines.sparkSession, "column-types")
    table.write.parquet(path)
    table = lines.sparkSession.read.schema(table.schema).parquet(path)

    nearly = table.where((F.col("misfits") > 0) & (F.col("misfits") <= (1 - MOSTLY) * F.col("cells") + 1e-9)).select("column_name", "type")
    wrong = F.explode(F.array_compact(F.array(*[F.when(~test, name) for name, test in tests.items()]))).alias("type")
    cells.select("column_name", wrong, "line_id", "cell").join(F.broadcast(nearly), ["column_name", "type"]).write.parquet(misfits_path)
    return table


def infer_types(spark: SparkSession, base_dir: str, misfits_path: str | None = None) -> DataFrame:
    """The narrowest type of each delivered column, and the first line that prevents each narrower one.

    The misfits go to a new folder under the checkpoint folder unless a path is given.
    """
    return column_types(read_table(spark, base_dir, "claim_delivery"), misfits_path or work_dir(spark, "type-misfits"))


# --------------------------------------------------------------------------- profiles of measures
#: Size of a quantile sketch: ranks are off by about 0.2% of the values, in at most 40 KB.
SKETCH_SIZE = 1600
PROBS = [p / 100 for p in range(1, 100)]


class DeliveryProfile:
    """Summaries of delivered files under ``path``; each file is read once, when it arrives."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.schema = "file_id bigint, measure string, PotentialFraud string, n bigint, missing bigint, min bigint, max bigint, sketch binary"

    def add(self, lines: DataFrame, labels: DataFrame, first: bool = False) -> None:
        """Summarise the files among ``lines`` that aren't known yet (all, if these are the ``first``)."""
        if not first:
            lines = lines.join(F.broadcast(self.summaries().select("file_id").distinct()), "file_id", "left_anti")
        rows = typed_rows(lines).join(labels.select("Provider", "PotentialFraud"), "Provider")
        measures = {
            "InscClaimAmtReimbursed": F.col("InscClaimAmtReimbursed"),
            "DeductibleAmtPaid": F.col("DeductibleAmtPaid"),
            "ClaimDuration": days_between("ClaimEndDt", "ClaimStartDt"),
            "InhospitalDuration": days_between("DischargeDt", "AdmissionDt"),
        }
        values = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), v.cast("bigint").alias("value")) for m, v in measures.items()]))
        found = rows.select("file_id", "PotentialFraud", values).groupBy("file_id", "measure", "PotentialFraud").agg(
            F.count("value").alias("n"),
            F.count(F.when(F.col("value").isNull(), 1)).alias("missing"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.call_function("kll_sketch_agg_bigint", F.col("value"), F.lit(SKETCH_SIZE)).alias("sketch"),
        )
        found.write.mode("append").parquet(self.path)

    def summaries(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def profile(self) -> DataFrame:
        """``measure, PotentialFraud, n, missing, min, max, quantiles`` over all files, from their summaries alone."""
        merged = F.call_function("kll_merge_agg_bigint", F.when(F.col("n") > 0, F.col("sketch"))).alias("sketch")
        sums = self.summaries().groupBy("measure", "PotentialFraud").agg(F.sum("n").alias("n"), F.sum("missing").alias("missing"), F.min("min").alias("min"), F.max("max").alias("max"), merged)
        normal = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(NormalDist().inv_cdf(p)).alias("z")) for p in PROBS])
        values = F.call_function("kll_sketch_get_quantile_bigint", F.col("sketch"), F.array(*map(F.lit, PROBS)))
        points = F.zip_with(normal, values, lambda a, v: F.struct(a["p"].alias("p"), a["z"].alias("z"), v.alias("value")))
        return sums.select("measure", "PotentialFraud", "n", "missing", "min", "max", F.when(F.col("n") > 0, points).alias("quantiles"))


def delivery_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot and QQ figures of delivered claims by fraud label, from one stored summary for each file."""
    known = DeliveryProfile(spark, work_dir(spark, "delivery-summaries"))
    known.add(read_table(spark, base_dir, "claim_delivery"), labelled_providers(spark, base_dir), first=True)
    return known.profile()
