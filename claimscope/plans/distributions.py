"""Distribution profiles behind the exploratory plots: summaries, histograms, density, Benford, correlation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.functions import NUMBER_PATTERN, days_between
from claimscope.operators.reshape import long_form
from claimscope.operators.stats import exact_quantiles, fixed_bins, normal_pdf
from claimscope.plans.beneficiary import BENE_AGES_SQL, bene_ages
from claimscope.plans.sql import BENES_SQL, STACKED_CLAIMS_SQL
from claimscope.sources.claims import beneficiaries, claim_rows, labelled_providers
from claimscope.sources.tables import SCHEMAS, read_table


def _labelled_claims(spark: SparkSession, base_dir: str, cols, inpatient=True, outpatient=True) -> DataFrame:
    c = claim_rows(spark, base_dir, ["ClaimID", "Provider", *cols], inpatient=inpatient, outpatient=outpatient)
    labels = labelled_providers(spark, base_dir).select("Provider", "PotentialFraud")
    return c.join(labels, "Provider")


_LABELLED_SQL = f"""
SELECT c.*, l.PotentialFraud FROM ({STACKED_CLAIMS_SQL}) c JOIN provider_labels l ON c.Provider = l.Provider
"""


def amount_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, quartiles, median, mean and max of reimbursement by claim type and fraud label."""
    c = _labelled_claims(spark, base_dir, ["InscClaimAmtReimbursed", "admitted"])
    keys = ["admitted", "PotentialFraud"]
    q = exact_quantiles(c, keys, "InscClaimAmtReimbursed", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    simple = c.groupBy(*keys).agg(
        F.min("InscClaimAmtReimbursed").alias("min"),
        F.avg("InscClaimAmtReimbursed").alias("mean"),
        F.max("InscClaimAmtReimbursed").alias("max"),
    )
    return q.join(simple, keys).select(*keys, "n", "min", "q1", "median", "q3", "mean", "max")


AMOUNT_SUMMARY_SQL = f"""
SELECT admitted, PotentialFraud, count(InscClaimAmtReimbursed) AS n, min(InscClaimAmtReimbursed) AS min,
  quantile_cont(InscClaimAmtReimbursed, 0.25) AS q1, quantile_cont(InscClaimAmtReimbursed, 0.5) AS median,
  quantile_cont(InscClaimAmtReimbursed, 0.75) AS q3, avg(InscClaimAmtReimbursed) AS mean,
  max(InscClaimAmtReimbursed) AS max
FROM ({_LABELLED_SQL}) GROUP BY 1, 2
"""


def hist_fixed(spark: SparkSession, base_dir: str, width: int = 500) -> DataFrame:
    """Claim counts per fixed-width reimbursement bin (anchored at 0) by claim type and fraud label."""
    c = _labelled_claims(spark, base_dir, ["InscClaimAmtReimbursed", "admitted"])
    return c.groupBy("admitted", "PotentialFraud", fixed_bins("InscClaimAmtReimbursed", width).alias("bin_start")).agg(
        F.count(F.lit(1)).alias("n")
    )


HIST_FIXED_SQL = f"""
SELECT admitted, PotentialFraud, CAST(floor(InscClaimAmtReimbursed / 500) * 500 AS BIGINT) AS bin_start, count(*) AS n
FROM ({_LABELLED_SQL}) GROUP BY 1, 2, 3
"""


def hist_density(spark: SparkSession, base_dir: str, cut: int = 4500, width: int = 1000) -> DataFrame:
    """Density-normalised histogram n / (N * width) of inpatient reimbursement above ``cut``, per label."""
    c = _labelled_claims(spark, base_dir, ["InscClaimAmtReimbursed"], outpatient=False).where(
        F.col("InscClaimAmtReimbursed") > cut
    )
    bins = c.groupBy("PotentialFraud", fixed_bins("InscClaimAmtReimbursed", width).alias("bin_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = bins.groupBy("PotentialFraud").agg(F.sum("n").alias("_N"))
    return bins.join(totals, "PotentialFraud").select(
        "PotentialFraud", "bin_start", "n", (F.col("n") / (F.col("_N") * F.lit(float(width)))).alias("density")
    )


HIST_DENSITY_SQL = f"""
WITH c AS (SELECT i.*, l.PotentialFraud FROM (SELECT DISTINCT * FROM inpatient_claims) i
           JOIN provider_labels l ON i.Provider = l.Provider WHERE InscClaimAmtReimbursed > 4500),
b AS (SELECT PotentialFraud, CAST(floor(InscClaimAmtReimbursed / 1000) * 1000 AS BIGINT) AS bin_start, count(*) AS n
      FROM c GROUP BY 1, 2)
SELECT PotentialFraud, bin_start, n, n / (sum(n) OVER (PARTITION BY PotentialFraud) * 1000.0) AS density FROM b
"""


def hist_range(spark: SparkSession, base_dir: str, lo: int = 0, hi: int = 10000, bins: int = 30) -> DataFrame:
    """Equal-width bins over the observed range of outpatient reimbursement within [lo, hi], per label.

    The range comes from two scalar subqueries; the bin index uses exact integer
    arithmetic so the maximum lands in the last bin.
    """
    c = _labelled_claims(spark, base_dir, ["InscClaimAmtReimbursed"], inpatient=False).where(
        F.col("InscClaimAmtReimbursed").between(lo, hi)
    )
    mn = c.agg(F.min("InscClaimAmtReimbursed")).scalar()
    mx = c.agg(F.max("InscClaimAmtReimbursed")).scalar()
    span = mx - mn
    x = F.col("InscClaimAmtReimbursed") - mn
    idx = F.when(span == 0, 0).otherwise(F.least(F.floor(x * bins / span), F.lit(bins - 1))).cast("int")
    g = c.groupBy("PotentialFraud", idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    width = span.cast("double") / bins
    return g.select(
        "PotentialFraud",
        "bin",
        (mn + F.col("bin") * width).cast("double").alias("bin_low"),
        (mn + (F.col("bin") + 1) * width).cast("double").alias("bin_high"),
        "n",
    )


HIST_RANGE_SQL = f"""
WITH c AS (SELECT o.InscClaimAmtReimbursed AS x, l.PotentialFraud FROM (SELECT DISTINCT * FROM outpatient_claims) o
           JOIN provider_labels l ON o.Provider = l.Provider WHERE InscClaimAmtReimbursed BETWEEN 0 AND 10000),
r AS (SELECT min(x) AS mn, max(x) AS mx FROM c),
b AS (SELECT PotentialFraud, CAST(CASE WHEN mx = mn THEN 0 ELSE least((x - mn) * 30 // (mx - mn), 29) END AS INTEGER) AS bin, mn, mx
      FROM c, r)
SELECT PotentialFraud, bin, mn + bin * (mx - mn) / 30.0 AS bin_low, mn + (bin + 1) * (mx - mn) / 30.0 AS bin_high, count(*) AS n
FROM b GROUP BY PotentialFraud, bin, mn, mx
"""


def pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inpatient claims at each (claim length, stay length) in days."""
    c = claim_rows(spark, base_dir, ["ClaimID", "ClaimStartDt", "ClaimEndDt", "AdmissionDt", "DischargeDt"], outpatient=False)
    return c.groupBy(
        days_between("ClaimEndDt", "ClaimStartDt").alias("x"), days_between("DischargeDt", "AdmissionDt").alias("y")
    ).agg(F.count(F.lit(1)).alias("n"))


PAIR_COUNTS_SQL = """
SELECT CAST(ClaimEndDt - ClaimStartDt AS INTEGER) AS x, CAST(DischargeDt - AdmissionDt AS INTEGER) AS y, count(*) AS n
FROM (SELECT DISTINCT * FROM inpatient_claims) GROUP BY 1, 2
"""


def freq_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inpatient claims per beneficiary and the share of all inpatient claims."""
    c = claim_rows(spark, base_dir, ["ClaimID", "BeneID"], outpatient=False)
    g = c.groupBy("BeneID").agg(F.count(F.lit(1)).alias("n"))
    total = g.agg(F.sum("n")).scalar()
    return g.select("BeneID", "n", (F.col("n") / total).alias("freq"))


FREQ_SHARE_SQL = """
WITH g AS (SELECT BeneID, count(*) AS n FROM (SELECT DISTINCT * FROM inpatient_claims) GROUP BY 1)
SELECT BeneID, n, n / (SELECT sum(n) FROM g) AS freq FROM g
"""


def kde_by_class(spark: SparkSession, base_dir: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density of claim beneficiary ages per fraud label on a 512-point grid.

    Ages repeat heavily (one decimal), so values are reduced to (label, age,
    frequency) first; the density then costs distinct ages x grid points per
    label, independent of the number of claims.  Bandwidth: Silverman's rule
    0.9 * min(sd, IQR / 1.34) * n^(-1/5).
    """
    c = claim_rows(spark, base_dir, ["ClaimID", "BeneID", "Provider"])
    b = bene_ages(beneficiaries(spark, base_dir, ["BeneID", "DOB", "DOD"])).select("BeneID", "bene_age")
    labels = labelled_providers(spark, base_dir).select("Provider", "PotentialFraud")
    v = c.join(b, "BeneID").join(labels, "Provider").select("PotentialFraud", F.col("bene_age").alias("v")).where(
        F.col("v").isNotNull()
    )
    freq = v.groupBy("PotentialFraud", "v").agg(F.count(F.lit(1)).alias("c"))
    q = exact_quantiles(v, ["PotentialFraud"], "v", [0.25, 0.75], ["q1", "q3"])
    moments = freq.groupBy("PotentialFraud").agg(
        F.sum("c").alias("n"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
        F.sum(F.col("c") * F.col("v")).alias("s1"),
        F.sum(F.col("c") * F.col("v") * F.col("v")).alias("s2"),
    )
    sd = F.sqrt(F.greatest(F.lit(0.0), (F.col("s2") - F.col("s1") * F.col("s1") / F.col("n")) / (F.col("n") - 1)))
    base = moments.join(q.select("PotentialFraud", "q1", "q3"), "PotentialFraud").withColumn("sd", sd)
    small = F.least(F.col("sd"), (F.col("q3") - F.col("q1")) / 1.34)
    small = F.when(small > 0, small).when(F.col("sd") > 0, F.col("sd")).otherwise(F.lit(1.0))
    bw = base.withColumn("h", 0.9 * small * F.pow(F.col("n").cast("double"), -0.2))
    grid = bw.select(
        "PotentialFraud",
        "n",
        "h",
        F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point", "_i"),
        "lo",
        "hi",
    ).select(
        "PotentialFraud",
        "n",
        "h",
        F.col("point").cast("int").alias("point"),
        (F.col("lo") - 3 * F.col("h") + F.col("point") * ((F.col("hi") - F.col("lo") + 6 * F.col("h")) / (points - 1))).alias("x"),
    )
    dens = grid.join(freq, "PotentialFraud").groupBy("PotentialFraud", "point", "x").agg(
        F.sum(F.col("c") * normal_pdf((F.col("x") - F.col("v")) / F.col("h"))).alias("_s"), F.first("n").alias("n"), F.first("h").alias("h")
    )
    return dens.select("PotentialFraud", "point", "x", (F.col("_s") / (F.col("n") * F.col("h"))).alias("density"))


KDE_BY_CLASS_SQL = f"""
WITH a AS ({BENE_AGES_SQL}),
v AS (SELECT l.PotentialFraud, a.bene_age AS v FROM ({STACKED_CLAIMS_SQL}) c JOIN a ON c.BeneID = a.BeneID
      JOIN provider_labels l ON c.Provider = l.Provider WHERE a.bene_age IS NOT NULL),
s AS (SELECT PotentialFraud, count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS sd,
        quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM v GROUP BY 1),
h AS (SELECT *, 0.9 * (CASE WHEN least(sd, iqr / 1.34) > 0 THEN least(sd, iqr / 1.34) WHEN sd > 0 THEN sd ELSE 1.0 END)
        * pow(n, -0.2) AS h FROM s),
g AS (SELECT PotentialFraud, n, h, CAST(i AS INTEGER) AS point,
        lo - 3 * h + i * ((hi - lo + 6 * h) / 511) AS x FROM h, range(512) t(i))
SELECT g.PotentialFraud, g.point, g.x, sum(exp(-0.5 * ((g.x - v.v) / g.h) ^ 2) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g JOIN v ON g.PotentialFraud = v.PotentialFraud GROUP BY g.PotentialFraud, g.point, g.x, g.n, g.h
"""

BENFORD_CELLS = ["ClmAdmitDiagnosisCode"] + [f"ClmDiagnosisCode_{i}" for i in range(1, 11)]


def benford_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-digit shares of positive numeric diagnosis codes per label against Benford's law."""
    c = _labelled_claims(spark, base_dir, BENFORD_CELLS)
    lf = long_form(c, ["PotentialFraud"], BENFORD_CELLS, "cell", "code", keep_nulls=False)
    rest = F.regexp_replace(F.regexp_replace(F.col("code"), "^([^V]*)V", "$1"), "^([^E]*)E", "$1")
    digits = lf.select("PotentialFraud", rest.alias("rest")).where(
        F.col("rest").rlike(NUMBER_PATTERN) & F.col("rest").rlike("[1-9]")
    ).select("PotentialFraud", F.regexp_extract("rest", "[1-9]", 0).cast("int").alias("digit"))
    counts = digits.groupBy("PotentialFraud", "digit").agg(F.count(F.lit(1)).alias("n"))
    labels = counts.select("PotentialFraud").distinct()
    all_digits = labels.select("PotentialFraud", F.explode(F.sequence(F.lit(1), F.lit(9))).alias("digit"))
    full = all_digits.join(counts, ["PotentialFraud", "digit"], "left").fillna(0, subset=["n"])
    totals = full.groupBy("PotentialFraud").agg(F.sum("n").alias("_N"))
    j = full.join(totals, "PotentialFraud").select(
        "PotentialFraud",
        "digit",
        F.col("n").cast("bigint").alias("n"),
        (F.col("n") / F.col("_N")).alias("share"),
        F.log10(1 + 1 / F.col("digit")).alias("expected"),
        "_N",
    )
    stats = j.groupBy("PotentialFraud").agg(
        F.sum(F.col("_N") * (F.col("share") - F.col("expected")) ** 2 / F.col("expected")).alias("chi_square"),
        F.avg(F.abs(F.col("share") - F.col("expected"))).alias("mad"),
    )
    return j.join(stats, "PotentialFraud").select("PotentialFraud", "digit", "n", "share", "expected", "chi_square", "mad")


_STRIP = "regexp_replace(regexp_replace(code, '^([^V]*)V', '\\1'), '^([^E]*)E', '\\1')"
BENFORD_BY_CLASS_SQL = f"""
WITH c AS ({_LABELLED_SQL}),
l AS ({" UNION ALL ".join(f"SELECT PotentialFraud, {x} AS code FROM c" for x in BENFORD_CELLS)}),
r AS (SELECT PotentialFraud, {_STRIP} AS rest FROM l WHERE code IS NOT NULL),
d AS (SELECT PotentialFraud, CAST(regexp_extract(rest, '[1-9]', 0) AS INTEGER) AS digit FROM r
      WHERE regexp_full_match(rest, '[0-9]+(\\.[0-9]+)?') AND regexp_matches(rest, '[1-9]')),
k AS (SELECT DISTINCT PotentialFraud FROM d),
g AS (SELECT k.PotentialFraud, CAST(t.digit AS INTEGER) AS digit FROM k, range(1, 10) t(digit)),
n AS (SELECT g.PotentialFraud, g.digit, count(d.digit) AS n FROM g LEFT JOIN d ON g.PotentialFraud = d.PotentialFraud
      AND g.digit = d.digit GROUP BY 1, 2),
s AS (SELECT *, sum(n) OVER (PARTITION BY PotentialFraud) AS tot FROM n),
e AS (SELECT PotentialFraud, digit, n, n / tot AS share, log10(1 + 1 / digit) AS expected, tot FROM s)
SELECT PotentialFraud, digit, n, share, expected,
  sum(tot * (share - expected) ^ 2 / expected) OVER (PARTITION BY PotentialFraud) AS chi_square,
  avg(abs(share - expected)) OVER (PARTITION BY PotentialFraud) AS mad
FROM e
"""

CORR_MEASURES = ["InscClaimAmtReimbursed", "DeductibleAmtPaid", "claim_duration", "IPAnnualReimbursementAmt", "OPAnnualReimbursementAmt"]


def pairwise_corr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of claim and beneficiary measures, overall and per label, in one rollup pass."""
    c = claim_rows(spark, base_dir, ["ClaimID", "BeneID", "Provider", "InscClaimAmtReimbursed", "DeductibleAmtPaid", "ClaimStartDt", "ClaimEndDt"])
    b = beneficiaries(spark, base_dir, ["BeneID", "IPAnnualReimbursementAmt", "OPAnnualReimbursementAmt"])
    labels = labelled_providers(spark, base_dir).select("Provider", "PotentialFraud")
    j = c.join(b, "BeneID").join(labels, "Provider").withColumn("claim_duration", days_between("ClaimEndDt", "ClaimStartDt"))
    ms = sorted(CORR_MEASURES)
    pairs = [(a, bb) for i, a in enumerate(ms) for bb in ms[i + 1 :]]
    aggs = []
    for i, (a, bb) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(bb).isNotNull()
        xa, xb = F.when(both, F.col(a).cast("double")), F.when(both, F.col(bb).cast("double"))
        aggs += [
            F.count(xa).alias(f"n{i}"),
            F.corr(xa, xb).alias(f"r{i}"),
            F.var_samp(xa).alias(f"va{i}"),
            F.var_samp(xb).alias(f"vb{i}"),
        ]
    g = j.rollup("PotentialFraud").agg(F.grouping("PotentialFraud").alias("_all"), *aggs)
    scope = F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("PotentialFraud"))
    entries = [
        F.struct(
            F.lit(a).alias("a"),
            F.lit(bb).alias("b"),
            F.col(f"n{i}").alias("n"),
            F.when((F.col(f"n{i}") >= 2) & (F.col(f"va{i}") > 0) & (F.col(f"vb{i}") > 0), F.col(f"r{i}")).alias("r"),
        )
        for i, (a, bb) in enumerate(pairs)
    ]
    return g.select(scope.alias("scope"), F.explode(F.array(*entries)).alias("e")).select("scope", "e.a", "e.b", "e.n", "e.r")


def _corr_sql() -> str:
    ms = sorted(CORR_MEASURES)
    pairs = [(a, b) for i, a in enumerate(ms) for b in ms[i + 1 :]]
    parts = []
    for a, b in pairs:
        sel = (
            f"'{a}' AS a, '{b}' AS b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
            f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
            f"AND var_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 AND var_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 "
            f"THEN corr({a}, {b}) END AS r"
        )
        parts.append(f"SELECT 'all' AS scope, {sel} FROM j")
        parts.append(f"SELECT PotentialFraud AS scope, {sel} FROM j GROUP BY PotentialFraud")
    return (
        f"WITH j AS (SELECT c.InscClaimAmtReimbursed, c.DeductibleAmtPaid, CAST(c.ClaimEndDt - c.ClaimStartDt AS INTEGER) AS claim_duration, "
        f"b.IPAnnualReimbursementAmt, b.OPAnnualReimbursementAmt, l.PotentialFraud FROM ({STACKED_CLAIMS_SQL}) c "
        f"JOIN ({BENES_SQL}) b ON c.BeneID = b.BeneID JOIN provider_labels l ON c.Provider = l.Provider) "
        + " UNION ALL ".join(parts)
    )


PAIRWISE_CORR_SQL = _corr_sql()

PROFILED_TABLES = ["inpatient_claims", "outpatient_claims", "beneficiaries", "provider_labels", "diagnosis_codes"]


def profile_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count and share of every column of every input table, one aggregate pass per table."""
    out = None
    for t in PROFILED_TABLES:
        df = read_table(spark, base_dir, t)
        cols = df.columns
        wide = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(c).alias(f"_c{i}") for i, c in enumerate(cols)])
        entries = [
            F.struct(F.lit(c).alias("column_name"), (F.col("_n") - F.col(f"_c{i}")).alias("nulls")) for i, c in enumerate(cols)
        ]
        part = wide.select(F.lit(t).alias("table_name"), F.col("_n").alias("n"), F.explode(F.array(*entries)).alias("e")).select(
            "table_name", "e.column_name", "n", "e.nulls", (F.col("e.nulls") / F.col("n")).alias("share")
        )
        out = part if out is None else out.unionByName(part)
    return out


def _missing_sql() -> str:
    parts = []
    for t in PROFILED_TABLES:
        for c in SCHEMAS[t].fieldNames():
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n, count(*) - count({c}) AS nulls, "
                f"(count(*) - count({c})) / count(*) AS share FROM {t}"
            )
    return " UNION ALL ".join(parts)


PROFILE_MISSING_SQL = _missing_sql()

QUANTILE_PROBS = [0.05, 0.25, 0.5, 0.75, 0.95]
QUANTILE_NAMES = ["q05", "q25", "median", "q75", "q95"]


def _numeric_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if f.dataType.simpleString() in ("int", "bigint")]


def profile_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact min, 5/25/50/75/95% quantiles and max of every integer column of the beneficiary and claim rows."""
    parts = []
    b_cols = _numeric_columns("beneficiaries")
    b = beneficiaries(spark, base_dir, b_cols)
    parts.append(long_form(b, [], b_cols, "column_name", "v", cast="double").withColumn("table_name", F.lit("beneficiaries")))
    for t, ip in (("inpatient_claims", True), ("outpatient_claims", False)):
        cols = _numeric_columns(t)
        c = claim_rows(spark, base_dir, ["ClaimID", *cols], inpatient=ip, outpatient=not ip)
        parts.append(long_form(c, [], cols, "column_name", "v", cast="double").withColumn("table_name", F.lit(t)))
    lf = parts[0]
    for p in parts[1:]:
        lf = lf.unionByName(p)
    keys = ["table_name", "column_name"]
    q = exact_quantiles(lf, keys, "v", QUANTILE_PROBS, QUANTILE_NAMES)
    ext = lf.groupBy(*keys).agg(F.count("v").alias("_n"), F.min("v").alias("min"), F.max("v").alias("max"))
    out = ext.join(q, keys, "left")
    return out.select(
        *keys, F.col("_n").alias("n"), "min", *[F.col(c).cast("double") for c in QUANTILE_NAMES[:3]],
        *[F.col(c).cast("double") for c in QUANTILE_NAMES[3:]], "max"
    ).select("table_name", "column_name", "n", "min", "q05", "q25", "median", "q75", "q95", "max")


def _quantiles_sql() -> str:
    parts = []
    srcs = [("beneficiaries", BENES_SQL), ("inpatient_claims", "SELECT DISTINCT * FROM inpatient_claims"), ("outpatient_claims", "SELECT DISTINCT * FROM outpatient_claims")]
    for t, src in srcs:
        for c in _numeric_columns(t):
            qs = ", ".join(f"quantile_cont(CAST({c} AS DOUBLE), {p}) AS {n}" for p, n in zip(QUANTILE_PROBS, QUANTILE_NAMES))
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS n, CAST(min({c}) AS DOUBLE) AS min, {qs}, "
                f"CAST(max({c}) AS DOUBLE) AS max FROM ({src})"
            )
    return " UNION ALL ".join(parts)


PROFILE_QUANTILES_SQL = _quantiles_sql()

APPROX_PROBS = [0.1, 0.5, 0.9, 0.99]


def amount_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate reimbursement percentiles per provider from mergeable sketches (rank error <= n / accuracy)."""
    c = claim_rows(spark, base_dir, ["ClaimID", "Provider", "InscClaimAmtReimbursed"])
    g = c.groupBy("Provider").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("InscClaimAmtReimbursed", APPROX_PROBS, accuracy).alias("_q"),
    )
    probs = F.array(*[F.lit(p) for p in APPROX_PROBS])
    return g.select("Provider", "n", F.arrays_zip(probs.alias("p"), F.col("_q").alias("value")).alias("_z")).select(
        "Provider", "n", F.explode("_z").alias("_e")
    ).select("Provider", F.col("_e.p").alias("p"), "n", F.col("_e.value").cast("bigint").alias("value"))
