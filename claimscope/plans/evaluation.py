"""Evaluation jobs over a provider fraud score, plus provider splits, folds and feature scaling.

The default score is a transparent stand-in computed from the claims (the
share of a provider's claims that are inpatient), so the evaluation machinery
can be exercised and checked without a fitted model; every job also accepts
any scored DataFrame through the operators in ``claimscope.operators.evaluation``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.functions import sum0
from claimscope.operators.evaluation import (
    auc_table,
    best_threshold as best_threshold_of,
    confusion_cells,
    confusion_long,
    metric_columns,
    metrics_long,
    pr_points,
    predict,
    roc_points,
)
from claimscope.operators.reshape import long_form
from claimscope.operators.sampling import fold_assignment, hash_order, stratified_split
from claimscope.operators.stats import exact_quantiles
from claimscope.plans.provider import (
    PROVIDER_AMOUNT_SUMS_SQL,
    PROVIDER_DISTINCT_CODES_SQL,
    PROVIDER_PHYSICIAN_COUNTS_SQL,
    provider_amount_sums,
    provider_distinct_codes,
    provider_physician_counts,
)
from claimscope.plans.sql import STACKED_CLAIMS_SQL
from claimscope.sources.claims import claim_rows, labelled_providers


def provider_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per labelled provider: label and the stand-in scores ``score`` (inpatient share) and ``p_b`` (share above 1000)."""
    c = claim_rows(spark, base_dir, ["ClaimID", "Provider", "admitted", "InscClaimAmtReimbursed"])
    per = c.groupBy("Provider").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("admitted").alias("_ip"),
        F.sum(F.when(F.col("InscClaimAmtReimbursed") > 1000, 1).otherwise(0)).alias("_hi"),
    )
    labels = labelled_providers(spark, base_dir)
    j = labels.join(per, "Provider", "left")
    return j.select(
        "Provider",
        "PotentialFraud",
        "label",
        F.coalesce(F.col("_ip") / F.col("_n"), F.lit(0.0)).alias("score"),
        F.coalesce(F.col("_hi") / F.col("_n"), F.lit(0.0)).alias("p_b"),
    )


SCORES_SQL = f"""
WITH c AS ({STACKED_CLAIMS_SQL}),
pc AS (SELECT Provider, count(*) AS n, sum(admitted) AS ip, count(*) FILTER (WHERE InscClaimAmtReimbursed > 1000) AS hi
       FROM c GROUP BY 1)
SELECT l.Provider, l.PotentialFraud, CASE WHEN l.PotentialFraud = 'Yes' THEN 1 ELSE 0 END AS label,
  coalesce(pc.ip / pc.n, 0.0) AS score, coalesce(pc.hi / pc.n, 0.0) AS p_b
FROM provider_labels l LEFT JOIN pc ON l.Provider = pc.Provider
"""


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points of the provider score, one per distinct threshold plus the origin."""
    return roc_points(provider_scores(spark, base_dir))


_ROC_BODY = f"""
s AS ({SCORES_SQL}),
tot AS (SELECT sum(label) AS P, count(*) - sum(label) AS N FROM s),
t AS (SELECT DISTINCT score AS threshold FROM s),
roc AS (
  SELECT t.threshold, CASE WHEN P > 0 THEN sum(s.label) / P END AS tpr,
         CASE WHEN N > 0 THEN (count(*) - sum(s.label)) / N END AS fpr
  FROM t JOIN s ON s.score >= t.threshold, tot GROUP BY t.threshold, P, N
  UNION ALL SELECT NULL, CASE WHEN P > 0 THEN 0.0 END, CASE WHEN N > 0 THEN 0.0 END FROM tot)
"""
ROC_CURVE_SQL = f"WITH {_ROC_BODY} SELECT threshold, tpr, fpr FROM roc"


def auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area under the ROC curve of the provider score, with class counts."""
    return auc_table(provider_scores(spark, base_dir))


AUC_SQL = f"""
WITH s AS ({SCORES_SQL}), tot AS (SELECT sum(label) AS P, count(*) - sum(label) AS N FROM s),
u AS (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS u
      FROM s a JOIN s b ON a.label = 1 AND b.label = 0)
SELECT CASE WHEN P > 0 AND N > 0 THEN u / (P * N) END AS auc, CAST(P AS BIGINT) AS n_pos, CAST(N AS BIGINT) AS n_neg
FROM tot, u
"""


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision-recall points of the provider score and its average precision."""
    return pr_points(provider_scores(spark, base_dir))


PR_CURVE_SQL = f"""
WITH s AS ({SCORES_SQL}), tot AS (SELECT sum(label) AS P FROM s),
t AS (SELECT DISTINCT score AS threshold FROM s),
p AS (SELECT t.threshold, sum(s.label) / count(*) AS precision, CASE WHEN P > 0 THEN sum(s.label) / P END AS recall
      FROM t JOIN s ON s.score >= t.threshold, tot GROUP BY t.threshold, P),
d AS (SELECT *, recall - coalesce(lag(recall) OVER (ORDER BY threshold DESC), 0) AS dr FROM p)
SELECT threshold, precision, recall, (SELECT sum(dr * precision) FROM d) AS average_precision FROM d
"""


def best_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """The threshold maximising tpr * (1 - fpr) over the ROC points (ties: highest threshold)."""
    return best_threshold_of(roc_curve(spark, base_dir))


BEST_THRESHOLD_SQL = f"""
WITH {_ROC_BODY}
SELECT threshold, tpr, fpr, tpr * (1 - fpr) AS objective FROM roc WHERE threshold IS NOT NULL
ORDER BY objective DESC NULLS LAST, threshold DESC LIMIT 1
"""


def _scored_with_prediction(spark: SparkSession, base_dir: str, threshold: float | None, rule: str) -> DataFrame:
    s = provider_scores(spark, base_dir)
    thr = best_threshold_of(roc_points(s)).select("threshold").scalar() if threshold is None else F.lit(float(threshold))
    return s.withColumn("predicted", predict(F.col("score"), thr, rule))


def confusion(spark: SparkSession, base_dir: str, threshold: float | None = None, rule: str = "ge") -> DataFrame:
    """Four (actual, predicted, n) cells of the provider score cut at ``threshold`` (default: the best one)."""
    return confusion_long(confusion_cells(_scored_with_prediction(spark, base_dir, threshold, rule)))


CONFUSION_SQL = f"""
WITH {_ROC_BODY},
b AS (SELECT threshold FROM roc WHERE threshold IS NOT NULL ORDER BY tpr * (1 - fpr) DESC NULLS LAST, threshold DESC LIMIT 1),
p AS (SELECT s.label AS actual, CASE WHEN s.score >= b.threshold THEN 1 ELSE 0 END AS predicted FROM s, b),
cells AS (SELECT * FROM (VALUES (1, 1), (1, 0), (0, 1), (0, 0)) v(actual, predicted))
SELECT CAST(cells.actual AS INTEGER) AS actual, CAST(cells.predicted AS INTEGER) AS predicted, count(p.actual) AS n
FROM cells LEFT JOIN p ON cells.actual = p.actual AND cells.predicted = p.predicted GROUP BY 1, 2
"""


def class_metrics(spark: SparkSession, base_dir: str, threshold: float | None = None, rule: str = "ge") -> DataFrame:
    """Accuracy, kappa, sensitivity, specificity, predictive values, F1 and McNemar p of the cut score."""
    return metrics_long(confusion_cells(_scored_with_prediction(spark, base_dir, threshold, rule)))


def topk_features(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Top-k provider features by relative absolute coefficient, with the model formula string.

    The stand-in coefficient of a feature is the difference of its mean over
    fraud and non-fraud labelled providers.  The feature list is bounded by the
    schema, so ranking it is a small final step.
    """
    labels = labelled_providers(spark, base_dir).select("Provider", "label")
    parts = []
    for df in (provider_amount_sums(spark, base_dir), provider_physician_counts(spark, base_dir), provider_distinct_codes(spark, base_dir)):
        feats = [c for c in df.columns if c != "Provider"]
        j = df.join(labels, "Provider")
        wide = j.agg(*[(F.avg(F.when(F.col("label") == 1, F.col(c))) - F.avg(F.when(F.col("label") == 0, F.col(c)))).alias(c) for c in feats])
        parts.append(long_form(wide, [], feats, "feature", "coef", cast="double"))
    coefs = parts[0]
    for p in parts[1:]:
        coefs = coefs.unionByName(p)
    top = coefs.agg(F.max(F.abs("coef"))).scalar()
    imp = coefs.withColumn("importance", 100 * F.abs("coef") / top)
    w = Window.orderBy(F.col("importance").desc_nulls_last(), F.col("feature"))
    ranked = imp.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    formula = ranked.agg(
        F.concat(F.lit("PotentialFraud ~ "), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "feature"))), lambda x: x["feature"]), " + "))
    ).scalar()
    return ranked.select("feature", "coef", "importance", "rank", formula.alias("formula"))


def _topk_sql() -> str:
    def means(sql: str, cols: list[str]) -> str:
        return " UNION ALL ".join(
            f"SELECT '{c}' AS feature, avg(CASE WHEN l.PotentialFraud = 'Yes' THEN t.{c} END) - "
            f"avg(CASE WHEN l.PotentialFraud <> 'Yes' THEN t.{c} END) AS coef FROM ({sql}) t JOIN provider_labels l ON t.Provider = l.Provider"
            for c in cols
        )

    a = means(PROVIDER_AMOUNT_SUMS_SQL, ["reimb", "deduct", "renal", "ip_annual_reimb", "ip_annual_deduct", "op_annual_reimb", "op_annual_deduct", "claim_days", "admit_days"])
    b = means(PROVIDER_PHYSICIAN_COUNTS_SQL, ["att", "opr", "oth", "all_phys"])
    c = means(PROVIDER_DISTINCT_CODES_SQL, ["admit_codes", "group_codes", "dob_years"])
    return f"""
WITH f AS ({a} UNION ALL {b} UNION ALL {c}),
i AS (SELECT feature, coef, 100 * abs(coef) / (SELECT max(abs(coef)) FROM f) AS importance FROM f),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY importance DESC NULLS LAST, feature) AS INTEGER) AS rank FROM i),
k AS (SELECT * FROM r WHERE rank <= 20)
SELECT feature, coef, importance, rank,
  'PotentialFraud ~ ' || (SELECT string_agg(feature, ' + ' ORDER BY rank) FROM k) AS formula FROM k
"""


TOPK_FEATURES_SQL = _topk_sql()


def ensemble_votes(s: DataFrame, a: str = "score", b: str = "p_b") -> DataFrame:
    """Soft votes of two probabilities and a class code (2 = fraud when ``a`` > 0.5), cut above one half.

    ``vote_codes`` adds the code itself (1 or 2) as the vote of the third model;
    ``vote_prob`` uses code - 1 so all three votes are probabilities.
    """
    code = F.when(F.col(a) > 0.5, 2).otherwise(1)
    vc = (F.col(a) + F.col(b) + code) / 3
    vp = (F.col(a) + F.col(b) + (code - 1)) / 3
    yes = lambda v: F.when(v > 0.5, "Yes").otherwise("No")
    return s.select("*", vc.alias("vote_codes"), yes(vc).alias("class_codes"), vp.alias("vote_prob"), yes(vp).alias("class_prob"))


def ensemble_vote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Soft-vote ensemble of the two stand-in probabilities and a class code per labelled provider."""
    return ensemble_votes(provider_scores(spark, base_dir)).select("Provider", "vote_codes", "class_codes", "vote_prob", "class_prob")


_VOTE_SQL = f"""
v AS (SELECT *, CASE WHEN score > 0.5 THEN 2 ELSE 1 END AS code FROM ({SCORES_SQL})),
e AS (SELECT *, (score + p_b + code) / 3 AS vote_codes, (score + p_b + (code - 1)) / 3 AS vote_prob FROM v)
"""
ENSEMBLE_VOTE_SQL = f"""
WITH {_VOTE_SQL}
SELECT Provider, vote_codes, CASE WHEN vote_codes > 0.5 THEN 'Yes' ELSE 'No' END AS class_codes,
  vote_prob, CASE WHEN vote_prob > 0.5 THEN 'Yes' ELSE 'No' END AS class_prob FROM e
"""

COMPARE_COLUMNS = ["accuracy", "kappa", "sensitivity", "specificity", "f1"]


def compare_models(long_scores: DataFrame, cut: float = 0.5) -> DataFrame:
    """Per model: class metrics of score > ``cut`` and the AUC of the raw score (rows: model, Provider, label, score)."""
    pred = long_scores.withColumn("predicted", predict(F.col("score"), F.lit(cut), "gt"))
    m = metric_columns(confusion_cells(pred, groups=["model"]))
    a = auc_table(long_scores, groups=["model"]).select("model", "auc")
    return m.join(a, "model").select("model", *COMPARE_COLUMNS, "auc")


def model_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side-by-side metrics of the stand-in score, the second probability and their ensemble."""
    e = ensemble_votes(provider_scores(spark, base_dir))
    long_scores = (
        e.select(F.lit("a").alias("model"), "Provider", "label", F.col("score"))
        .unionByName(e.select(F.lit("b").alias("model"), "Provider", "label", F.col("p_b").alias("score")))
        .unionByName(e.select(F.lit("ensemble").alias("model"), "Provider", "label", F.col("vote_prob").alias("score")))
    )
    return compare_models(long_scores)


MODEL_COMPARE_SQL = f"""
WITH {_VOTE_SQL},
l AS (SELECT 'a' AS model, Provider, label, score FROM e UNION ALL SELECT 'b', Provider, label, p_b FROM e
      UNION ALL SELECT 'ensemble', Provider, label, vote_prob FROM e),
c AS (SELECT model,
        CAST(count(*) FILTER (WHERE label = 1 AND score > 0.5) AS DOUBLE) AS TP,
        CAST(count(*) FILTER (WHERE label = 0 AND score > 0.5) AS DOUBLE) AS FP,
        CAST(count(*) FILTER (WHERE label = 1 AND NOT score > 0.5) AS DOUBLE) AS FN,
        CAST(count(*) FILTER (WHERE label = 0 AND NOT score > 0.5) AS DOUBLE) AS TN FROM l GROUP BY 1),
m AS (SELECT model, TP, FP, FN, TN, TP + FP + FN + TN AS n,
        ((TP + FP) * (TP + FN) + (FN + TN) * (FP + TN)) / ((TP + FP + FN + TN) * (TP + FP + FN + TN)) AS pe FROM c),
u AS (SELECT a.model, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS u
      FROM l a JOIN l b ON a.model = b.model AND a.label = 1 AND b.label = 0 GROUP BY 1)
SELECT m.model, (TP + TN) / n AS accuracy, CASE WHEN 1 - pe <> 0 THEN ((TP + TN) / n - pe) / (1 - pe) END AS kappa,
  CASE WHEN TP + FN > 0 THEN TP / (TP + FN) END AS sensitivity, CASE WHEN TN + FP > 0 THEN TN / (TN + FP) END AS specificity,
  CASE WHEN 2 * TP + FP + FN > 0 THEN 2 * TP / (2 * TP + FP + FN) END AS f1,
  CASE WHEN (TP + FN) > 0 AND (TN + FP) > 0 THEN u.u / ((TP + FN) * (TN + FP)) END AS auc
FROM m LEFT JOIN u ON m.model = u.model
"""


def cut_scores(scored: DataFrame, score: str = "score", scale: str = "link", cut: float = 0.5) -> DataFrame:
    """Classes from log-odds scores cut on the link scale or on the probability scale."""
    prob = 1 / (1 + F.exp(-F.col(score)))
    if scale not in ("link", "response"):
        raise ValueError("scale must be 'link' or 'response'")
    test = F.col(score) > cut if scale == "link" else prob > cut
    return scored.select("*", prob.alias("probability"), F.when(test, "Yes").otherwise("No").alias("class"))


def cut_link(spark: SparkSession, base_dir: str, scale: str = "link", cut: float = 0.5) -> DataFrame:
    """Fraud classes per labelled provider from a stand-in log-odds score cut at ``cut``."""
    p = labelled_providers(spark, base_dir).select("Provider")
    last = F.substring("Provider", -1, 1).cast("int")
    score = ((((F.length("Provider") * 7 + last) % 11) - 5) / 2).cast("double")
    return cut_scores(p.withColumn("score", score), "score", scale, cut).select("Provider", "score", "probability", "class")


CUT_LINK_SQL = """
WITH s AS (SELECT Provider, CAST(((length(Provider) * 7 + CAST(right(Provider, 1) AS INTEGER)) % 11 - 5) / 2 AS DOUBLE) AS score
           FROM provider_labels)
SELECT Provider, score, 1 / (1 + exp(-score)) AS probability, CASE WHEN score > 0.5 THEN 'Yes' ELSE 'No' END AS class FROM s
"""


# --------------------------------------------------------------------------- splits and folds
def split_stratified(spark: SparkSession, base_dir: str, seed: int = 49) -> DataFrame:
    """80/20 train/test split of labelled providers with exactly round(0.8 * class size) train per class."""
    p = labelled_providers(spark, base_dir).select("Provider", "PotentialFraud")
    return stratified_split(p, ["Provider"], ["PotentialFraud"], 8, 10, seed).select("Provider", "PotentialFraud", "split")


def split_random(spark: SparkSession, base_dir: str, seed: int = 3451) -> DataFrame:
    """Seeded 60/20/20 train/valid/test split of labelled providers, independent of the label."""
    p = labelled_providers(spark, base_dir).select("Provider")
    ranked = hash_order(p, ["Provider"], seed, rank_col="_r")
    n = p.agg(F.count(F.lit(1))).scalar()
    tr = F.floor(n * 6 / 10)
    va = F.floor(n * 2 / 10)
    return ranked.select(
        "Provider",
        F.when(F.col("_r") <= tr, "train").when(F.col("_r") <= tr + va, "valid").otherwise("test").alias("split"),
    )


def cv_folds(spark: SparkSession, base_dir: str, folds: int = 10, seed: int = 1234) -> DataFrame:
    """Ten folds of labelled providers dealt round-robin in seeded order within each fraud class."""
    p = labelled_providers(spark, base_dir).select("Provider", "PotentialFraud")
    return fold_assignment(p, ["Provider"], ["PotentialFraud"], folds, seed).select("Provider", "PotentialFraud", "fold")


# --------------------------------------------------------------------------- scaling
SCALE_FEATURES = ["claims", "reimb", "deduct"]


def provider_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims, reimbursed and deductible sums per labelled provider (0 without claims)."""
    c = claim_rows(spark, base_dir, ["ClaimID", "Provider", "InscClaimAmtReimbursed", "DeductibleAmtPaid"])
    g = c.groupBy("Provider").agg(
        F.count(F.lit(1)).alias("claims"), sum0("InscClaimAmtReimbursed").alias("reimb"), sum0("DeductibleAmtPaid").alias("deduct")
    )
    p = labelled_providers(spark, base_dir).select("Provider", "label")
    return p.join(g, "Provider", "left").select(
        "Provider", "label", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in SCALE_FEATURES]
    )


_SUMMARY_SQL = f"""
WITH g AS (SELECT Provider, count(*) AS claims, coalesce(sum(InscClaimAmtReimbursed), 0) AS reimb,
             coalesce(sum(DeductibleAmtPaid), 0) AS deduct FROM ({STACKED_CLAIMS_SQL}) GROUP BY 1)
SELECT l.Provider, CAST(coalesce(claims, 0) AS DOUBLE) AS claims, CAST(coalesce(reimb, 0) AS DOUBLE) AS reimb,
  CAST(coalesce(deduct, 0) AS DOUBLE) AS deduct FROM provider_labels l LEFT JOIN g ON l.Provider = g.Provider
"""


def robust_scaler(train: DataFrame, features) -> DataFrame:
    """Fit: per feature the median and the interquartile range (1 when it is 0) of the training rows."""
    lf = long_form(train, [], list(features), "feature", "x", cast="double")
    q = exact_quantiles(lf, ["feature"], "x", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return q.select("feature", "median", F.when(F.col("q3") - F.col("q1") == 0, 1.0).otherwise(F.col("q3") - F.col("q1")).alias("iqr"))


def apply_scaler(df: DataFrame, fitted: DataFrame, features, centre: str, spread: str) -> DataFrame:
    """Apply a fitted per-feature (centre, spread) table: (x - centre) / spread.

    The fitted table has one row per feature, so its size is bounded by the
    schema; it is read on the driver and enters the projection as literals,
    keeping the scan a single narrow stage.
    """
    params = {r["feature"]: (r[centre], r[spread]) for r in fitted.collect()}
    cols = [((F.col(f) - F.lit(params[f][0])) / F.lit(params[f][1])).alias(f) for f in features]
    others = [c for c in df.columns if c not in features]
    return df.select(*others, *cols)


def robust_scale(spark: SparkSession, base_dir: str, train: DataFrame | None = None) -> DataFrame:
    """Provider summary features scaled by the training median and interquartile range."""
    s = provider_summary(spark, base_dir)
    t = s if train is None else s.join(train.select("Provider"), "Provider", "left_semi")
    return apply_scaler(s, robust_scaler(t, SCALE_FEATURES), SCALE_FEATURES, "median", "iqr").select("Provider", *SCALE_FEATURES)


ROBUST_SCALE_SQL = f"""
WITH s AS ({_SUMMARY_SQL}),
q AS (SELECT {", ".join(f"quantile_cont({c}, 0.5) AS m_{c}, CASE WHEN quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) = 0 THEN 1.0 ELSE quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) END AS r_{c}" for c in SCALE_FEATURES)} FROM s)
SELECT Provider, {", ".join(f"({c} - m_{c}) / r_{c} AS {c}" for c in SCALE_FEATURES)} FROM s, q
"""


def zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider summary features centred and scaled by mean and sample standard deviation (0 when it is 0)."""
    s = provider_summary(spark, base_dir)
    stats = s.agg(*[F.avg(c).alias(f"m_{c}") for c in SCALE_FEATURES], *[F.stddev_samp(c).alias(f"s_{c}") for c in SCALE_FEATURES])
    cols = []
    for c in SCALE_FEATURES:
        m, sd = stats.select(f"m_{c}").scalar(), stats.select(f"s_{c}").scalar()
        cols.append(F.when(sd > 0, (F.col(c) - m) / sd).otherwise(F.lit(0.0)).alias(c))
    return s.select("Provider", *cols)


ZSCORE_SQL = f"""
WITH s AS ({_SUMMARY_SQL}),
q AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in SCALE_FEATURES)} FROM s)
SELECT Provider, {", ".join(f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END AS {c}" for c in SCALE_FEATURES)} FROM s, q
"""
