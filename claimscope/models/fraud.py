"""Fraud models on provider features: fits, scores and their evaluation.

Provider tables are small relative to the claims (one row per provider), but
every fit here is a Spark ML estimator, so the same code runs on a provider
table of any size.  Only bounded model artefacts reach the driver: the
coefficients, tree importances and network weights, and scaler parameters with
one value per feature.

Where Spark ML lacks an option the fraud models call for, the closest Spark
form is used and stated in the docstring: a depth cap for the forest's leaf
limit, and kernel values with landmarks with a linear SVM for the RBF kernel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.errors import UnsupportedOperationException
from pyspark.ml.classification import (
    LinearSVC,
    MultilayerPerceptronClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.models.bagging import accuracy_losses, fit_bagged, out_of_bag_error
from claimscope.models.kernel import fit_kernel_map
from claimscope.models.logistic import L1Logistic
from claimscope.models.machines import FoldMachines
from claimscope.models.network import fit_network, input_derivatives
from claimscope.models.proximity import leaf_proximity
from claimscope.models.votes import with_votes
from claimscope.operators.evaluation import auc_table, confusion_cells, metric_columns
from claimscope.operators.sampling import fold_assignment
from claimscope.plans.evaluation import apply_scaler, robust_scaler, split_random, split_stratified
from claimscope.plans.provider import (
    claims_per_provider,
    provider_amount_sums,
    provider_claim_base,
    provider_distinct_codes,
    provider_physician_counts,
)
from claimscope.session import checkpoint_root, scratch_table, small_tasks
from claimscope.sources.claims import delivered_claims, labelled_providers
from claimscope.sources.tables import ANNUAL_COLUMNS, PHYSICIAN_COLUMNS

# Inverse L1 strength and iteration cap of the logistic fraud model.
LOGREG_C = 0.0316228
LOGREG_MAX_ITER = 500
# Stopping tolerances: the share by which a step can still improve the logistic model, and the SVM solver's (libsvm's default).
LOGREG_TOL, SVM_TOL = 1e-8, 1e-3
# Random forest size: trees, candidate features per split, depth cap (2^4 = 16 <= 25 leaves).
RF_TREES, RF_MTRY, RF_DEPTH = 300, 33, 4
# Network: hidden units, weight decay, iterations, number of input features.
MLP_HIDDEN, MLP_DECAY, MLP_ITER, MLP_INPUTS = 5, 1.0, 250, 20
# RBF SVM: kernel width, cost.
SVM_GAMMA, SVM_COST = 0.5, 5.0
# Iteration caps of every SVM fit (single or in the grid search) and of the GLM.
SVM_ITER, GLM_ITER = 100, 100
SEED = 100


# Claim and beneficiary columns that the provider features are made of.
CLAIM_INPUTS = [
    *["Provider", "admitted", "InscClaimAmtReimbursed", "DeductibleAmtPaid", "ClaimStartDt", "ClaimEndDt", "AdmissionDt", "DischargeDt"],
    *[*PHYSICIAN_COLUMNS, "ClmAdmitDiagnosisCode", "DiagnosisGroupCode"],
]
BENE_INPUTS = ["DOB", "RenalDiseaseIndicator", *ANNUAL_COLUMNS]


# --------------------------------------------------------------------------- features
def model_features(spark: SparkSession, base_dir: str, providers: DataFrame | None = None) -> DataFrame:
    """Provider features for the fraud models (0 for providers without claims).

    Columns of the amount sums, physician counts, distinct codes and claim
    counts per provider, left-joined onto ``providers`` (default: the labelled
    providers with their label).
    """
    if providers is None:
        providers = labelled_providers(spark, base_dir).select("Provider", "label")
    claims = delivered_claims(spark, base_dir)
    with small_tasks(spark, claims), scratch_table(provider_claim_base(spark, base_dir, CLAIM_INPUTS, BENE_INPUTS).drop("ClaimID"), "claim_base") as rows:
        parts = [
            provider_amount_sums(spark, base_dir, rows),
            provider_physician_counts(spark, base_dir, rows),
            provider_distinct_codes(spark, base_dir, rows),
            claims_per_provider(spark, base_dir, rows).select("Provider", "claims", "ip_claims", "benes"),
        ]
        out = providers
        names = []
        for p in parts:
            out = out.join(p, "Provider", "left")
            names += [c for c in p.columns if c != "Provider"]
        table = out.select(*providers.columns, *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in names])
        return materialize(table)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a provider table with a reliable checkpoint.

    Model fitting runs many jobs over the same small table; without the cut each
    job would recompute the claim aggregations underneath it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("Provider", "PotentialFraud", "label", "split", "fold")]


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def robust_scaled(df: DataFrame, features: Sequence[str], train_filter=None) -> DataFrame:
    """Robust scaling (median, IQR; IQR 0 becomes 1) fitted on the rows passing ``train_filter``."""
    train = df if train_filter is None else df.where(train_filter)
    return apply_scaler(df, robust_scaler(train, features), list(features), "median", "iqr")


def p_fraud(col: str = "probability"):
    return vector_to_array(F.col(col))[1]


# --------------------------------------------------------------------------- logistic regression
def l1_logistic(n_train: int, max_iter: int = LOGREG_MAX_ITER, c: float = LOGREG_C) -> L1Logistic:
    """L1 logistic regression matching the objective C * sum(w_i loss_i) + |beta|_1.

    The mean of w_i loss_i is minimised, with weights that sum to n, so the penalty is 1 / (C * n).
    The intercept is not penalised.
    """
    return L1Logistic(1.0 / (c * max(n_train, 1)), max_iter, LOGREG_TOL)


def balanced_weights(df: DataFrame) -> DataFrame:
    """Class weights n / (2 * n_class), from one grouped count joined back on the label."""
    counts = df.groupBy("label").agg(F.count(F.lit(1)).alias("_nc"))
    n = df.agg(F.count(F.lit(1))).scalar()
    return df.join(counts, "label").withColumn("w", n / (2 * F.col("_nc"))).drop("_nc")


def fit_logreg_scores(data: DataFrame, features: Sequence[str], train_filter) -> tuple[DataFrame, object]:
    """Robust-scale on the training rows, fit the balanced L1 logistic model, score every row."""
    scaled = assemble(robust_scaled(data, features, train_filter), features)
    train = balanced_weights(scaled.where(train_filter))
    model = l1_logistic(train.count()).fit(train)
    return model.transform(scaled).withColumn("probability", p_fraud()), model


def fit_logreg_l1(spark: SparkSession, base_dir: str) -> DataFrame:
    """L1, class-balanced logistic regression on the stratified 80% split; fraud probability per provider."""
    split = split_stratified(spark, base_dir).select("Provider", "split")
    data = materialize(model_features(spark, base_dir).join(split, "Provider"))
    feats = feature_columns(data)
    scored, _ = fit_logreg_scores(data, feats, F.col("split") == "train")
    return scored.select("Provider", "split", F.col("label").cast("int"), F.col("probability").cast("double"))


def random_split_80(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 80/20 random split: train and validation parts of the 60/20/20 split merged."""
    s = split_random(spark, base_dir)
    return s.select("Provider", F.when(F.col("split") == "test", "test").otherwise("train").alias("split"))


# --------------------------------------------------------------------------- GLM
def fit_glm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unpenalised binomial GLM (IRLS) on unscaled features; coefficient table with Wald tests.

    A feature that is the exact sum of others is left out of the fit, whose normal
    equations would be singular, and listed with null values.
    """
    split = random_split_80(spark, base_dir)
    data = model_features(spark, base_dir).join(split, "Provider")
    feats = [c for c in feature_columns(data) if c != "all_phys"]
    train = assemble(materialize(data.where(F.col("split") == "train")), feats)
    glm = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="features", labelCol="label", maxIter=GLM_ITER)
    model = glm.fit(train)
    terms = feats + ["(Intercept)"]
    est = list(model.coefficients.toArray()) + [model.intercept]
    rows = [(t, float(e), _f(s), _f(z), _f(p)) for t, e, (s, z, p) in zip(terms, est, wald_tests(model))]
    rows.append(("all_phys", None, None, None, None))  # the sum of three others has no coefficient of its own
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z double, p_value double")


def wald_tests(model: GeneralizedLinearRegressionModel) -> list[tuple]:
    """Standard error, z and p for each coefficient, then the intercept; nulls if the normal equations were singular."""
    summary = model.summary
    try:
        return list(zip(summary.coefficientStandardErrors, summary.tValues, summary.pValues))
    except UnsupportedOperationException:
        return [(None, None, None)] * (model.numFeatures + 1)


def _f(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


# --------------------------------------------------------------------------- random forest
def forest(trees: int = RF_TREES, mtry: int = RF_MTRY, n_features: int = 0, seed: int = SEED) -> RandomForestClassifier:
    """Bootstrap random forest; ``mtry`` candidates per split (all when fewer), depth 4 so at most 16 leaves."""
    k = min(mtry, n_features) if n_features else mtry
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=trees,
        featureSubsetStrategy=str(max(k, 1)),
        maxDepth=RF_DEPTH,
        bootstrap=True,
        seed=seed,
    )


def _rf_data(spark: SparkSession, base_dir: str):
    split = random_split_80(spark, base_dir)
    data = materialize(model_features(spark, base_dir).join(split, "Provider"))
    feats = feature_columns(data)
    return assemble(data, feats), feats


def fit_rf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest on the 80% random split; share of trees that vote fraud per labelled provider."""
    data, feats = _rf_data(spark, base_dir)
    model = forest(n_features=len(feats)).fit(data.where(F.col("split") == "train"))
    return with_votes(model, data).select("Provider", "split", F.col("label").cast("int"), F.col("votes").alias("probability"))


def tune_rf(spark: SparkSession, base_dir: str, step: float = 1.2, improve: float = 0.001, trees: int = RF_TREES) -> DataFrame:
    """Search candidate features per split from floor(sqrt(p)) by factor ``step`` while the out-of-bag error improves.

    The error of each candidate is measured on the training providers, each judged by the trees grown without it.
    """
    data, feats = _rf_data(spark, base_dir)
    train = materialize(data.where(F.col("split") == "train").select("Provider", "label", "features"))
    errors: dict[int, float] = {}

    def err(m: int) -> float:
        if m not in errors:
            errors[m] = out_of_bag_error(fit_bagged(train, forest(mtry=m, n_features=len(feats)), trees, SEED), train)
        return errors[m]

    start = max(1, math.isqrt(len(feats)))
    for direction in (1, -1):
        best = start
        while True:
            tried = round(best * step**direction)
            tried = tried if tried != best else best + direction
            if not 1 <= tried <= len(feats) or err(best) == 0 or err(best) - err(tried) <= improve * err(best):
                break
            best = tried
    err(start)
    return spark.createDataFrame(sorted(errors.items()), "mtry int, oob_error double")


def rf_accuracy_importance(spark: SparkSession, base_dir: str, trees: int = RF_TREES) -> DataFrame:
    """Accuracy that the forest loses when a feature is shuffled: mean over the trees, and the same in standard errors.

    Each tree is judged on the training providers that its bootstrap sample left out.
    """
    data, feats = _rf_data(spark, base_dir)
    train = materialize(data.where(F.col("split") == "train").select("Provider", "label", "features"))
    bagged = fit_bagged(train, forest(n_features=len(feats)), trees, SEED)
    return loss_table(accuracy_losses(bagged, train, feats, SEED))


def loss_table(losses: DataFrame) -> DataFrame:
    """``feature, importance, scaled, rank`` from the losses of each tree; one row per feature."""
    error = F.stddev_samp("loss") / F.sqrt(F.count("loss"))
    found = losses.groupBy("feature").agg(F.avg("loss").alias("importance"), error.alias("error"))
    scaled = F.when(F.col("error") > 0, F.col("importance") / F.col("error")).otherwise(0.0)
    ranked = sorted(found.select("feature", "importance", scaled.alias("scaled")).collect(), key=lambda r: (-r.scaled, r.feature))
    return losses.sparkSession.createDataFrame([(*r, k + 1) for k, r in enumerate(ranked)], "feature string, importance double, scaled double, rank int")


def rf_importance(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Top-k features of the forest by impurity decrease (Spark's normalised importances)."""
    data, feats = _rf_data(spark, base_dir)
    model = forest(n_features=len(feats)).fit(data.where(F.col("split") == "train"))
    return importance_table(spark, feats, model.featureImportances.toArray(), k)


def importance_table(spark: SparkSession, feats: Sequence[str], values, k: int) -> DataFrame:
    ranked = sorted(zip(feats, [float(v) for v in values]), key=lambda t: (-t[1], t[0]))[:k]
    rows = [(f, v, i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def rf_proximity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of trees that put two labelled providers in the same leaf, for every pair with a common leaf.

    Leaf ids per tree come from the forest's ``leafCol``. The output is by
    definition one row per co-leaf pair.
    """
    data, feats = _rf_data(spark, base_dir)
    model = forest(n_features=len(feats)).fit(data.where(F.col("split") == "train"))
    model.setLeafCol("leaves")
    leaves = materialize(model.transform(data).select("Provider", vector_to_array("leaves").cast("array<smallint>").alias("leaves")))
    return leaf_proximity(leaves)


# --------------------------------------------------------------------------- neural network
def _mlp_inputs(spark: SparkSession, base_dir: str):
    data, feats = _rf_data(spark, base_dir)
    model = forest(n_features=len(feats)).fit(data.where(F.col("split") == "train"))
    imp = sorted(zip(feats, model.featureImportances.toArray()), key=lambda t: (-t[1], t[0]))
    top = [f for f, _ in imp[:MLP_INPUTS]]
    raw = assemble(data.drop("features"), top, "raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(raw.where(F.col("split") == "train"))
    return scaler.transform(raw), top


def mlp(train: DataFrame) -> MultilayerPerceptronClassificationModel:
    """The fraud network: five hidden units, weight decay 1."""
    return fit_network(train, MLP_HIDDEN, MLP_DECAY, MLP_ITER, SEED)


def fit_mlp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neural network on the 20 most important forest features, scaled on the training split."""
    data, top = _mlp_inputs(spark, base_dir)
    model = mlp(data.where(F.col("split") == "train"))
    return model.transform(data).select("Provider", "split", F.col("label").cast("int"), p_fraud().cast("double").alias("probability"))


def garson_importance(weights: np.ndarray, n_in: int, n_hidden: int) -> np.ndarray:
    """Connection-weight importance of each input (Garson), normalised to sum 1.

    Spark stores each layer as an (outputs x inputs) column-major matrix
    followed by the biases.  With two softmax outputs the fraud logit moves with
    the difference of the two output weights of a hidden unit.
    """
    w1 = weights[: n_in * n_hidden].reshape(n_in, n_hidden)
    off = n_in * n_hidden + n_hidden
    w2 = weights[off : off + n_hidden * 2].reshape(n_hidden, 2)
    out = np.abs(w2[:, 1] - w2[:, 0])
    share = np.abs(w1) / np.abs(w1).sum(axis=0, keepdims=True)
    imp = (share * out[None, :]).sum(axis=1)
    return imp / imp.sum()


def mlp_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of each network input by its connection weights."""
    data, top = _mlp_inputs(spark, base_dir)
    model = mlp(data.where(F.col("split") == "train"))
    imp = garson_importance(model.weights.toArray(), len(top), MLP_HIDDEN)
    return spark.createDataFrame([(f, float(v)) for f, v in zip(top, imp)], "feature string, importance double")


def mlp_derivatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the fraud probability of the training providers reacts to each network input: mean, deviation and mean square of its derivative."""
    data, top = _mlp_inputs(spark, base_dir)
    train = materialize(data.where(F.col("split") == "train"))
    found = input_derivatives(mlp(train), train)
    rows = [(f, float(m), math.sqrt(max(0.0, sq - m * m)), float(sq)) for f, (m, sq) in zip(top, found)]
    return spark.createDataFrame(rows, "feature string, mean double, deviation double, mean_square double")


# --------------------------------------------------------------------------- RBF SVM
def linear_svm(n_train: int, cost: float = SVM_COST) -> LinearSVC:
    """Hinge-loss SVM matching 0.5 |w|^2 + C * sum(hinge): regParam = 1 / (C * n)."""
    penalty = 1.0 / (cost * max(n_train, 1))
    return LinearSVC(featuresCol="kernel", labelCol="label", regParam=penalty, maxIter=SVM_ITER, tol=SVM_TOL, standardization=False)


def _svm_data(spark: SparkSession, base_dir: str, split: DataFrame | None = None):
    split = random_split_80(spark, base_dir) if split is None else split
    data = materialize(model_features(spark, base_dir).join(split, "Provider"))
    feats = feature_columns(data)
    scaled = materialize(assemble(robust_scaled(data, feats, F.col("split") == "train"), feats))
    return scaled, feats


def svm_scores(model, df: DataFrame) -> DataFrame:
    decision = vector_to_array(F.col("rawPrediction"))[1]
    return model.transform(df).withColumn("decision", decision).withColumn("probability", 1 / (1 + F.exp(-F.col("decision"))))


def fit_svm_rbf(spark: SparkSession, base_dir: str) -> DataFrame:
    """RBF-kernel SVM (kernel values with landmarks + linear SVM) on robust-scaled features.

    The probability is the logistic function of the decision value, so it orders
    providers exactly as the decision does.
    """
    data, _ = _svm_data(spark, base_dir)
    data = materialize(fit_kernel_map(data.where(F.col("split") == "train"), SVM_GAMMA).add_to(data))
    train = data.where(F.col("split") == "train")
    model = linear_svm(train.count()).fit(train)
    s = svm_scores(model, data)
    return s.select(
        "Provider",
        "split",
        F.col("label").cast("int"),
        "decision",
        F.when(F.col("decision") > 0, "Yes").otherwise("No").alias("class"),
        "probability",
    )


# --------------------------------------------------------------------------- cross-validation
def fold_metrics(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Accuracy, kappa, AUC and log-loss per group of (label, probability, prediction) rows."""
    cells = metric_columns(confusion_cells(scored, "prediction", groups=groups)).select(*groups, "accuracy", "kappa")
    auc = auc_table(scored.withColumnRenamed("probability", "score"), groups=groups).select(*groups, "auc")
    p = F.least(F.greatest(F.col("probability"), F.lit(1e-15)), F.lit(1 - 1e-15))
    ll = scored.groupBy(*groups).agg(F.avg(-F.when(F.col("label") == 1, F.log(p)).otherwise(F.log(1 - p))).alias("log_loss"))
    return cells.join(auc, list(groups)).join(ll, list(groups))


def cv_metrics(spark: SparkSession, base_dir: str, folds: int = 10) -> DataFrame:
    """Ten-fold cross-validated accuracy, kappa, AUC and log-loss of the forest, plus their means (fold -1)."""
    f = fold_assignment(labelled_providers(spark, base_dir).select("Provider", "PotentialFraud"), ["Provider"], ["PotentialFraud"], folds, 1234)
    data = materialize(model_features(spark, base_dir).join(f.select("Provider", "fold"), "Provider"))
    feats = feature_columns(data)
    data = assemble(data, feats)

    def fold_scores(k: int) -> DataFrame:
        model = forest(n_features=len(feats)).fit(data.where(F.col("fold") != k))
        scored = with_votes(model, data.where(F.col("fold") == k))
        return scored.select("fold", "label", (F.col("votes") > 0.5).cast("double").alias("prediction"), F.col("votes").alias("probability"))

    # The fold fits are independent Spark jobs; they are submitted concurrently.
    with ThreadPoolExecutor(max_workers=folds) as pool:
        parts = list(pool.map(fold_scores, range(folds)))
    scored = parts[0]
    for s in parts[1:]:
        scored = scored.unionByName(s)
    per = fold_metrics(scored, ["fold"]).select(F.col("fold").cast("int"), "accuracy", "kappa", "auc", "log_loss")
    mean = per.agg(F.lit(-1).alias("fold"), *[F.avg(c).alias(c) for c in ("accuracy", "kappa", "auc", "log_loss")])
    out = per.unionByName(mean)
    return out


GRID_GAMMA = [0.1, 0.5, 1.0, 2.0]
GRID_COST = [1.0, 5.0, 10.0]


def svm_grid(spark: SparkSession, base_dir: str, folds: int = 10) -> DataFrame:
    """Grid of RBF SVM kernel width and cost scored by ten-fold cross-validated accuracy.

    One kernel map per kernel width; the machines of all costs and folds are fitted in common
    passes over the providers. Each is fitted without its fold and judged on it.
    """
    split = random_split_80(spark, base_dir)
    data, _ = _svm_data(spark, base_dir, split)
    train = data.where(F.col("split") == "train")
    labels = labelled_providers(spark, base_dir).select("Provider", "PotentialFraud")
    f = fold_assignment(train.select("Provider").join(labels, "Provider"), ["Provider"], ["PotentialFraud"], folds, 1234)
    train = materialize(train.join(f.select("Provider", "fold"), "Provider"))

    def search(g: float) -> list[tuple[float, float, float]]:
        machines = FoldMachines(fit_kernel_map(train, g), GRID_COST, folds, SVM_ITER, SVM_TOL)
        return [(g, c, a) for c, a in zip(GRID_COST, machines.accuracies(train))]

    # Kernel widths are searched concurrently: each search submits its own Spark jobs.
    with ThreadPoolExecutor(max_workers=len(GRID_GAMMA)) as pool:
        rows = [r for part in pool.map(search, GRID_GAMMA) for r in part]
    best = sorted(rows, key=lambda r: (-r[2], r[1], r[0]))[0]
    out = [(g, c, a, (g, c) == (best[0], best[1])) for g, c, a in rows]
    return spark.createDataFrame(out, "gamma double, cost double, accuracy double, best boolean")
