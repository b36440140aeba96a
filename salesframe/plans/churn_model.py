"""Churn classifier: features, exact stratified split, training with evaluation, a saved
model for batch scoring, and score metrics.

Accounts are the de-duplicated rows of the churn table. The label is 1 for a
churn label of exactly 'Yes' and 0 for exactly 'No' (after stripping); other
rows are unlabelled. Features leave out the id, every column whose name
contains "churn" (they reveal the outcome), and the location text columns.
Numeric features are zero-filled; every other text column becomes dummies with
the smallest level dropped. Features are standardized with training means and
population deviations, and the model is L2 logistic regression with C = 1.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators import classifier as M
from salesframe.operators import profiling as P
from salesframe.plans.churn_profile import (
    ID_COLUMN,
    LABEL,
    TENURE,
    TOTAL_CHARGES,
    coerce_numeric,
    impute_total_charges,
    label_from_text,
)
from salesframe.session import checkpoint_dir, work_dir
from salesframe.sources.files import read_parquet
from salesframe.sources.store import read_subscribers

EXCLUDE = (ID_COLUMN, "lat_long", "city")
SEED = 42
TEST_FRACTION = 0.2


def model_accounts(raw: DataFrame) -> DataFrame:
    """De-duplicated accounts with numeric charges, imputed totals and a ``label`` column."""
    df = coerce_numeric(P.drop_duplicate_rows(raw), TOTAL_CHARGES)
    df = coerce_numeric(df, TENURE)
    return impute_total_charges(df).withColumn("label", label_from_text(F.col(LABEL)))


def feature_columns(accounts: DataFrame) -> tuple[list[str], list[str]]:
    """(numeric, categorical) feature source columns, in table order."""
    leaking = set(P.columns_matching(accounts, "churn")) | {"label"}
    skip = set(EXCLUDE) | leaking
    return (P.numeric_columns(accounts, exclude=tuple(skip)), P.text_columns(accounts, exclude=tuple(skip)))


def labelled(accounts: DataFrame) -> DataFrame:
    return accounts.filter(F.col("label").isNotNull())


def churn_feature_matrix(raw: DataFrame) -> DataFrame:
    accounts = model_accounts(raw)
    return M.feature_matrix_long(labelled(accounts), *feature_columns(accounts), ID_COLUMN)


def account_labels(raw: DataFrame) -> DataFrame:
    """Id and label of every labelled account."""
    return labelled(raw.select(ID_COLUMN, label_from_text(F.col(LABEL)).alias("label")).distinct())


def split_accounts(raw: DataFrame, seed: int = SEED) -> DataFrame:
    """Id, label and split of every labelled account; only these columns are ordered and numbered."""
    return M.stratified_split(account_labels(raw), "label", ID_COLUMN, TEST_FRACTION, seed)


def split_features(raw: DataFrame, seed: int = SEED) -> tuple[DataFrame, M.FeatureSpec]:
    """Id, label, split and feature vector of every labelled account, kept once for all passes of
    training, and the features found in them.

    An account's id and label tell its split, so accounts aren't joined with a table of splits, which Spark
    would send whole through the driver while it takes it for small.
    """
    checkpoint_dir(raw.sparkSession)
    accounts = labelled(model_accounts(raw))
    numeric, categorical = feature_columns(accounts)
    spec = M.discover_features(accounts, numeric, categorical)
    split = M.split_column(account_labels(raw), "label", ID_COLUMN, TEST_FRACTION, seed)
    return M.feature_rows(accounts, spec, [ID_COLUMN, "label"]).withColumn("split", split).checkpoint(), spec


# ---------------------------------------------------------------------------
# Saved model: coefficients (MLlib format), feature order with levels and scaling, ROC points


def save_model(spark: SparkSession, path: str, model: LogisticRegressionModel, spec: M.FeatureSpec) -> None:
    model.write().overwrite().save(f"{path}/model")
    rows = []
    for i, name in enumerate(spec.names):
        column, level = (name, None) if i < len(spec.numeric) else spec.dummies[i - len(spec.numeric)]
        rows.append((i, name, column, level, spec.means[name], spec.scales[name]))
    spark.createDataFrame(rows, "position int, feature string, source_column string, level string, "
                                "mean double, scale double").coalesce(1).write.mode("overwrite").parquet(
        f"{path}/features")


def load_model(spark: SparkSession, path: str) -> tuple[LogisticRegressionModel, M.FeatureSpec]:
    """Load a saved model; raises FileNotFoundError when none is saved at ``path``."""
    rows = read_parquet(spark, f"{path}/features").orderBy("position").collect()  # written after the model
    model = LogisticRegressionModel.load(f"{path}/model")
    numeric = [r["feature"] for r in rows if r["level"] is None]
    dummies = [(r["source_column"], r["level"]) for r in rows if r["level"] is not None]
    spec = M.FeatureSpec(numeric, dummies, {r["feature"]: r["mean"] for r in rows},
                         {r["feature"]: r["scale"] for r in rows})
    return model, spec


def fit_baseline(features: DataFrame, spec: M.FeatureSpec, path: str) -> DataFrame:
    """Fit the logistic model on the training part, save it at ``path`` and score the held-out part.

    The saved model scores. A fitted one carries its training summary, and with it the session, into every
    task, which fails once the session has observed a query.
    """
    train = features.filter(F.col("split") == "train")
    spec = M.fit_scaling(train, spec)
    save_model(features.sparkSession, path, M.fit_logistic(train, spec, "label"), spec)
    model = LogisticRegressionModel.load(f"{path}/model")
    return M.with_probability(model, M.scaled(features.filter(F.col("split") == "test"), spec), [ID_COLUMN, "label"])


def held_out_metrics(split: DataFrame, scored: DataFrame, groups: DataFrame) -> DataFrame:
    """One row: sizes of both parts, and the metrics of the scored held-out part."""
    metrics = M.classification_metrics(scored, "churn_predicted", "label")
    auc = M.roc_auc(scored, "churn_probability", "label", groups)
    sizes = split.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                      F.count_if(F.col("split") == "test").alias("test_rows"))
    return sizes.crossJoin(metrics).crossJoin(auc).select(  # three one-row aggregates
        "train_rows", "test_rows", "accuracy", "precision", "recall", F.col("auc").alias("roc_auc"))


def train_and_evaluate(raw: DataFrame, path: str, seed: int = SEED) -> DataFrame:
    """Split, standardize, fit, evaluate on the held-out part, and save model and ROC points."""
    features, spec = split_features(raw, seed)
    scored = fit_baseline(features, spec, path).checkpoint()  # read by the curve, its area and the metrics
    groups = M.score_groups(scored, "churn_probability", "label")
    M.roc_curve(scored, "churn_probability", "label", groups).write.mode("overwrite").parquet(f"{path}/roc")
    return held_out_metrics(features, scored, groups)


def compare_models(raw: DataFrame, path: str, seed: int = SEED) -> DataFrame:
    """The logistic baseline and a class-weighted forest, judged on the same held-out accounts.

    Under ``path`` go both models (``logistic``, ``trees``), the forest's ``importances`` and the
    ``predictions`` of both models, from which the metrics are computed.
    """
    spark = raw.sparkSession
    features, spec = split_features(raw, seed)
    baseline = fit_baseline(features, spec, f"{path}/logistic")
    forest = M.fit_balanced_trees(features.filter(F.col("split") == "train"), "label", seed)
    forest.write().save(f"{path}/trees")
    spark.createDataFrame([(n, float(w)) for n, w in zip(spec.names, forest.featureImportances.toArray())],
                          "feature string, importance double").write.parquet(f"{path}/importances")
    saved_forest = RandomForestClassificationModel.load(f"{path}/trees")  # without its training summary, see fit_baseline
    trees = M.with_probability(saved_forest, features.filter(F.col("split") == "test"), [ID_COLUMN, "label"])
    rows = []
    for name, scored in (("logistic", baseline), ("trees", trees)):
        scored.write.parquet(f"{path}/predictions/model={name}")
        saved = spark.read.parquet(f"{path}/predictions/model={name}")
        groups = M.score_groups(saved, "churn_probability", "label")
        rows.append(held_out_metrics(features, saved, groups).select(F.lit(name).alias("model"), "*"))
    return rows[0].unionByName(rows[1])


def batch_score(raw: DataFrame, path: str) -> DataFrame:
    """Score every account (labelled or not) with the model saved at ``path``."""
    model, spec = load_model(raw.sparkSession, path)
    return M.with_probability(model, M.scaled(M.feature_rows(model_accounts(raw), spec, [ID_COLUMN]), spec), [ID_COLUMN])


def model_coefficients(spark: SparkSession, path: str) -> DataFrame:
    """Per standardized feature of the saved model: position and coefficient, plus the intercept (position -1)."""
    model, spec = load_model(spark, path)
    rows = [(-1, "(intercept)", M.centred_intercept(model, spec))] + [
        (i, name, float(w)) for i, (name, w) in enumerate(zip(spec.names, model.coefficients.toArray()))]
    return spark.createDataFrame(rows, "position int, feature string, coefficient double")


# ---------------------------------------------------------------------------
# Metrics of the stored churn score (score / 100 against churn_value)

SCORE = "churn_score"
OUTCOME = "churn_value"


def scored_by_churn_score(raw: DataFrame) -> DataFrame:
    return raw.select(ID_COLUMN, SCORE, OUTCOME).distinct().select(
        F.col(SCORE), F.col(OUTCOME).alias("label"), (F.col(SCORE) > 50).cast("int").alias("predicted"))


def score_classification_metrics(raw: DataFrame) -> DataFrame:
    return M.classification_metrics(scored_by_churn_score(raw), "predicted", "label")


def score_roc_curve(raw: DataFrame) -> DataFrame:
    return M.roc_curve(scored_by_churn_score(raw), SCORE, "label").select(
        "point", F.col("threshold").cast("int"), "fpr", "tpr")


def score_roc_auc(raw: DataFrame) -> DataFrame:
    return M.roc_auc(scored_by_churn_score(raw), SCORE, "label")


# ---------------------------------------------------------------------------
# Jobs: (spark, base) -> DataFrame


def run_stratified_split(spark: SparkSession, base: str) -> DataFrame:
    return split_accounts(read_subscribers(spark, base)).select(ID_COLUMN, "label", "split")


def run_churn_feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    return churn_feature_matrix(read_subscribers(spark, base))


def run_churn_train_evaluate(spark: SparkSession, base: str) -> DataFrame:
    return train_and_evaluate(read_subscribers(spark, base), work_dir(spark, "churn-model"))


def run_churn_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    return compare_models(read_subscribers(spark, base), work_dir(spark, "churn-models"))


def run_churn_batch_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Train and save a model, then score every account from the saved model."""
    path = work_dir(spark, "churn-model")
    raw = read_subscribers(spark, base)
    train_and_evaluate(raw, path).collect()
    return batch_score(raw, path)


def run_churn_model_coefficients(spark: SparkSession, base: str) -> DataFrame:
    path = work_dir(spark, "churn-model")
    train_and_evaluate(read_subscribers(spark, base), path).collect()
    return model_coefficients(spark, path)


def run_score_classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    return score_classification_metrics(read_subscribers(spark, base))


def run_score_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    return score_roc_curve(read_subscribers(spark, base))


def run_score_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return score_roc_auc(read_subscribers(spark, base))
