"""Split, metrics, ROC and the churn model: exact sizes, brute-force metrics, held-out accuracy."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from salesframe.operators import classifier as M
from salesframe.plans import churn_model as CM
from salesframe.sources.store import read_subscribers


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_subscribers(spark, sf001)


def test_split_sizes_exact_and_stable_across_partitionings(spark, raw):
    split = CM.split_accounts(raw)
    rows = split.select("customer_id", "label", "split").collect()
    n = len(rows)
    t = math.ceil(0.2 * n)
    test = [r for r in rows if r["split"] == "test"]
    assert len(test) == t
    by_class = {c: sum(1 for r in rows if r["label"] == c) for c in (0, 1)}
    test_class = {c: sum(1 for r in test if r["label"] == c) for c in (0, 1)}
    for c in (0, 1):
        assert math.floor(by_class[c] * t / n) <= test_class[c] <= math.floor(by_class[c] * t / n) + 1
    again = CM.split_accounts(raw.repartition(7)).select("customer_id", "split").collect()
    assert sorted((r["customer_id"], r["split"]) for r in rows) == sorted(tuple(r) for r in again)


def test_feature_matrix_dummies_drop_smallest_level(spark, raw):
    fm = CM.churn_feature_matrix(raw)
    feats = {r["feature"] for r in fm.select("feature").distinct().collect()}
    assert "contract_One year" in feats and "contract_Two year" in feats and "contract_Month-to-month" not in feats
    assert not any(f.startswith(("country_", "city_", "lat_long_", "churn", "customer_id")) for f in feats)
    assert {"count", "total_charges", "monthly_charges", "cltv"} <= feats
    assert fm.filter(F.col("value").isNull()).count() == 0


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_roc_and_auc_against_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 20), 1 if rng.random() < 0.4 else 0) for _ in range(400)]
    df = spark.createDataFrame(rows, "s int, y int")
    auc = M.roc_auc(df, "s", "y").first()["auc"]
    assert auc == pytest.approx(brute_auc([r[0] for r in rows], [r[1] for r in rows]))
    curve = M.roc_curve(df, "s", "y").orderBy("point").collect()
    assert (curve[0]["fpr"], curve[0]["tpr"]) == (0.0, 0.0) and (curve[-1]["fpr"], curve[-1]["tpr"]) == (1.0, 1.0)
    assert len(curve) == len({r[0] for r in rows}) + 1
    area = sum((b["fpr"] - a["fpr"]) * (a["tpr"] + b["tpr"]) / 2 for a, b in zip(curve, curve[1:]))
    assert area == pytest.approx(auc)


def test_metrics_undefined_ratios_are_zero(spark):
    df = spark.createDataFrame([(0, 1), (0, 0)], "p int, y int")
    r = M.classification_metrics(df, "p", "y").first()
    assert (r["precision"], r["recall"], r["accuracy"]) == (0.0, 0.0, 0.5)


def test_score_metrics_match_counts(spark, raw):
    r = CM.score_classification_metrics(raw).first()
    pdf = raw.dropDuplicates().select("churn_score", "churn_value").toPandas()
    pred = pdf["churn_score"] > 50
    tp = int(((pred) & (pdf["churn_value"] == 1)).sum())
    assert r["true_positives"] == tp and r["accuracy"] == pytest.approx(
        float((pred.astype(int) == pdf["churn_value"]).mean()))
    assert CM.score_roc_auc(raw).first()["auc"] == pytest.approx(
        brute_auc(pdf["churn_score"].tolist(), pdf["churn_value"].tolist()))


def test_train_evaluate_save_and_score(spark, raw, scratch_dir):
    metrics = CM.train_and_evaluate(raw, scratch_dir).first()
    n = CM.labelled(CM.model_accounts(raw)).count()
    assert metrics["test_rows"] == math.ceil(0.2 * n) and metrics["train_rows"] + metrics["test_rows"] == n
    assert metrics["roc_auc"] >= 0.70
    scored = CM.batch_score(raw, scratch_dir)
    assert scored.count() == raw.dropDuplicates().count()
    model, spec = CM.load_model(spark, scratch_dir)
    accounts = [r.asDict() for r in CM.model_accounts(raw).limit(50).collect()]
    weights = dict(zip(spec.names, model.coefficients.toArray()))
    want = {}
    for account in accounts:
        values = {c: float(account[c] or 0) for c in spec.numeric}
        values |= {f"{c}_{level}": float((account[c] or "NA") == level) for c, level in spec.dummies}
        margin = M.centred_intercept(model, spec) + sum(
            w * (values[n] - spec.means[n]) / spec.scales[n] for n, w in weights.items())
        want[account["customer_id"]] = 1 / (1 + math.exp(-margin))
    got = {r["customer_id"]: r["churn_probability"] for r in scored.filter(F.col("customer_id").isin(list(want))).collect()}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)
    coefs = CM.model_coefficients(spark, scratch_dir).collect()
    assert len(coefs) == len(spec.names) + 1


def test_accounts_get_their_split_without_a_join(spark, raw, monkeypatch):
    expected = {tuple(r) for r in CM.split_accounts(raw).select("customer_id", "label", "split").collect()}
    monkeypatch.setattr(type(raw), "checkpoint", lambda df, *args, **kwargs: df)  # keeps the plan
    features, _ = CM.split_features(raw)
    assert {tuple(r) for r in features.select("customer_id", "label", "split").collect()} == expected
    assert "Join" not in features._jdf.queryExecution().executedPlan().toString()


def observe_a_query(spark):
    observation = Observation()
    spark.range(3).observe(observation, F.count(F.lit(1)).alias("rows")).collect()
    assert observation.get == {"rows": 3}


def test_models_score_in_a_session_that_observed_a_query(spark, sf0001, scratch_dir):
    observe_a_query(spark)
    compared = CM.compare_models(read_subscribers(spark, sf0001), f"{scratch_dir}/models").collect()
    assert [r["model"] for r in compared] == ["logistic", "trees"]


def test_every_account_is_scored_in_a_session_that_observed_a_query(spark, sf0001):
    observe_a_query(spark)
    accounts = read_subscribers(spark, sf0001).distinct().count()
    assert CM.run_churn_batch_scoring(spark, sf0001).count() == accounts


def test_scoring_without_model_fails(spark, raw, scratch_dir):
    with pytest.raises(FileNotFoundError):
        CM.batch_score(raw, scratch_dir + "/absent")


def test_feature_vectors_hold_numbers_and_levels(spark):
    spec = M.FeatureSpec(["x"], [("c", "b"), ("c", "d"), ("e", "NA")])
    rows = [(1.0, "b", "y"), (None, "d", None), (3.0, "zzz", "y"), (0.0, "a", "y"), (5.0, None, None)]
    found = M.feature_rows(spark.createDataFrame(rows, "x double, c string, e string"), spec, ["x"])
    assert [r["features"].toArray().tolist() for r in found.collect()] == [
        [1, 1, 0, 0], [0, 0, 1, 1], [3, 0, 0, 0], [0, 0, 0, 0], [5, 0, 0, 1]]
    scaling = M.fit_scaling(found, spec)
    values = np.array([r["features"].toArray() for r in found.collect()])
    assert list(scaling.means.values()) == pytest.approx(values.mean(axis=0))
    assert list(scaling.scales.values()) == pytest.approx(values.std(axis=0))


def test_level_names_may_hold_any_text(spark, raw, scratch_dir):
    # Made-up levels with the characters that column references treat specially.
    odd = raw.withColumn("state", F.when(F.col("tenure_months") > 40, "St. X").when(F.col("tenure_months") > 20, "a`b").otherwise("A"))
    matrix = CM.churn_feature_matrix(odd)
    assert {"state_St. X", "state_a`b"} <= {r[0] for r in matrix.select("feature").distinct().collect()}
    models = {r["model"]: r for r in CM.compare_models(odd, scratch_dir).collect()}
    assert models["trees"]["recall"] > models["logistic"]["recall"] and models["trees"]["roc_auc"] >= 0.7
    assert CM.batch_score(odd, scratch_dir + "/logistic").count() == raw.dropDuplicates().count()
    saved = spark.read.parquet(scratch_dir + "/predictions")
    assert saved.groupBy("model").count().select("count").distinct().count() == 1
