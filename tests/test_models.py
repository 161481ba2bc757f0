"""Model evaluation: worked cases, brute-force checks, MLlib agreement and
invariants of the fitted classifiers and regressors."""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import functions as F
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.linalg import Vectors

from chainpulse.operators import models as mdl
from chainpulse.plans.hourly import model_jobs as jobs
from helpers import data_root

RULE_CASES = [
    ("spike_rule_confusion", None),
    ("spike_rule_classification_metrics", None),
    ("majority_baseline", ["label"]),
    ("volatility_rule_regression_metrics", None),
    ("risk_scores_rule", ["hour_bucket"]),
]


def _pred(spark, rows):
    return spark.createDataFrame(rows, "label double, prediction double, probability double")


def test_confusion_worked_case(spark):
    rows = ([(1.0, 1.0, 0.9)] * 2 + [(0.0, 1.0, 0.8)] + [(0.0, 0.0, 0.1)] * 3
            + [(1.0, 0.0, 0.2)] * 2)
    pred = _pred(spark, rows)
    c = mdl.confusion_metrics(pred).first()
    assert (c.tp, c.fp, c.tn, c.fn) == (2, 1, 3, 2)
    assert c.precision_positive == pytest.approx(2 / 3)
    assert c.recall_positive == pytest.approx(0.5)
    assert c.f1_positive == pytest.approx(0.5714, abs=1e-4)
    m = mdl.classification_metrics(pred).first()
    assert m.accuracy == pytest.approx(0.625)
    assert m.f1 == pytest.approx(0.6190, abs=1e-4)


def test_zero_denominators_give_zero(spark):
    pred = _pred(spark, [(0.0, 0.0, 0.1), (0.0, 0.0, 0.3)])
    c = mdl.confusion_metrics(pred).first()
    assert (c.precision_positive, c.recall_positive, c.f1_positive) == (0.0, 0.0, 0.0)
    assert mdl.classification_metrics(pred).first().auc is None


def test_auc_matches_pair_count_with_ties(spark):
    rng = np.random.default_rng(7)
    labels = rng.integers(0, 2, 60).astype(float)
    scores = np.round(rng.random(60), 1)  # coarse scores force many ties
    rows = [(float(y), float(s > 0.5), float(s)) for y, s in zip(labels, scores)]
    pos = [s for y, _, s in rows if y == 1]
    neg = [s for y, _, s in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    auc = mdl.exact_auc(_pred(spark, rows)).first().auc
    assert auc == pytest.approx(wins / (len(pos) * len(neg)))


def test_metrics_agree_with_mllib(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(80):
        y = float(rng.integers(0, 2))
        p = float(np.clip(rng.normal(0.35 + 0.3 * y, 0.2), 0, 1))
        rows.append((y, float(p > 0.5), p, Vectors.dense([1 - p, p])))
    df = spark.createDataFrame(rows, ["label", "prediction", "p1", "raw"])
    ours = mdl.classification_metrics(df, score="p1").first()
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(df)
    f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(df)
    auc = BinaryClassificationEvaluator(rawPredictionCol="raw", numBins=0).evaluate(df)
    assert ours.accuracy == pytest.approx(acc)
    assert ours.f1 == pytest.approx(f1)
    assert ours.auc == pytest.approx(auc)


def test_majority_ties_go_to_lower_label(spark):
    train = spark.createDataFrame([(0.0,), (1.0,), (1.0,), (0.0,)], "y double")
    test = spark.createDataFrame([(0.0,), (0.0,), (1.0,)], "y double")
    row = mdl.majority_baseline(train, test, "y").first()
    assert row.majority == 0.0
    assert row.baseline_accuracy == pytest.approx(2 / 3)
    empty = test.where("y > 5")
    assert mdl.majority_baseline(train, empty, "y").first().baseline_accuracy == 0.0


def test_regression_metrics_brute_force(spark):
    rows = [(1.0, 1.5), (2.0, 1.0), (3.0, 3.5), (None, 2.0), (4.0, None)]
    df = spark.createDataFrame(rows, "a double, p double")
    m = mdl.regression_metrics(df, "a", "p").first()
    a = np.array([1.0, 2.0, 3.0])
    p = np.array([1.5, 1.0, 3.5])
    assert m.n == 3
    assert m.rmse == pytest.approx(math.sqrt(np.mean((p - a) ** 2)))
    assert m.mae == pytest.approx(np.mean(np.abs(p - a)))
    assert m.r2 == pytest.approx(1 - np.sum((p - a) ** 2) / np.sum((a - a.mean()) ** 2))


def test_feature_vectors_scale_by_training_deviation(spark):
    pdf = jobs.feature_vectors(spark, data_root("sf0.01")).toPandas()
    feats = np.array(pdf["features"].tolist())
    scaled = np.array(pdf["scaled"].tolist())
    train = feats[(pdf["split"] == "train").to_numpy()]
    std = train.std(axis=0, ddof=1)
    expected = np.where(std > 0, feats / np.where(std > 0, std, 1), 0.0)
    assert feats.shape[1] == 28
    assert np.allclose(scaled, expected, rtol=1e-9, atol=1e-12)


def test_logistic_classifier_invariants(spark):
    root = data_root("sf0.01")
    pred = jobs.direction_logistic_classifier(spark, root).toPandas()
    assert ((pred["probability"] >= 0) & (pred["probability"] <= 1)).all()
    assert ((pred["probability"] > 0.5) == (pred["prediction"] == 1.0)).all()
    from chainpulse.plans.hourly import dataset_jobs
    parts = dataset_jobs.chronological_split(spark, root).toPandas()
    n = len(parts)
    assert len(pred) == n - math.floor(0.8 * n)
    assert parts.loc[parts.split == "train", "hour_bucket"].max() < pred["hour_bucket"].min()


def _planted(spark, n=240, seed=11):
    """Rows built here: 28 noise features, one of which carries the signal."""
    from chainpulse.schemas import MODEL_FEATURES

    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(MODEL_FEATURES)))
    signal = x[:, 20]
    spike = (signal > 0.3).astype(float)
    vol = 0.5 + 0.3 * signal + rng.normal(scale=0.02, size=n)
    rows = [tuple(float(v) for v in x[i]) + (float(i), 100.0, float(spike[i]), float(vol[i]))
            for i in range(n)]
    cols = MODEL_FEATURES + ["hour_bucket", "market_close", "label", "target"]
    df = spark.createDataFrame(rows, cols)
    return df.where(F.col("hour_bucket") < n * 0.8), df.where(F.col("hour_bucket") >= n * 0.8)


@pytest.mark.parametrize("kind", ["LogisticRegression", "RandomForestClassifier", "GBTClassifier"])
def test_classifiers_find_a_planted_signal(spark, kind):
    train, test = _planted(spark)
    model = mdl.fit_classifier(train, "label", kind)
    pred = mdl.class_predictions(model, test, "label")
    acc = mdl.classification_metrics(pred).first().accuracy
    base = mdl.majority_baseline(train, test, "label").first().baseline_accuracy
    assert acc > base + 0.1


@pytest.mark.parametrize("kind", ["RandomForestRegressor", "GBTRegressor"])
def test_regressors_find_a_planted_signal(spark, kind):
    train, test = _planted(spark)
    model = mdl.fit_regressor(train, "target", kind)
    pred = model.transform(test)
    m = mdl.regression_metrics(pred, "target", "prediction").first()
    assert m.r2 > 0.5 and m.rmse >= m.mae >= 0


def test_model_jobs_read_a_stored_dataset(spark):
    from chainpulse.plans.hourly import dataset_jobs

    root = data_root("sf0.01")
    stored = dataset_jobs.hourly_risk_dataset(spark, root)
    path = stored.inputFiles()[0].rsplit("/", 1)[0]
    built = jobs.spike_rule_confusion(spark, root).first()
    reused = jobs.spike_rule_confusion(spark, "/nonexistent", dataset=path).first()
    assert built == reused


def test_regressor_summary_is_exported_by_rmse(spark, tmp_path):
    import csv

    from chainpulse.plans.hourly import dataset_jobs

    dataset = dataset_jobs.hourly_risk_dataset(spark, data_root("sf0.01"))
    out = str(tmp_path / "regressors")
    summary = jobs.compare_regressors(dataset, out).toPandas()
    assert set(summary["model"]) == {"RandomForestRegressor", "GBTRegressor"}
    assert (summary["feature_count"] == 28).all()
    assert ((summary["rmse"] >= summary["mae"]) & (summary["mae"] >= 0)).all()
    part = next((tmp_path / "regressors" / "regressor_summary").glob("part-*.csv"))
    rows = list(csv.DictReader(part.open()))
    rmses = [float(r["rmse"]) for r in rows]
    assert rmses == sorted(rmses) and len(rows) == 2
    preds = spark.read.parquet(f"{out}/predictions/GBTRegressor")
    assert preds.count() == summary["test_rows"].iloc[0]


def test_classifier_summary_is_consistent(spark, tmp_path):
    import csv

    from chainpulse.plans.hourly import dataset_jobs

    dataset = dataset_jobs.hourly_risk_dataset(spark, data_root("sf0.01"))
    out = str(tmp_path / "classifiers")
    summary = jobs.compare_classifiers(dataset, out).toPandas()
    assert len(summary) == 6
    assert (summary[["tp", "fp", "tn", "fn"]].sum(axis=1) == summary["test_rows"]).all()
    assert (summary["feature_count"] == 28).all()
    part = next((tmp_path / "classifiers" / "classifier_summary").glob("part-*.csv"))
    rows = list(csv.DictReader(part.open()))
    labels = [r["label"] for r in rows]
    assert labels == sorted(labels) and len(rows) == 6
    for label in set(labels):
        aucs = [float(r["auc"]) for r in rows if r["label"] == label and r["auc"]]
        assert aucs == sorted(aucs, reverse=True)
