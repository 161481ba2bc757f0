"""Model selection in time order, forecasts of open hours, and publishing what is stored."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chainpulse.operators import models as mdl
from chainpulse.operators import timeseries as ts
from chainpulse.plans.hourly import forecast_jobs as jobs
from chainpulse.plans.hourly import model_jobs
from chainpulse.plans.hourly.dataset_jobs import hourly_risk_dataset
from chainpulse.schemas import VOLATILITY_TARGET
from helpers import assert_same_rows, data_root

QUICK = {"RandomForestRegressor": [dict(numTrees=3, maxDepth=2), dict(numTrees=5, maxDepth=4)],
         "GBTRegressor": [dict(maxIter=2, maxDepth=2), dict(maxIter=4, maxDepth=2)]}


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('dataset')}/hours"
    return hourly_risk_dataset(spark, data_root("sf0.01"), path=path).persist()


def test_folds_train_on_the_past_only(spark):
    rows = spark.createDataFrame([(i, i % 7) for i in range(43)], "hour_bucket int, x int").repartition(5)
    folds = mdl.time_folds(rows, 4)
    seen = []
    for train, validate in folds:
        a, b = ([r[0] for r in part.select("hour_bucket").collect()] for part in (train, validate))
        assert a and b and max(a) < min(b)
        seen += b
    assert len(folds) == 4 and len(seen) == len(set(seen)) and max(seen) == 42


def test_the_better_setting_wins(spark):
    # The target follows x closely, which one split cannot tell but several can.
    rows = spark.createDataFrame([(i, float(i % 16), float(i % 16) ** 2) for i in range(320)],
                                 "hour_bucket int, x double, y double")
    rows = rows.select("*", *[F.col("x").alias(f) for f in mdl.MODEL_FEATURES])
    candidates = [dict(numTrees=5, maxDepth=1), dict(numTrees=5, maxDepth=5)]
    assert mdl.choose_settings(rows, "y", "RandomForestRegressor", candidates) == candidates[1]


def test_selection_fills_the_metrics_table_without_looking_at_test_rows(spark, dataset):
    got = {r.model_name: r for r in jobs.select_models(dataset, QUICK).collect()}
    assert set(got) == set(QUICK)
    split = model_jobs.regressor_split(dataset)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    for r in got.values():
        assert (r.train_rows, r.test_rows, r.feature_count) == (counts["train"], counts["test"], 28)
        assert r.rmse >= r.mae >= 0 and r.r2 <= 1
    first_test = split.where("split = 'test'").agg(F.min("hour_bucket")).first()[0]
    # Other features from the split on: other test scores, the same choice.
    spoilt = [f for f in mdl.MODEL_FEATURES if f not in ("market_return_1h", "is_anomaly_numeric")]
    spoiled = dataset.withColumns({f: F.when(F.col("hour_bucket") < F.lit(first_test), F.col(f)).otherwise(1e6)
                                   for f in spoilt})
    again = {r.model_name: r for r in jobs.select_models(spoiled, QUICK).collect()}
    assert {k: r.best_params for k, r in again.items()} == {k: r.best_params for k, r in got.items()}
    assert all(again[k].rmse != got[k].rmse for k in got)


def test_too_few_rows_give_null_scores(dataset):
    rows = jobs.select_models(dataset.limit(3), QUICK).collect()
    assert [r.model_name for r in rows] == list(QUICK) and all(r.rmse is None and r.r2 is None for r in rows)


def test_open_hours_are_forecast_and_never_trained_on(spark, dataset, tmp_path):
    known, newest = jobs.known_and_open(dataset)
    jobs.store_volatility_model(known, f"{tmp_path}/model", maxIter=3, maxDepth=2)
    rows = jobs.forecast(newest, f"{tmp_path}/model").orderBy("hour_bucket").collect()
    trained = {r[0] for r in known.select("hour_bucket").collect()}
    assert 0 < len(rows) <= 24 and min(r.hour_bucket for r in rows) > max(trained)
    targets = sorted(r[0] for r in known.select(VOLATILITY_TARGET).collect())
    for r in rows:
        assert r.high_volatility_threshold == targets[-(-3 * len(targets) // 4) - 1]
        assert r.predicted_high_risk == float(r.predicted_realized_volatility >= r.high_volatility_threshold)


def test_without_known_hours_the_forecast_is_empty(spark, dataset, tmp_path):
    last = dataset.orderBy(F.desc("hour_bucket")).limit(5)
    last.write.parquet(f"{tmp_path}/last")
    assert jobs.hourly_risk_forecast(spark, "", dataset=f"{tmp_path}/last").count() == 0


SET = ", ".join(f"{c} {'timestamp' if c == 'hour_bucket' else 'double'}" for c in model_jobs.REGRESSION_COLUMNS)


def test_stored_predictions_are_published_unchanged(spark, tmp_path):
    import datetime as dt
    folder, target = f"{tmp_path}/sets", f"{tmp_path}/table"
    rows = [(dt.datetime(2024, 1, 1, h), 1.0 * h, 0.1, None if h == 2 else 0.2, 10.0, 20.0, 0.15, 0.0, 1.0) for h in range(5)]
    spark.createDataFrame(rows, SET).write.parquet(f"{folder}/one")
    spark.createDataFrame(rows[:2], SET).write.parquet(f"{folder}/other")
    spark.createDataFrame(rows, SET).drop("predicted_high_risk").write.parquet(f"{folder}/short")
    got = model_jobs.volatility_prediction_publish(spark, "", "one", target, predictions=folder)
    expected = spark.createDataFrame(rows, SET).toPandas()
    assert_same_rows(got, expected, ["hour_bucket"])
    assert {(r.model_name, r.created_at) for r in got.collect()} == {("one", got.first().created_at)}
    for name in ("short", "absent"):
        with pytest.raises(Exception):
            model_jobs.publish_stored_predictions(spark, folder, name, target)
    assert_same_rows(spark.read.parquet(target), expected, ["hour_bucket"])


@pytest.mark.parametrize("q", [0.0, 0.1, 0.5, 0.75, 0.999, 1.0])
def test_exact_quantile_equals_the_buffered_one(spark, q):
    # Two thirds of the values are one number, which must not stall the search.
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.lit(0.25)).when(F.col("id") % 30 > 0, F.sin("id")).alias("v"))
    expected = ts.quantile_threshold(rows, "v", q, 0).first()[0]
    for few in (1, 50, 10_000):
        assert ts.exact_quantile(rows, "v", q, few).collect() == [(expected,)]
    assert ts.exact_quantile(rows.limit(0), "v", q).collect() == [(None,)]


def test_auc_over_ranges_equals_the_pair_count(spark):
    rows = [(float(i * 7 % 5 > 2), float(i * 13 % 17)) for i in range(200)]
    pos, neg = ([s for y, s in rows if y == k] for k in (1, 0))
    pairs = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    pred = spark.createDataFrame(rows, "label double, probability double").repartition(7)
    for ranges in (2, 5, 256):
        assert mdl.exact_auc(pred, ranges=ranges).first()[0] == pytest.approx(pairs)
