"""Choosing the volatility model, and forecasting hours whose outcome is unknown."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.operators import models as mdl
from chainpulse.operators import timeseries as ts
from chainpulse.operators.dataset import complete_rows
from chainpulse.plans.common import stage_folder
from chainpulse.plans.hourly.dataset_jobs import with_realized_volatility
from chainpulse.plans.hourly.model_jobs import load_dataset, regressor_split
from chainpulse.schemas import MODEL_FEATURES, VOLATILITY_TARGET
from chainpulse.sinks import replace_table

# Settings to compare for each model: the published ones and a plainer model.
CANDIDATES = {
    "RandomForestRegressor": [mdl.REGRESSORS["RandomForestRegressor"], dict(numTrees=60, maxDepth=5)],
    "GBTRegressor": [mdl.REGRESSORS["GBTRegressor"], dict(maxIter=40, maxDepth=3)],
}
METRICS = ("model_name string, rmse double, mae double, r2 double, train_rows bigint, test_rows bigint, "
           "feature_count bigint, cv_method string, best_params string")
FORECAST = ("hour_bucket timestamp, market_close double, predicted_realized_volatility double, "
            "predicted_realized_volatility_pct double, high_volatility_threshold double, "
            "predicted_high_risk double, model_name string")


def select_models(dataset: DataFrame, candidates: dict[str, Sequence[dict]] = CANDIDATES,
                  folds: int = 3) -> DataFrame:
    """Per model, the best of its candidate settings and its scores on the test rows.

    Settings are compared on the training rows alone, over folds in time order; the
    best is fitted again on all of them and meets the test rows once. With too few
    rows for that, the scores are NULL and the first candidate stands.
    """
    split = regressor_split(dataset).persist()
    rows = []
    try:
        train, test = (split.where(F.col("split") == part).drop("split") for part in ("train", "test"))
        n_train, n_test = train.count(), test.count()
        for kind, settings in candidates.items():
            best, scores = settings[0], {"rmse": None, "mae": None, "r2": None}
            if n_train > folds and n_test:
                best = mdl.choose_settings(train, VOLATILITY_TARGET, kind, settings, folds)
                model = mdl.fit_regressor(train, VOLATILITY_TARGET, kind, **best)
                scores = mdl.regression_metrics(model.transform(test), VOLATILITY_TARGET, "prediction").first()
            rows.append((kind, scores["rmse"], scores["mae"], scores["r2"], n_train, n_test, len(MODEL_FEATURES),
                         f"{folds} folds in time order", ", ".join(f"{k}={v}" for k, v in sorted(best.items()))))
    finally:
        split.unpersist()
    return dataset.sparkSession.createDataFrame(rows, METRICS)


def volatility_model_selection(spark: SparkSession, root: str, dataset: str | None = None,
                               target: str | None = None,
                               candidates: dict[str, Sequence[dict]] = CANDIDATES) -> DataFrame:
    """Tune both volatility regressors and replace the model metrics table."""
    target = target or f"{stage_folder(spark, 'serving')}/volatility_model_metrics"
    replace_table(select_models(load_dataset(spark, root, dataset), candidates), target)
    return spark.read.parquet(target)


def known_and_open(dataset: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hours whose next 24 are known, for training, and the newest ones, whose are not."""
    rows = complete_rows(with_realized_volatility(dataset), MODEL_FEATURES)
    return rows.where(F.col(VOLATILITY_TARGET).isNotNull()), rows.where(F.col(VOLATILITY_TARGET).isNull())


def store_volatility_model(train: DataFrame, path: str, kind: str = "GBTRegressor", **settings) -> None:
    """Fit a regressor and keep it at ``path``, with the threshold of high volatility."""
    model = mdl.fit_regressor(train, VOLATILITY_TARGET, kind, **settings)
    model.write().overwrite().save(f"{path}/model")
    threshold = ts.quantile_threshold(train, VOLATILITY_TARGET, 0.75, 0)
    replace_table(threshold.withColumn("model_name", F.lit(kind)), f"{path}/threshold")


def forecast(rows: DataFrame, path: str) -> DataFrame:
    """Score hours with the model stored at ``path``."""
    spark = rows.sparkSession
    threshold, name = spark.read.parquet(f"{path}/threshold").select("threshold", "model_name").first()
    predicted = F.col("predicted_realized_volatility")
    return PipelineModel.load(f"{path}/model").transform(rows).select(
        "hour_bucket", "market_close", F.col("prediction").alias("predicted_realized_volatility")).select(
        "*", (predicted * 100).alias("predicted_realized_volatility_pct"),
        F.lit(threshold).alias("high_volatility_threshold"),
        mdl.flag_at_least("predicted_realized_volatility", F.lit(threshold)).alias("predicted_high_risk"),
        F.lit(name).alias("model_name"))


def hourly_risk_forecast(spark: SparkSession, root: str, dataset: str | None = None, model: str | None = None,
                         target: str | None = None, **settings) -> DataFrame:
    """Forecast the volatility of the newest hours and replace the forecast table.

    ``model`` names a stored model to score with; without it one is trained on all
    hours whose outcome is known, and stored. Without such hours the table is empty.
    """
    known, newest = known_and_open(load_dataset(spark, root, dataset))
    target = target or f"{stage_folder(spark, 'serving')}/hourly_risk_forecast"
    if model is None and known.limit(1).count():
        model = f"{stage_folder(spark, 'models')}/volatility"
        store_volatility_model(known, model, **settings)
    rows = forecast(newest, model) if model else spark.createDataFrame([], FORECAST)
    replace_table(rows, target)
    return spark.read.parquet(target)
