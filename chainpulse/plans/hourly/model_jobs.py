"""Model jobs over the stored hourly risk dataset: rule-based baselines, the
three classifiers, the two volatility regressors, their comparison summaries,
published predictions and dashboard panels.

Every job starts from the dataset stage written by ``hourly_risk_dataset``, so
the raw scans run once per job and model fitting reads compact Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.operators import models as mdl
from chainpulse.operators import timeseries as ts
from chainpulse.operators.dataset import model_rows
from chainpulse.plans.common import stage_folder
from chainpulse.plans.hourly.dataset_jobs import (
    CHAIN_FEATURE_COLUMNS,
    DATASET_COLUMNS,
    hourly_risk_dataset,
    with_realized_volatility,
)
from chainpulse.schemas import DIRECTION_LABEL, MODEL_FEATURES, SPIKE_LABEL, VOLATILITY_TARGET
from chainpulse.sinks import export_csv, replace_table, write_stage
from chainpulse.sources.files import read_stage

LABELS = (DIRECTION_LABEL, SPIKE_LABEL)


def load_dataset(spark: SparkSession, root: str,
                 dataset: str | None = None) -> DataFrame:
    """The labelled hourly dataset: read from a stored stage when ``dataset``
    names one (so several model jobs share one build and none rescans the raw
    transactions), otherwise built from the tables under ``root``."""
    if dataset:
        return read_stage(spark, dataset, DATASET_COLUMNS + CHAIN_FEATURE_COLUMNS)
    return hourly_risk_dataset(spark, root)


def split_dataset(dataset: DataFrame, label: str, extra: Sequence[str] = ()) -> DataFrame:
    """Clean rows for ``label`` with the chronological 80/20 ``split`` column."""
    return ts.chronological_split(model_rows(dataset, label, MODEL_FEATURES, extra))


def _train_test(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def _has_rows(df: DataFrame) -> bool:
    return df.limit(1).count() > 0


CLASS_PREDICTION_SCHEMA = ("hour_bucket timestamp, market_close double, label double, "
                           "prediction double, probability double")
CLASS_PREDICTION_COLUMNS = ["hour_bucket", "market_close", "label", "prediction", "probability"]


# ---------------------------------------------------------------- rule-based

def rule_spike_predictions(dataset: DataFrame) -> DataFrame:
    """Spike predictions of a rule: the trailing 24-hour absolute return reaches
    its training 0.75 quantile. Scored on the chronological test rows."""
    train, test = _train_test(split_dataset(dataset, SPIKE_LABEL))
    thr = ts.quantile_threshold(train, "market_abs_return_24h", 0.75, 0).select("threshold")
    t = thr.scalar()
    return test.select("hour_bucket", "market_close",
                       F.col(SPIKE_LABEL).alias("label"),
                       mdl.flag_at_least("market_abs_return_24h", t).alias("prediction"),
                       F.col("market_abs_return_24h").alias("probability"))


def spike_rule_classification_metrics(spark: SparkSession, root: str,
                                      dataset: str | None = None) -> DataFrame:
    """Accuracy, weighted F1 and exact AUC of the rule-based spike predictor."""
    return mdl.classification_metrics(rule_spike_predictions(load_dataset(spark, root, dataset)))


def spike_rule_confusion(spark: SparkSession, root: str,
                         dataset: str | None = None) -> DataFrame:
    """Confusion counts and positive-class scores of the rule-based spike predictor."""
    return mdl.confusion_metrics(rule_spike_predictions(load_dataset(spark, root, dataset)))


def majority_baseline(spark: SparkSession, root: str, labels: Sequence[str] = LABELS,
                      dataset: str | None = None) -> DataFrame:
    """Test accuracy of the commonest training label, one row per label."""
    data = load_dataset(spark, root, dataset)
    out = None
    for label in labels:
        train, test = _train_test(split_dataset(data, label))
        row = mdl.majority_baseline(train, test, label).select(
            F.lit(label).alias("label"), "majority", "baseline_accuracy")
        out = row if out is None else out.unionByName(row)
    return out


def rule_volatility_predictions(dataset: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train and test rows for the trailing-volatility rule: the prediction of
    forward realized volatility is the realized volatility of the last 24 rows."""
    rows = split_dataset(with_realized_volatility(dataset), VOLATILITY_TARGET)
    train, test = _train_test(rows)
    test = test.select("hour_bucket", "market_close",
                       F.col(VOLATILITY_TARGET).alias("actual_realized_volatility"),
                       F.col("trailing_volatility_24h").alias("predicted_realized_volatility"))
    return train, test


def volatility_rule_regression_metrics(spark: SparkSession, root: str,
                                       dataset: str | None = None) -> DataFrame:
    """RMSE, MAE and R² of the trailing-volatility predictor on test rows."""
    _, test = rule_volatility_predictions(load_dataset(spark, root, dataset))
    return mdl.regression_metrics(test, "actual_realized_volatility",
                                  "predicted_realized_volatility")


def risk_scores_rule(spark: SparkSession, root: str,
                     dataset: str | None = None) -> DataFrame:
    """Percent volatility and high-risk flags of the trailing-volatility predictor
    against the training 0.75 quantile of actual volatility."""
    train, test = rule_volatility_predictions(load_dataset(spark, root, dataset))
    t = ts.quantile_threshold(train, VOLATILITY_TARGET, 0.75, 0).select("threshold").scalar()
    scored = mdl.risk_scores(test, t)
    return scored.select("hour_bucket",
                         F.col("actual_realized_volatility_pct").alias("actual_pct"),
                         F.col("predicted_realized_volatility_pct").alias("predicted_pct"),
                         F.col("high_volatility_threshold").alias("threshold"),
                         "actual_high_volatility", "predicted_high_risk")


# ---------------------------------------------------------------- features

def feature_vectors(spark: SparkSession, root: str, label: str = DIRECTION_LABEL,
                    dataset: str | None = None) -> DataFrame:
    """The 28 features in model order, raw and divided by the training deviation."""
    rows = split_dataset(load_dataset(spark, root, dataset), label)
    if not _has_rows(rows.where(F.col("split") == "train")):
        return spark.createDataFrame([], "hour_bucket timestamp, split string, "
                                         "features array<double>, scaled array<double>")
    assembler = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="raw")
    assembled = assembler.transform(rows)
    scaler = StandardScaler(inputCol="raw", outputCol="scaled_vec", withMean=False, withStd=True)
    model = scaler.fit(assembled.where(F.col("split") == "train"))
    return model.transform(assembled).select(
        "hour_bucket", "split", vector_to_array("raw").alias("features"),
        vector_to_array("scaled_vec").alias("scaled"))


# ---------------------------------------------------------------- classifiers

def fit_and_score(train: DataFrame, test: DataFrame, label: str, kind: str,
                  **overrides) -> DataFrame:
    """Test predictions of one classifier; no training rows gives no predictions."""
    if not _has_rows(train):
        return train.sparkSession.createDataFrame([], CLASS_PREDICTION_SCHEMA)
    model = mdl.fit_classifier(train, label, kind, **overrides)
    return mdl.class_predictions(model, test, label)


def classifier_predictions(dataset: DataFrame, label: str, kind: str, **overrides) -> DataFrame:
    train, test = _train_test(split_dataset(dataset, label))
    return fit_and_score(train, test, label, kind, **overrides)


def direction_logistic_classifier(spark: SparkSession, root: str,
                                  dataset: str | None = None) -> DataFrame:
    """24-hour direction from L2 logistic regression on scaled features."""
    return classifier_predictions(load_dataset(spark, root, dataset), DIRECTION_LABEL,
                                  "LogisticRegression")


def spike_forest_classifier(spark: SparkSession, root: str,
                            dataset: str | None = None) -> DataFrame:
    """24-hour volatility spikes from an 80-tree random forest."""
    return classifier_predictions(load_dataset(spark, root, dataset), SPIKE_LABEL,
                                  "RandomForestClassifier")


def spike_boosted_classifier(spark: SparkSession, root: str,
                             dataset: str | None = None) -> DataFrame:
    """24-hour volatility spikes from boosted trees, the published spike model."""
    return classifier_predictions(load_dataset(spark, root, dataset), SPIKE_LABEL,
                                  "GBTClassifier")


def compare_classifiers(dataset: DataFrame, out_dir: str,
                        kinds: Sequence[str] = tuple(mdl.CLASSIFIERS),
                        labels: Sequence[str] = LABELS) -> DataFrame:
    """Fit every classifier on every label; store the six prediction sets and
    return the summary (one row per label and model)."""
    rows = []
    for label in labels:
        split = split_dataset(dataset, label).persist()
        try:
            train, test = _train_test(split)
            tr = train.agg(F.count(F.lit(1)).alias("rows"), F.avg(label).alias("rate")).first()
            te = test.agg(F.count(F.lit(1)).alias("rows"), F.avg(label).alias("rate")).first()
            baseline = mdl.majority_baseline(train, test, label).first()["baseline_accuracy"]
            for kind in kinds:
                pred = write_stage(fit_and_score(train, test, label, kind),
                                   f"{out_dir}/predictions/{label}/{kind}")
                metrics = mdl.classification_metrics(pred).first()
                confusion = mdl.confusion_metrics(pred).first()
                rows.append((label, kind, tr["rows"], te["rows"], len(MODEL_FEATURES),
                             tr["rate"], te["rate"], baseline, metrics["accuracy"],
                             metrics["f1"], metrics["auc"], confusion["tp"], confusion["fp"],
                             confusion["tn"], confusion["fn"], confusion["precision_positive"],
                             confusion["recall_positive"], confusion["f1_positive"]))
        finally:
            split.unpersist()
    schema = ("label string, model string, train_rows bigint, test_rows bigint, "
              "feature_count int, positive_rate_train double, positive_rate_test double, "
              "baseline_accuracy double, accuracy double, f1 double, auc double, tp bigint, "
              "fp bigint, tn bigint, fn bigint, precision_positive double, "
              "recall_positive double, f1_positive double")
    summary = dataset.sparkSession.createDataFrame(rows, schema)
    export_csv(mdl.rank_models(summary, "classifier"), f"{out_dir}/classifier_summary",
               order_by=["label", F.desc_nulls_last("auc"), "model"])
    return summary


def hourly_classifier_comparison(spark: SparkSession, root: str,
                                 dataset: str | None = None) -> DataFrame:
    """Summary of logistic regression, forest and boosted trees on both labels."""
    return compare_classifiers(load_dataset(spark, root, dataset),
                               stage_folder(spark, "classifiers"))


# ---------------------------------------------------------------- regressors

REGRESSION_COLUMNS = [
    "hour_bucket", "market_close", "actual_realized_volatility", "predicted_realized_volatility",
    "actual_realized_volatility_pct", "predicted_realized_volatility_pct",
    "high_volatility_threshold", "actual_high_volatility", "predicted_high_risk",
]


def regressor_split(dataset: DataFrame) -> DataFrame:
    return split_dataset(with_realized_volatility(dataset), VOLATILITY_TARGET)


def regressor_predictions(split: DataFrame, kind: str, **overrides) -> DataFrame:
    """Fit ``kind`` on the training rows and score the test rows with risk flags
    against the training 0.75 quantile of the target."""
    train, test = _train_test(split)
    if not _has_rows(train):
        return split.sparkSession.createDataFrame(
            [], ", ".join(f"{c} {'timestamp' if c == 'hour_bucket' else 'double'}"
                          for c in REGRESSION_COLUMNS))
    model = mdl.fit_regressor(train, VOLATILITY_TARGET, kind, **overrides)
    t = ts.quantile_threshold(train, VOLATILITY_TARGET, 0.75, 0).select("threshold").scalar()
    pred = model.transform(test).select(
        "hour_bucket", "market_close",
        F.col(VOLATILITY_TARGET).alias("actual_realized_volatility"),
        F.col("prediction").alias("predicted_realized_volatility"))
    return mdl.risk_scores(pred, t).select(*REGRESSION_COLUMNS)


def volatility_forest_regressor(spark: SparkSession, root: str,
                                dataset: str | None = None) -> DataFrame:
    """Forward realized volatility from a 120-tree forest, with risk flags."""
    return regressor_predictions(regressor_split(load_dataset(spark, root, dataset)),
                                 "RandomForestRegressor")


def volatility_boosted_regressor(spark: SparkSession, root: str,
                                 dataset: str | None = None) -> DataFrame:
    """Forward realized volatility from boosted trees, with risk flags."""
    return regressor_predictions(regressor_split(load_dataset(spark, root, dataset)),
                                 "GBTRegressor")


def compare_regressors(dataset: DataFrame, out_dir: str,
                       kinds: Sequence[str] = tuple(mdl.REGRESSORS)) -> DataFrame:
    """Fit both regressors; store their predictions and return the summary."""
    split = regressor_split(dataset).persist()
    rows = []
    try:
        train, test = _train_test(split)
        n_train, n_test = train.count(), test.count()
        for kind in kinds:
            pred = write_stage(regressor_predictions(split, kind),
                               f"{out_dir}/predictions/{kind}")
            m = mdl.regression_metrics(pred, "actual_realized_volatility",
                                       "predicted_realized_volatility").first()
            thr = pred.select(F.first("high_volatility_threshold")).first()[0]
            if thr is None:
                thr = ts.quantile_threshold(train, VOLATILITY_TARGET, 0.75, 0).first()[0]
            rows.append((kind, VOLATILITY_TARGET, n_train, n_test, len(MODEL_FEATURES), thr,
                         m["rmse"], m["mae"], m["r2"]))
    finally:
        split.unpersist()
    schema = ("model string, label string, train_rows bigint, test_rows bigint, "
              "feature_count int, risk_threshold double, rmse double, mae double, r2 double")
    summary = dataset.sparkSession.createDataFrame(rows, schema)
    export_csv(mdl.rank_models(summary, "regressor"), f"{out_dir}/regressor_summary",
               order_by=[F.asc_nulls_last("rmse"), "model"])
    return summary


def hourly_volatility_regressors(spark: SparkSession, root: str,
                                 dataset: str | None = None) -> DataFrame:
    """Summary of the forest and boosted-tree volatility regressors."""
    return compare_regressors(load_dataset(spark, root, dataset),
                              stage_folder(spark, "regressors"))


# ---------------------------------------------------------------- publishing

def spike_predictions_table(pred: DataFrame, model_name: str = "GBTClassifier") -> DataFrame:
    """Serving rows of spike predictions, one run time for all rows."""
    return pred.select(
        "hour_bucket", "market_close",
        F.col("label").alias("actual_volatility_spike"),
        F.col("prediction").alias("predicted_volatility_spike"),
        F.col("probability").alias("spike_probability"),
        F.lit(model_name).alias("model_name"),
        F.current_timestamp().alias("created_at")).orderBy("hour_bucket")


def volatility_predictions_table(pred: DataFrame, model_name: str) -> DataFrame:
    return (pred.select(*REGRESSION_COLUMNS, F.lit(model_name).alias("model_name"),
                        F.current_timestamp().alias("created_at"))
            .orderBy("hour_bucket"))


def _publish(spark: SparkSession, rows: DataFrame, table: str, target: str | None) -> DataFrame:
    target = target or f"{stage_folder(spark, 'serving')}/{table}"
    replace_table(rows, target, table)
    return rows if target.startswith("jdbc:") else spark.read.parquet(target)


def spike_prediction_publish(spark: SparkSession, root: str, target: str | None = None,
                             dataset: str | None = None, predictions: str | None = None) -> DataFrame:
    """Replace the spike prediction table with the boosted-tree predictions:
    those stored at ``predictions``, or else of a model fitted now."""
    pred = (read_stage(spark, predictions, CLASS_PREDICTION_COLUMNS) if predictions
            else spike_boosted_classifier(spark, root, dataset))
    return _publish(spark, spike_predictions_table(pred), "hourly_volatility_spike_predictions", target)


def volatility_prediction_publish(spark: SparkSession, root: str, model: str = "GBTRegressor",
                                  target: str | None = None, dataset: str | None = None,
                                  predictions: str | None = None) -> DataFrame:
    """Replace the volatility prediction table with one regressor's output: the
    set that ``predictions`` holds for it, or else that of a model fitted now."""
    if predictions:
        return publish_stored_predictions(spark, predictions, model, target)
    pred = regressor_predictions(regressor_split(load_dataset(spark, root, dataset)), model)
    return _publish(spark, volatility_predictions_table(pred, model), VOLATILITY_TABLE, target)


VOLATILITY_TABLE = "hourly_realized_volatility_predictions"


def publish_stored_predictions(spark: SparkSession, folder: str, model: str,
                               target: str | None = None) -> DataFrame:
    """Replace the volatility prediction table with the set of ``model`` from a
    folder that holds one set per model. Nothing is fitted; a missing set, or one
    that lacks a column, is an error and leaves the table as it is."""
    pred = read_stage(spark, f"{folder.rstrip('/')}/{model}", REGRESSION_COLUMNS)
    return _publish(spark, volatility_predictions_table(pred, model), VOLATILITY_TABLE, target)


def spike_panels(published: DataFrame) -> DataFrame:
    """Dashboard panels over published spike predictions, in time order: close,
    actual and predicted spikes, the close where a spike is predicted, and the
    spike probability."""
    return published.select(
        F.col("hour_bucket").alias("time"), "market_close", "actual_volatility_spike",
        "predicted_volatility_spike",
        F.when(F.col("predicted_volatility_spike") == 1, F.col("market_close"))
        .alias("predicted_high_risk"),
        "spike_probability").orderBy("time")


def risk_panels(published: DataFrame) -> DataFrame:
    """Dashboard panels over published volatility predictions, in time order."""
    return published.select(
        F.col("hour_bucket").alias("time"), "market_close",
        F.when(F.col("predicted_high_risk") == 1, F.col("market_close"))
        .alias("predicted_volatility_risk_price"),
        "predicted_realized_volatility_pct", "actual_realized_volatility_pct",
        "predicted_high_risk", "actual_high_volatility").orderBy("time")


def spike_panel_series(spark: SparkSession, root: str, dataset: str | None = None,
                       predictions: str | None = None) -> DataFrame:
    """Panels over the spike predictions, published first (see ``spike_prediction_publish``)."""
    return spike_panels(spike_prediction_publish(spark, root, dataset=dataset, predictions=predictions))


def risk_panel_series(spark: SparkSession, root: str, dataset: str | None = None,
                      predictions: str | None = None) -> DataFrame:
    """Panels over the volatility predictions, published first (see ``volatility_prediction_publish``)."""
    return risk_panels(volatility_prediction_publish(spark, root, dataset=dataset, predictions=predictions))


def hourly_risk_end_to_end(spark: SparkSession, root: str, symbol: str = "BTCUSDT") -> DataFrame:
    """The whole hourly job: dataset stage, both model comparisons, and the spike
    and volatility predictions that these stored, published. Returns the published
    volatility-risk rows, the job's final product."""
    out_dir = stage_folder(spark, "hourly_risk")
    dataset = hourly_risk_dataset(spark, root, symbol, f"{out_dir}/dataset")
    compare_classifiers(dataset, f"{out_dir}/classifiers")
    compare_regressors(dataset, f"{out_dir}/regressors")
    spike_prediction_publish(spark, root, f"{out_dir}/serving/spike_predictions",
                             predictions=f"{out_dir}/classifiers/predictions/{SPIKE_LABEL}/GBTClassifier")
    return volatility_prediction_publish(spark, root, target=f"{out_dir}/serving/volatility_predictions",
                                         predictions=f"{out_dir}/regressors/predictions")
