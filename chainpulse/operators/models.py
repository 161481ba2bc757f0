"""MLlib models of the hourly risk dataset and their evaluation.

Models are fitted with MLlib pipelines (assembler, optional scaler, estimator);
evaluation is done with plain aggregates so metrics are exact and identical
however the predictions are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainpulse.schemas import MODEL_FEATURES

SEED = 42

# Estimator settings of the published models.
CLASSIFIERS = {
    "LogisticRegression": dict(maxIter=50, regParam=0.01, elasticNetParam=0.0),
    "RandomForestClassifier": dict(numTrees=80, maxDepth=6),
    "GBTClassifier": dict(maxIter=50, maxDepth=4),
}
REGRESSORS = {
    "RandomForestRegressor": dict(numTrees=120, maxDepth=8),
    "GBTRegressor": dict(maxIter=80, maxDepth=5),
}
SCALED = {"LogisticRegression"}


def feature_stages(features: Sequence[str] = MODEL_FEATURES, scale: bool = False,
                   output: str = "features") -> list:
    """Assemble the features in order; optionally divide each by its training
    standard deviation without centring (0 where the deviation is 0)."""
    raw = f"{output}_raw" if scale else output
    stages = [VectorAssembler(inputCols=list(features), outputCol=raw, handleInvalid="skip")]
    if scale:
        stages.append(StandardScaler(inputCol=raw, outputCol=output, withMean=False,
                                     withStd=True))
    return stages


def make_classifier(kind: str, label: str, seed: int = SEED, **overrides):
    params = {**CLASSIFIERS[kind], **overrides}
    cls = {"LogisticRegression": LogisticRegression,
           "RandomForestClassifier": RandomForestClassifier,
           "GBTClassifier": GBTClassifier}[kind]
    if kind != "LogisticRegression":
        params["seed"] = seed
    return cls(labelCol=label, featuresCol="features", **params)


def make_regressor(kind: str, label: str, seed: int = SEED, **overrides):
    params = {**REGRESSORS[kind], **overrides, "seed": seed}
    cls = {"RandomForestRegressor": RandomForestRegressor, "GBTRegressor": GBTRegressor}[kind]
    return cls(labelCol=label, featuresCol="features", **params)


def fit_classifier(train: DataFrame, label: str, kind: str,
                   features: Sequence[str] = MODEL_FEATURES, **overrides) -> PipelineModel:
    """Fit one classifier; logistic regression sees scaled features."""
    stages = feature_stages(features, scale=kind in SCALED)
    return Pipeline(stages=stages + [make_classifier(kind, label, **overrides)]).fit(train)


def fit_regressor(train: DataFrame, label: str, kind: str,
                  features: Sequence[str] = MODEL_FEATURES, **overrides) -> PipelineModel:
    stages = feature_stages(features, scale=False)
    return Pipeline(stages=stages + [make_regressor(kind, label, **overrides)]).fit(train)


def time_folds(rows: DataFrame, folds: int = 3, order: str = "hour_bucket") -> list[tuple[DataFrame, DataFrame]]:
    """Training and validation rows of each fold, in time order.

    The rows fall into ``folds + 1`` stretches of equal length. Each fold trains on
    all stretches up to one and validates on the next, so nothing is ever judged
    by what came after it.
    """
    part = F.ntile(folds + 1).over(Window.orderBy(order))
    parted = rows.withColumn("_part", part)
    return [(parted.where(F.col("_part") <= k).drop("_part"), parted.where(F.col("_part") == k + 1).drop("_part"))
            for k in range(1, folds + 1)]


def choose_settings(train: DataFrame, label: str, kind: str, candidates: Sequence[dict], folds: int = 3) -> dict:
    """The candidate with the lowest mean RMSE over folds in time order; of
    equals the first. The fits run side by side, since each is many small jobs."""
    parts = [(a.persist(), b.persist()) for a, b in time_folds(train, folds)]
    spark = train.sparkSession

    def score(job: tuple[int, int]) -> float:
        fitted, validated = parts[job[1]]
        model = fit_regressor(fitted, label, kind, **candidates[job[0]])
        return regression_metrics(model.transform(validated), label, "prediction").first()["rmse"]

    jobs = [(c, f) for c in range(len(candidates)) for f in range(folds)]
    try:
        with ThreadPoolExecutor(min(len(jobs), spark.sparkContext.defaultParallelism)) as pool:
            scores = list(pool.map(inheritable_thread_target(spark)(score), jobs))
    finally:
        for a, b in parts:
            a.unpersist()
            b.unpersist()
    means = [sum(scores[c * folds:(c + 1) * folds]) / folds for c in range(len(candidates))]
    return candidates[means.index(min(means))]


def class_predictions(model: PipelineModel, test: DataFrame, label: str) -> DataFrame:
    """``hour_bucket, market_close, label, prediction, probability`` where
    ``probability`` is that of class 1 and the prediction is 1.0 exactly when
    it exceeds 0.5."""
    scored = model.transform(test)
    p1 = vector_to_array("probability")[1]
    return scored.select(
        "hour_bucket", "market_close", F.col(label).cast("double").alias("label"),
        F.when(p1 > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        p1.alias("probability"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def confusion_metrics(pred: DataFrame, label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """tp, fp, tn, fn and positive-class precision, recall and F1 (0.0 on a
    zero denominator), in one aggregate."""
    y, p = F.col(label), F.col(prediction)
    counts = pred.agg(F.count_if((y == 1) & (p == 1)).alias("tp"),
                      F.count_if((y != 1) & (p == 1)).alias("fp"),
                      F.count_if((y != 1) & (p != 1)).alias("tn"),
                      F.count_if((y == 1) & (p != 1)).alias("fn"))
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    out = counts.withColumns({"precision_positive": _ratio(tp, tp + fp),
                              "recall_positive": _ratio(tp, tp + fn)})
    pr, rc = F.col("precision_positive"), F.col("recall_positive")
    return out.withColumn("f1_positive", _ratio(2 * pr * rc, pr + rc))


def exact_auc(pred: DataFrame, label: str = "label", score: str = "probability",
              ranges: int = 256) -> DataFrame:
    """Exact ROC AUC, tied scores counted as half; NULL if a class is absent.

    Rows are first counted per distinct score. Approximate quantiles cut the scores
    into ``ranges``; running sums within each range, plus the totals of the ranges
    below it, give the negatives ranked below each score. So many scores are
    ordered by many tasks, and only the totals meet in one.
    """
    y = F.col(label)
    per_score = pred.groupBy(F.col(score).alias("s")).agg(
        F.count_if(y == 1).cast("double").alias("pos"),
        F.count_if(y != 1).cast("double").alias("neg"))
    cuts = per_score.select(F.percentile_approx("s", [k / ranges for k in range(1, ranges)], 10 * ranges)).scalar()
    per_score = per_score.withColumn("cuts", cuts).withColumn(
        "part", F.size(F.filter("cuts", lambda cut: cut < F.col("s")))).drop("cuts")
    earlier = F.sum("neg_part").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    totals = (per_score.groupBy("part").agg(F.sum("neg").alias("neg_part"))
              .select("part", F.coalesce(earlier, F.lit(0.0)).alias("neg_earlier")))
    within = F.sum("neg").over(Window.partitionBy("part").orderBy("s").rowsBetween(Window.unboundedPreceding, -1))
    ranked = per_score.withColumn("neg_within", F.coalesce(within, F.lit(0.0))).join(totals, "part")
    below = F.col("neg_earlier") + F.col("neg_within")
    area = ranked.agg(F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("a"),
                      F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return area.select(F.when((F.col("p") > 0) & (F.col("n") > 0),
                              F.col("a") / (F.col("p") * F.col("n"))).alias("auc"))


def classification_metrics(pred: DataFrame, label: str = "label",
                           prediction: str = "prediction",
                           score: str = "probability") -> DataFrame:
    """Accuracy, class-weighted F1 and exact ROC AUC in one row."""
    y, p = F.col(label), F.col(prediction)
    counts = pred.agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.count_if(y == p).cast("double").alias("correct"),
        *[F.count_if((y == c) & (p == c)).cast("double").alias(f"tp{c}") for c in (0, 1)],
        *[F.count_if(p == c).cast("double").alias(f"pred{c}") for c in (0, 1)],
        *[F.count_if(y == c).cast("double").alias(f"true{c}") for c in (0, 1)])

    def f1(c: int) -> Column:
        prec = _ratio(F.col(f"tp{c}"), F.col(f"pred{c}"))
        rec = _ratio(F.col(f"tp{c}"), F.col(f"true{c}"))
        return _ratio(2 * prec * rec, prec + rec)

    n = F.col("n")
    metrics = counts.select(
        F.when(n > 0, F.col("correct") / n).alias("accuracy"),
        F.when(n > 0, (F.col("true0") * f1(0) + F.col("true1") * f1(1)) / n).alias("f1"))
    auc = exact_auc(pred, label, score).select("auc").scalar()
    return metrics.withColumn("auc", auc)


def majority_label(train: DataFrame, label: str) -> Column:
    """The commonest training label as a scalar; ties go to the lower label."""
    counts = train.groupBy(F.col(label).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.min_by("v", F.struct(-F.col("n"), F.col("v")))).scalar()


def majority_baseline(train: DataFrame, test: DataFrame, label: str) -> DataFrame:
    """Test accuracy of always predicting the commonest training label
    (0.0 when the test set is empty)."""
    majority = majority_label(train, label)
    return test.agg(
        F.coalesce(F.avg(F.when(F.col(label) == majority, 1.0).otherwise(0.0)),
                   F.lit(0.0)).alias("baseline_accuracy")
    ).select(majority.cast("double").alias("majority"), "baseline_accuracy")


def regression_metrics(pred: DataFrame, actual: str, predicted: str) -> DataFrame:
    """n, RMSE, MAE and R² over rows with both values.

    The total sum of squares is the population variance times n; Spark merges
    variance buffers with a numerically stable update.
    """
    rows = pred.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    err = F.col(predicted) - F.col(actual)
    agg = rows.agg(F.count(F.lit(1)).alias("n"),
                   F.sum(err * err).alias("sse"),
                   F.sum(F.abs(err)).alias("sae"),
                   (F.var_pop(actual) * F.count(F.lit(1))).alias("sst"))
    n = F.col("n")
    return agg.select(
        "n",
        F.when(n > 0, F.sqrt(F.col("sse") / n)).alias("rmse"),
        F.when(n > 0, F.col("sae") / n).alias("mae"),
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"))


def flag_at_least(col: str, threshold: Column) -> Column:
    """1.0 when the value reaches the threshold, 0.0 otherwise (NULL too)."""
    return F.when(F.col(col) >= threshold, F.lit(1.0)).otherwise(F.lit(0.0))


def risk_scores(pred: DataFrame, threshold: Column, actual: str = "actual_realized_volatility",
                predicted: str = "predicted_realized_volatility") -> DataFrame:
    """Percent volatility and 1.0/0.0 flags against a training threshold."""
    return pred.withColumns({
        f"{actual}_pct": F.col(actual) * 100,
        f"{predicted}_pct": F.col(predicted) * 100,
        "high_volatility_threshold": threshold,
        "actual_high_volatility": flag_at_least(actual, threshold),
        "predicted_high_risk": flag_at_least(predicted, threshold),
    })


def rank_models(results: DataFrame, kind: str) -> DataFrame:
    """Classifiers by label then AUC descending; regressors by RMSE ascending."""
    if kind == "classifier":
        return results.orderBy("label", F.desc_nulls_last("auc"), "model")
    return results.orderBy(F.asc_nulls_last("rmse"), "model")
