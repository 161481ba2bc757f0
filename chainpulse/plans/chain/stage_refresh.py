"""Upkeep of the stored hourly features as transactions land.

Beside the stage lies what each landing day adds to each hour. A refresh reads
only the days whose number of rows has changed, so its cost follows what is new,
not the history; late transactions correct their hour through the sums of the day
they landed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.operators import chain as ops
from chainpulse.operators import timeseries as ts
from chainpulse.plans.common import stage_folder, transactions
from chainpulse.sinks import replace_table, write_partitions, write_stage
from chainpulse.sources.files import stored_or_none


def refresh_hourly_features(tx: DataFrame, path: str) -> DataFrame:
    """Bring the stage at ``path`` up to date with ``tx`` and return it.

    ``tx`` may hold all landed transactions or only whole landing days; days it
    lacks stay as they are. Stored hours before the first changed one keep their
    rows. A run that fails is made good by the next: the sums are stored last, so
    its days still count as new.
    """
    spark, sums_path = tx.sparkSession, f"{path.rstrip('/')}-sums"
    known = stored_or_none(spark, sums_path, ops.hourly_sums(tx).schema)
    stage = stored_or_none(spark, path)
    landed = tx.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    if known is not None and stage is not None:
        counted = known.groupBy("date").agg(F.sum("tx_count").alias("counted"))
        landed = landed.join(counted, "date", "left").where(~F.col("rows").eqNullSafe(F.col("counted")))
    days = [r.date for r in landed.select("date").collect()]
    if not days and stage is not None:
        return stage
    new = write_stage(ops.hourly_sums(tx.where(F.col("date").isin(days))), f"{stage_folder(spark, 'hourly_sums')}/new")
    if known is None or stage is None:
        hours, kept = ops.summary_of_sums(new), None
    else:
        others = known.where(~F.col("date").isin(days))
        hours = ops.summary_of_sums(others.unionByName(new))
        changed = new.select("hour_bucket").union(known.where(F.col("date").isin(days)).select("hour_bucket"))
        first = changed.agg(F.min("hour_bucket")).first()[0]
        kept = stage.where(F.col("hour_bucket") < F.lit(first))
    features = ts.hourly_features(hours)
    if kept is not None:
        features = kept.unionByName(features.where(F.col("hour_bucket") >= F.lit(first)))
    replace_table(features, path)
    write_partitions(new, sums_path, ["date"], spread_by=["hour_bucket"])
    return spark.read.parquet(path)


def hourly_feature_stage_refresh(spark: SparkSession, root: str, path: str | None = None,
                                 cut: str = "2024-03-01") -> DataFrame:
    """Store the hourly features of what landed before ``cut``, then bring the
    stage up to date with the days from ``cut`` on."""
    path = path or f"{stage_folder(spark, 'hourly_features')}/hourly_features"
    tx = transactions(spark, root)
    refresh_hourly_features(tx.where(F.col("date") < cut), path)
    return refresh_hourly_features(transactions(spark, root, start=cut), path)
