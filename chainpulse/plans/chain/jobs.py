"""Chain jobs. Each takes a session and the folder holding the tables and
returns its result as a DataFrame; jobs that store a stage write it under a
fresh run folder and return what they stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.operators import chain as ops
from chainpulse.operators import timeseries as ts
from chainpulse.plans.common import blocks, stage_folder, transactions
from chainpulse.sinks import replace_table, write_partitions, write_stage


def hourly_features(tx: DataFrame) -> DataFrame:
    """Hourly on-chain measures with 24-row z-scores and the anomaly flag."""
    return ts.hourly_features(ops.hourly_summary(tx))


def hourly_chain_features(spark: SparkSession, root: str, start: str | None = None,
                          days: int | None = None) -> DataFrame:
    """Hourly chain features over a landing-date range (all days by default),
    stored as the hourly feature stage."""
    features = hourly_features(transactions(spark, root, start, days))
    return write_stage(features, f"{stage_folder(spark, 'hourly_features')}/hourly_features")


def daily_chain_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily rollup keyed by the UTC date of the block time; late-landed rows
    count under their block's day."""
    return ops.daily_summary(transactions(spark, root), "block_timestamp")


def daily_chain_summary_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Daily rollup keyed by the landing partition; differs from the block-date
    rollup exactly by the late-landed rows."""
    return ops.daily_summary(transactions(spark, root), "date")


def daily_chain_summary_coarse(spark: SparkSession, root: str) -> DataFrame:
    """The daily price job's first stage: coarse rollup by landing day, stored."""
    summary = ops.daily_summary_coarse(transactions(spark, root), "date")
    return write_stage(summary, f"{stage_folder(spark, 'daily_summary')}/daily_summary")


def date_hour_chain_summary(spark: SparkSession, root: str) -> DataFrame:
    """Transaction measures per (date, hour of day) of the block time."""
    return ops.date_hour_summary(transactions(spark, root))


def daily_block_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily block statistics from the block file."""
    return ops.daily_block_summary(blocks(spark, root))


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_summary(transactions(spark, root), "block_timestamp")


def daily_chain_features_basic(spark: SparkSession, root: str) -> DataFrame:
    """7-row mean, previous day, change and rise-only anomaly flag per day."""
    return ts.daily_features_basic(_daily(spark, root))


def daily_chain_features(spark: SparkSession, root: str) -> DataFrame:
    """Full daily activity features, stored as the daily feature stage."""
    features = ts.daily_features(_daily(spark, root))
    return write_stage(features, f"{stage_folder(spark, 'daily_features')}/daily_features")


def daily_chain_features_multi(spark: SparkSession, root: str) -> DataFrame:
    """Full daily features plus rolling statistics of total fee and input value."""
    return ts.daily_features_multi(_daily(spark, root))


def chain_metrics_table(spark: SparkSession, root: str) -> DataFrame:
    """The daily chain metrics the dashboards read (not yet published)."""
    return ops.chain_metrics(ts.daily_features(_daily(spark, root)))


def chain_metrics_publish(spark: SparkSession, root: str, target: str | None = None,
                          table: str = "live_blockchain_metrics") -> DataFrame:
    """Truncate and reload the chain metrics table; returns what was loaded.

    ``target`` is a JDBC URL or a folder; by default a folder of this run.
    """
    metrics = chain_metrics_table(spark, root)
    target = target or f"{stage_folder(spark, 'serving')}/{table}"
    replace_table(metrics, target, table)
    if target.startswith("jdbc:"):
        return metrics
    return spark.read.parquet(target)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of each day of the daily rollup."""
    return ts.calendar_features(_daily(spark, root).select("date"), "date")


def lag_changes(spark: SparkSession, root: str, col: str = "total_fee") -> DataFrame:
    """Lag 1 and 7 values and changes of one daily measure."""
    daily = _daily(spark, root).select("date", F.col(col).alias("value"))
    out = ts.lag_changes(daily, "value", (1, 7), "date")
    return out.select("date", "value", "lag_1", "change_1", "pct_change_1",
                      "lag_7", "change_7", "pct_change_7")


def rolling_means(spark: SparkSession, root: str, col: str = "total_input_value") -> DataFrame:
    """Trailing 3, 7, 14 and 30-row means and 7-row deviation of one daily measure."""
    daily = _daily(spark, root).select("date", col)
    out = ts.rolling_stats(daily, col, (3, 7, 14, 30), (7,), "date")
    return out.select("date", "mean_3", "mean_7", "mean_14", "mean_30", "std_7")


def mirror_transactions(tx: DataFrame, dst: str, chain: str, start: str | dt.date,
                        days: int) -> None:
    """Copy the landing days ``[start, start + days)`` to ``chain=/s3_date=``
    folders under ``dst``, replacing only those days' folders."""
    first = dt.date.fromisoformat(str(start))
    until = first + dt.timedelta(days=days)
    rows = (tx.where((F.col("date") >= first.isoformat()) & (F.col("date") < until.isoformat()))
            .withColumns({"chain": F.lit(chain), "s3_date": F.to_date("date")}))
    write_partitions(rows, dst, ["chain", "s3_date"], spread_by=["hash"])


def transaction_mirror(spark: SparkSession, root: str, start: str | None = None,
                       days: int | None = None, chain: str = "btc",
                       dst: str | None = None) -> DataFrame:
    """Mirror a landing-date range into the chain/date layout and read it back.

    ``days`` is 7 unless given. Without ``start`` the whole landed span is mirrored.
    """
    tx = transactions(spark, root)
    if start is not None:
        days = MIRROR_DAYS if days is None else days
    elif days is not None:
        raise ValueError("days needs a start")
    else:
        bounds = tx.agg(F.min(F.to_date("date")), F.max(F.to_date("date"))).first()
        if bounds[0] is None:
            empty = tx.withColumns({"chain": F.lit(chain), "s3_date": F.to_date("date")})
            return empty.limit(0)
        start, days = bounds[0], (bounds[1] - bounds[0]).days + 1
    dst = dst or f"{stage_folder(spark, 'mirror')}/transactions"
    mirror_transactions(tx, dst, chain, start, days)
    first = dt.date.fromisoformat(str(start))
    last = first + dt.timedelta(days=days)
    mirrored = (spark.read.parquet(dst)
                .where((F.col("chain") == chain) & (F.col("s3_date") >= F.lit(first))
                       & (F.col("s3_date") < F.lit(last))))
    lead = [c for c in MIRROR_COLUMNS if c in mirrored.columns]
    return mirrored.select(*lead, *[c for c in mirrored.columns if c not in lead])


MIRROR_DAYS = 7
MIRROR_COLUMNS = ["hash", "block_number", "block_timestamp", "size", "fee", "input_value",
                  "output_value", "chain", "s3_date"]
