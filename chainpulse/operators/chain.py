"""On-chain rollups: daily, date-hour and hourly transaction summaries, block
summaries and the published daily chain metrics.

Every rollup is one ``groupBy().agg()``: Spark aggregates partially inside each
scan task and shuffles only one row per key and task, so a hot hour or day
costs no more than a cold one. Amount sums and means run on decimals so results
do not depend on how partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainpulse.functions import exact_avg, exact_sum, rounded
from chainpulse.schemas import require_columns

TX_COLUMNS = ("block_timestamp", "size", "fee", "input_value", "output_value")


def _amount_sum(col: str, exact: bool) -> Column:
    return (exact_sum(col) if exact else F.sum(col)).cast("double")


def _amount_avg(col: str, exact: bool) -> Column:
    return exact_avg(col) if exact else F.avg(col)


def daily_keys(date_source: str = "block_timestamp") -> Column:
    """The day a transaction counts under.

    ``block_timestamp`` keys by the UTC date of the block; ``date`` (or any
    landing-partition column such as ``s3_date``) keys by where the row landed.
    """
    return F.to_date(F.col(date_source)).alias("date")


def daily_summary(tx: DataFrame, date_source: str = "block_timestamp",
                  exact: bool = True) -> DataFrame:
    """Per day: count, mean and max size, mean, max and total fee, total input.

    Means are rounded to 8 places; sums are not rounded. NULL fees and inputs
    are skipped, and a day whose values are all NULL gets NULL.
    """
    return (tx.groupBy(daily_keys(date_source))
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 rounded(F.avg("size"), 8).alias("avg_tx_size"),
                 F.max("size").alias("max_tx_size"),
                 rounded(_amount_avg("fee", exact), 8).alias("avg_fee"),
                 F.max("fee").alias("max_fee"),
                 _amount_sum("fee", exact).alias("total_fee"),
                 _amount_sum("input_value", exact).alias("total_input_value")))


def daily_summary_coarse(tx: DataFrame, date_source: str = "date",
                         exact: bool = True) -> DataFrame:
    """The daily price job's stored rollup: whole-number means, no total fee.

    Fees are in BTC, so the whole-number mean fee is normally 0; it is kept
    that way because later stages read this exact layout.
    """
    return (tx.groupBy(daily_keys(date_source))
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 rounded(_amount_avg("fee", exact), 0).alias("avg_fee"),
                 F.max("fee").alias("max_fee"),
                 rounded(F.avg("size"), 0).alias("avg_tx_size"),
                 F.max("size").alias("max_tx_size"),
                 _amount_sum("input_value", exact).alias("total_input_value")))


def date_hour_summary(tx: DataFrame, exact: bool = True) -> DataFrame:
    """The daily measures per (UTC date, hour of day) of the block time."""
    return (tx.groupBy(F.to_date("block_timestamp").alias("date"),
                       F.hour("block_timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 rounded(F.avg("size"), 8).alias("avg_tx_size"),
                 F.max("size").alias("max_tx_size"),
                 rounded(_amount_avg("fee", exact), 8).alias("avg_fee"),
                 F.max("fee").alias("max_fee"),
                 _amount_sum("fee", exact).alias("total_fee"),
                 _amount_sum("input_value", exact).alias("total_input_value")))


def hourly_summary(tx: DataFrame, exact: bool = True) -> DataFrame:
    """Per UTC hour of the block time: the model's ten on-chain measures.

    Means and sums are rounded to 8 places; ``max_tx_size`` is a double
    because the hourly feature table stores every measure as double.
    """
    require_columns(tx, TX_COLUMNS, "transactions")
    return (tx.groupBy(F.date_trunc("hour", "block_timestamp").alias("hour_bucket"))
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 rounded(F.avg("size"), 8).alias("avg_tx_size"),
                 F.max("size").cast("double").alias("max_tx_size"),
                 rounded(_amount_avg("fee", exact), 8).alias("avg_fee"),
                 F.max("fee").alias("max_fee"),
                 rounded(exact_sum("fee") if exact else F.sum("fee"), 8).alias("total_fee"),
                 rounded(_amount_avg("input_value", exact), 8).alias("avg_input_value"),
                 rounded(exact_sum("input_value") if exact else F.sum("input_value"), 8)
                 .alias("total_input_value"),
                 rounded(_amount_avg("output_value", exact), 8).alias("avg_output_value"),
                 rounded(exact_sum("output_value") if exact else F.sum("output_value"), 8)
                 .alias("total_output_value")))


AMOUNTS = ("fee", "input_value", "output_value")


def hourly_sums(tx: DataFrame) -> DataFrame:
    """What one landing day adds to each hour, per ``date`` and ``hour_bucket``.

    Sums and counts instead of means, so that the days' parts of an hour can be
    put together later without reading the transactions again.
    """
    require_columns(tx, (*TX_COLUMNS, "date"), "transactions")
    return tx.groupBy("date", F.date_trunc("hour", "block_timestamp").alias("hour_bucket")).agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum("size").alias("size_sum"), F.count("size").alias("size_count"),
        F.max("size").alias("size_max"), F.max("fee").alias("fee_max"),
        *[exact_sum(c).alias(f"{c}_sum") for c in AMOUNTS], *[F.count(c).alias(f"{c}_count") for c in AMOUNTS])


def summary_of_sums(sums: DataFrame) -> DataFrame:
    """The rows that ``hourly_summary`` gives for all transactions behind ``sums``."""
    def total(c: str) -> Column:
        return F.sum(f"{c}_sum")

    def mean(c: str) -> Column:
        return rounded(F.try_divide(total(c), F.sum(f"{c}_count")), 8)

    return sums.groupBy("hour_bucket").agg(
        F.sum("tx_count").alias("tx_count"), mean("size").alias("avg_tx_size"),
        F.max("size_max").cast("double").alias("max_tx_size"),
        mean("fee").alias("avg_fee"), F.max("fee_max").alias("max_fee"), rounded(total("fee"), 8).alias("total_fee"),
        mean("input_value").alias("avg_input_value"), rounded(total("input_value"), 8).alias("total_input_value"),
        mean("output_value").alias("avg_output_value"), rounded(total("output_value"), 8).alias("total_output_value"))


def daily_block_summary(blocks: DataFrame) -> DataFrame:
    """Per block day: block count, total, mean and max transactions per block,
    mean block size and the height range. Nothing is rounded."""
    return (blocks.groupBy("day")
            .agg(F.count(F.lit(1)).alias("daily_block_count"),
                 F.sum("n_tx").alias("daily_total_n_tx"),
                 F.avg("n_tx").alias("daily_avg_n_tx"),
                 F.max("n_tx").alias("daily_max_n_tx"),
                 F.avg("size").alias("daily_avg_block_size"),
                 F.min("height").alias("min_height"),
                 F.max("height").alias("max_height")))


CHAIN_METRIC_INPUTS = ("date", "tx_count", "tx_count_7d_avg", "tx_count_daily_change_pct",
                       "is_anomaly")


def chain_metrics(features: DataFrame) -> DataFrame:
    """The daily chain metrics table the dashboards read.

    ``time_bucket`` is the day at 00:00 UTC. The input must carry the daily
    feature columns; a missing one is an error, never a silent NULL.
    """
    require_columns(features, CHAIN_METRIC_INPUTS, "daily features")
    return features.select(
        F.col("date").cast("timestamp").alias("time_bucket"),
        F.col("tx_count").cast("long").alias("tx_count"),
        F.col("tx_count_7d_avg").cast("double").alias("tx_count_7d_avg"),
        F.col("tx_count_daily_change_pct").cast("double").alias("tx_count_daily_change_pct"),
        F.col("is_anomaly").cast("boolean").alias("is_anomaly"),
    )
