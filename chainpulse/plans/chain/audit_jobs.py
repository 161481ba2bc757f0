"""Chain jobs that read transactions beside another source: the block file, to
find gaps in what has landed, or the market's candles, to value it in dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.plans.common import blocks, stage_folder, transactions
from chainpulse.plans.hourly.dataset_jobs import candles
from chainpulse.sinks import write_stage


def chain_completeness_audit(spark: SparkSession, root: str) -> DataFrame:
    """Landed transactions against the block file, day by day.

    Transactions are combined per block and hash before they meet the block
    file. Rows of no known block form one row without a day.
    """
    known = (blocks(spark, root).where("height IS NOT NULL").groupBy("height")
             .agg(F.min("day").alias("day"), F.max("n_tx").alias("n_tx")))
    late = F.to_date("date") > F.to_date("block_timestamp")
    hashes = transactions(spark, root).groupBy("block_number", "hash").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late"))
    placed = hashes.join(known.select("height", "day"), F.col("block_number") == F.col("height"), "left")
    landed = placed.groupBy("day", "hash").agg(
        F.sum("rows").alias("rows"), F.sum("late").alias("late")).groupBy("day").agg(
        F.count(F.lit(1)).alias("landed_tx"), F.sum("rows").alias("rows"), F.sum("late").alias("late_rows"))
    filled = transactions(spark, root).select(F.col("block_number").alias("height")).distinct().withColumn(
        "filled", F.lit(True))
    expected = known.join(filled, "height", "left").groupBy("day").agg(
        F.count(F.lit(1)).alias("blocks"), F.count_if(F.col("filled").isNull()).alias("empty_blocks"),
        F.sum("n_tx").alias("expected_tx"))
    days = known.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    calendar = days.join(expected, "day", "left").join(landed, "day", "left")
    unknown = landed.where("day IS NULL")
    counts = ["blocks", "empty_blocks", "expected_tx", "landed_tx", "rows", "late_rows"]
    every = calendar.unionByName(unknown, allowMissingColumns=True).fillna(0, counts)
    return every.select(
        "day", "blocks", "empty_blocks", "expected_tx", "landed_tx",
        (F.col("rows") - F.col("landed_tx")).alias("repeated_rows"), "late_rows",
        F.try_divide("landed_tx", "expected_tx").alias("coverage"))


def daily_onchain_usd_volume(spark: SparkSession, root: str, symbol: str = "BTCUSDT") -> DataFrame:
    """Dollar value of each day's outputs and fees, at the last price known at block time.

    A price holds from the end of its hour until the next one is known, and
    changes on the hour only. So transactions are joined by their hour with a
    table of one price per hour, in which gaps carry the last price on.
    """
    hour = lambda c: F.date_trunc("hour", c)
    prices = (candles(spark, root).where((F.col("symbol") == symbol) & (F.col("close") > 0))
              .select((F.col("hour_bucket") + F.expr("INTERVAL 1 HOUR")).alias("known_at"), "close"))
    prices = write_stage(prices, f"{stage_folder(spark, 'usd_volume')}/prices")
    tx = transactions(spark, root).select("block_timestamp", "output_value", "fee")
    last = tx.agg(hour(F.max("block_timestamp")).alias("last"))
    # The series has one row per hour of the market's history, so its window is small.
    following = F.expr("lead(known_at) OVER (ORDER BY known_at)")
    until = F.greatest("known_at", F.coalesce(following - F.expr("INTERVAL 1 HOUR"), "last"))
    hourly = (prices.crossJoin(F.broadcast(last))  # one row
              .select("known_at", "close", until.alias("until"))
              .select(F.explode(F.sequence("known_at", "until", F.expr("INTERVAL 1 HOUR"))).alias("hour"), "close"))
    priced = tx.withColumn("hour", hour(F.col("block_timestamp"))).join(hourly, "hour", "left")
    output = F.col("output_value") * F.col("close")
    return priced.groupBy(F.to_date("block_timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("tx_count"), F.count_if(F.col("close").isNull()).alias("unpriced_tx"),
        F.sum(output).alias("output_usd"), F.sum(F.col("fee") * F.col("close")).alias("fee_usd"),
        F.max(output).alias("max_output_usd"))


def daily_address_activity(spark: SparkSession, root: str) -> DataFrame:
    """Active and new receiving addresses per day, and the largest one's share.

    Receipts are summed per day and address before anything else, so a busy
    address costs one row per task and day.
    """
    receipts = transactions(spark, root).select(
        F.to_date("block_timestamp").alias("date"), F.explode("outputs").alias("o")).select(
        "date", "o.address", "o.value").where("address IS NOT NULL")
    sums = receipts.groupBy("address", "date").agg(F.sum("value").alias("received"))
    sums = write_stage(sums, f"{stage_folder(spark, 'address_activity')}/daily_sums")
    new = sums.groupBy("address").agg(F.min("date").alias("date")).groupBy("date").agg(
        F.count(F.lit(1)).alias("new_addresses"))
    daily = sums.groupBy("date").agg(F.count(F.lit(1)).alias("active_addresses"),
                                     F.sum("received").alias("received_btc"), F.max("received").alias("top"))
    return daily.join(new, "date", "left").select(
        "date", "active_addresses", F.coalesce("new_addresses", F.lit(0)).alias("new_addresses"),
        "received_btc", F.try_divide("top", "received_btc").alias("top_address_share"))
