"""Jobs on single transactions: a store without repeats, and what block space cost."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.operators.timeseries import grouped_quantiles
from chainpulse.plans.common import stage_folder, transactions
from chainpulse.sinks import write_stage
from chainpulse.sinks.files import write_partitions

log = logging.getLogger(__name__)

# Of several landed rows of a transaction, the greatest in these columns stays; any others follow.
RANKED = ["date", "block_timestamp", "block_number", "block_hash", "size", "virtual_size", "version", "lock_time",
          "is_coinbase", "input_count", "output_count", "input_value", "output_value", "fee"]


def clean_transaction_store(spark: SparkSession, root: str, dst: str | None = None) -> DataFrame:
    """Store every landed transaction once, under the day of its block.

    Of several rows with one hash the last landed stays. The store is partitioned
    by ``date`` and has all columns, so jobs can read it in place of the landed
    table. Repeats meet within tasks before the shuffle, so a transaction that
    landed very often costs no more than others.
    """
    landed = transactions(spark, root)
    ranked = [*RANKED, *[c for c in landed.columns if c not in RANKED and c != "hash"]]
    folder = stage_folder(spark, "clean_transactions")
    once = landed.groupBy("hash").agg(F.max(F.struct(*ranked)).alias("row"), F.count(F.lit(1)).alias("copies"))
    once = write_stage(once, f"{folder}/once")
    day = F.date_format("row.block_timestamp", "yyyy-MM-dd")
    repeats, moved = once.agg(F.sum(F.col("copies") - 1), F.count_if(F.col("row.date") != day)).first()
    log.info("clean transactions: %s repeated rows dropped, %s rows moved to another date", repeats or 0, moved)
    dst = dst or f"{folder}/btc_tx.parquet"
    rows = once.select("hash", "row.*").withColumn("date", F.date_format("block_timestamp", "yyyy-MM-dd"))
    write_partitions(rows.select(landed.columns), dst, ["date"], spread_by=["hash"])
    return spark.read.schema(landed.schema).parquet(dst).select(landed.columns)


def daily_fee_rates(spark: SparkSession, root: str) -> DataFrame:
    """What low, middle and high bidders paid per virtual byte, in satoshi, each day.

    The three rates are weighted by size: up to ``rate_p10`` lies a tenth of the
    day's paid block space. Rows are summed per day and rate before anything else.
    """
    paid = transactions(spark, root).where("NOT is_coinbase AND fee IS NOT NULL AND virtual_size > 0")
    rates = paid.select(F.to_date("block_timestamp").alias("date"), "virtual_size", "fee",
                        (F.col("fee") * 1e8 / F.col("virtual_size")).alias("rate")).groupBy("date", "rate").agg(
        F.count(F.lit(1)).alias("n"), F.sum("virtual_size").alias("vbytes"), F.sum("fee").alias("fee"))
    rates = write_stage(rates, f"{stage_folder(spark, 'fee_rates')}/rates")
    daily = rates.groupBy("date").agg(F.sum("n").alias("tx_count"), F.sum("vbytes").alias("total_vbytes"),
                                      (F.sum("fee") * 1e8 / F.sum("vbytes")).alias("mean_rate"))
    points = grouped_quantiles(rates, ["date"], "rate", "vbytes", [10, 50, 90])
    return daily.join(points, "date").withColumnsRenamed({f"p{p}": f"rate_p{p}" for p in (10, 50, 90)})
