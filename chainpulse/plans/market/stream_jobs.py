"""Streaming market jobs over a table folder. Each treats the landed table as
a stream source, runs every available micro-batch, and returns what its sink
holds afterwards. Restarting with the same checkpoint resumes from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.operators import ticks as tk
from chainpulse.plans.common import crypto_pairs, stage_folder, stock_sectors, ticks
from chainpulse.plans.market.jobs import LOOKBACK, UNIQUE_TIMES, market_snapshot, report, resolve_as_of
from chainpulse.sinks import TickStore
from chainpulse.sources.tables import as_instant
from chainpulse.streaming import jobs as stream


def tick_ingest_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the raw feed frames into the tick store and return the store."""
    work = work or stage_folder(spark, "tick_ingest")
    frames = stream.read_table_stream(spark, root, "feed_frames")
    store = TickStore(spark, f"{work}/store", base=ticks(spark, root))
    stream.ingest_ticks(frames, store, crypto_pairs(spark, root), stock_sectors(spark, root),
                        f"{work}/checkpoint", f"{work}/quarantine")
    return store.read()


def quote_publish_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Publish Hong Kong and index quotes of the stored ticks as a stream and
    return the published messages."""
    work = work or stage_folder(spark, "quote_publish")
    source = as_instant(stream.read_table_stream(spark, root, "price_ticks"),
                        "window_start", "window_end")
    indices = ticks(spark, root).where(F.col("type") == "index").select("symbol").distinct()
    stream.publish_quotes(source, f"{work}/messages", f"{work}/checkpoint", indices)
    return (spark.read.schema("symbol string, window_start timestamp, message string")
            .json(f"{work}/messages"))


def quote_topic_ingest_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Feed the quote messages to the tick store as a topic's, and return what
    became of each: stored, duplicate or rejected.

    The landed quote frames stand for the topic, their ids for its offsets; on a
    broker ``read_topic_stream`` gives the same columns.
    """
    work = work or stage_folder(spark, "quote_topic")
    messages = (stream.read_table_stream(spark, root, "feed_frames").where(F.col("feed") == "quote_bus")
                .select(F.col("frame_id").alias("message_offset"), "received_at", "payload"))
    store = TickStore(spark, f"{work}/store", base=ticks(spark, root))
    stream.ingest_messages(messages, store, f"{work}/ledger", f"{work}/checkpoint")
    return stream.read_ledger(spark, f"{work}/ledger")


def trailing_windows(spark: SparkSession, root: str, work: str | None) -> DataFrame:
    """Per-symbol metrics of every trailing hour, over the stored ticks as a stream."""
    work = work or stage_folder(spark, "trailing_metrics")
    source = stream.read_table_stream(spark, root, "price_ticks")
    stream.collect_buckets(source, f"{work}/buckets", f"{work}/checkpoint", unique_times=UNIQUE_TIMES)
    return tk.sliding_metrics(stream.read_buckets(spark, f"{work}/buckets"), unique_times=UNIQUE_TIMES)


def trailing_hour_metrics_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Trailing-hour metrics of each crypto symbol, every five minutes; ticks
    count however late they come."""
    windows = trailing_windows(spark, root, work).where(F.col("type") == "crypto")
    return windows.select("window_start_at", "symbol", "tick_count", *tk.METRIC_TYPES)


def trailing_hour_group_metrics_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Trailing-hour metrics of crypto categories and quote currencies and of stock
    sectors, every five minutes; ticks count however late they come."""
    windows, by = trailing_windows(spark, root, work), ["window_start_at"]
    crypto = tk.enrich_crypto(windows.where(F.col("type") == "crypto"), crypto_pairs(spark, root))
    stocks = tk.enrich_stocks(windows.where(F.col("type") == "us_stock"), stock_sectors(spark, root))
    groups = (tk.crypto_group_rows(crypto, by).withColumn("asset_type", F.lit("crypto"))
              .unionByName(tk.sector_group_rows(stocks, by).withColumn("asset_type", F.lit("us_stock"))))
    return groups.select("window_start_at", "asset_type", "group_key", "metric_type", "metric_value")


def live_market_end_to_end(spark: SparkSession, root: str, as_of=None, lookback: str = LOOKBACK,
                           work: str | None = None) -> DataFrame:
    """The whole live job: all feeds into the tick store, then a crypto and a US
    stock snapshot of the store as it then is. Returns the metric rows appended.

    Without ``as_of`` each snapshot looks back from its own type's latest tick.
    """
    work = work or stage_folder(spark, "live_market")
    store, out = tick_ingest_stream(spark, root, work), None
    for asset_type, meta in (("crypto", crypto_pairs(spark, root)), ("us_stock", stock_sectors(spark, root))):
        at = resolve_as_of(store.where(F.col("type") == asset_type), as_of)
        window = tk.recent_ticks(store, asset_type, at, lookback)
        rows = report(market_snapshot(window, meta, asset_type, at, f"{work}/metric_logs/{asset_type}"))
        rows = rows.select("summary_time", F.lit(asset_type).alias("asset_type"), "log", "key", "metric_type", "metric_value")
        out = rows if out is None else out.unionByName(rows)
    return out
