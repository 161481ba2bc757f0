"""Market jobs. Snapshot jobs take ``as_of`` (UTC) and ``lookback``; without
``as_of`` the newest stored tick time is used, i.e. the snapshot a live run
would take right after the last tick landed."""

from __future__ import annotations

import datetime as dt
import logging
from collections import namedtuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.functions import split_symbol as split_symbol_col
from chainpulse.operators import feeds as fd
from chainpulse.operators import ticks as tk
from chainpulse.plans.common import (
    crypto_pairs,
    frames,
    metric_log,
    stage_folder,
    stock_sectors,
    ticks,
)
from chainpulse.plans.hourly.dataset_jobs import candles
from chainpulse.sinks import TickStore, append_metrics
from chainpulse.sources.tables import read_table

log = logging.getLogger(__name__)

# The stored tick table is unique on (symbol, type, window_start) and every
# snapshot reads one type, so a symbol has one price per time.
UNIQUE_TIMES = True

# The trailing window the jobs use unless told otherwise.
LOOKBACK = "1 hour"

Snapshot = namedtuple("Snapshot", "appended top_movers top_volatile quality")


def resolve_as_of(all_ticks: DataFrame, as_of=None) -> dt.datetime | str:
    """``as_of`` as given, else the newest stored tick time (one small scan),
    returned as UTC text so it becomes a literal the Parquet scan can use."""
    if as_of is not None:
        return as_of
    latest = all_ticks.agg(F.date_format(F.max("window_start"),
                                         "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    return latest if latest is not None else "1970-01-01 00:00:00"


def window_ticks(spark: SparkSession, root: str, asset_type: str, as_of=None,
                 lookback: str = LOOKBACK, until=None) -> tuple[DataFrame, object]:
    stored = ticks(spark, root)
    at = resolve_as_of(stored, as_of)
    return tk.recent_ticks(stored, asset_type, at, lookback, until), at


def recent_ticks(spark: SparkSession, root: str, asset_type: str = "crypto", as_of=None,
                 lookback: str = LOOKBACK, until=None) -> DataFrame:
    """One asset type's stored ticks in the trailing window before ``as_of``."""
    return window_ticks(spark, root, asset_type, as_of, lookback, until)[0]


def split_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Base, quote and fallback category of every stored crypto symbol."""
    symbols = ticks(spark, root).where(F.col("type") == "crypto").select("symbol").distinct()
    parts = split_symbol_col(F.col("symbol"))
    return symbols.select("symbol", parts["base"].alias("base"), parts["quote"].alias("quote"),
                          parts["category"].alias("category"))


def enrich_crypto_ticks(spark: SparkSession, root: str, as_of=None,
                        lookback: str = LOOKBACK) -> DataFrame:
    """Window crypto ticks with base, quote and category attached."""
    win, _ = window_ticks(spark, root, "crypto", as_of, lookback)
    return tk.enrich_crypto(win, crypto_pairs(spark, root)).select(
        "symbol", "window_start", "avg_price", "base", "quote", "category")


def enrich_stock_ticks(spark: SparkSession, root: str, as_of=None,
                       lookback: str = LOOKBACK) -> DataFrame:
    """Window US stock ticks with their sector attached."""
    win, _ = window_ticks(spark, root, "us_stock", as_of, lookback)
    return tk.enrich_stocks(win, stock_sectors(spark, root)).select(
        "symbol", "window_start", "avg_price", "sector")


def symbol_price_metrics(spark: SparkSession, root: str, asset_type: str = "crypto",
                         as_of=None, lookback: str = LOOKBACK) -> DataFrame:
    """Per-symbol statistics, latest price and momentum over the window."""
    win, _ = window_ticks(spark, root, asset_type, as_of, lookback)
    return tk.symbol_metrics(win, unique_times=UNIQUE_TIMES)


def snapshot_metric_rows(spark: SparkSession, root: str, asset_type: str = "crypto",
                         as_of=None, lookback: str = LOOKBACK) -> DataFrame:
    """One snapshot's per-symbol metrics as long metric-log rows."""
    win, at = window_ticks(spark, root, asset_type, as_of, lookback)
    return tk.to_metric_rows(tk.symbol_metrics(win, unique_times=UNIQUE_TIMES), "symbol", at)


def crypto_group_metrics(spark: SparkSession, root: str, as_of=None,
                         lookback: str = LOOKBACK) -> DataFrame:
    """Category and quote-currency metrics of the window's crypto ticks."""
    win, _ = window_ticks(spark, root, "crypto", as_of, lookback)
    return tk.crypto_group_metrics(tk.enrich_crypto(win, crypto_pairs(spark, root)),
                                   unique_times=UNIQUE_TIMES)


def sector_metrics(spark: SparkSession, root: str, as_of=None,
                   lookback: str = LOOKBACK) -> DataFrame:
    """Sector metrics of the window's US stock ticks."""
    win, _ = window_ticks(spark, root, "us_stock", as_of, lookback)
    return tk.sector_metrics(tk.enrich_stocks(win, stock_sectors(spark, root)),
                             unique_times=UNIQUE_TIMES)


def tick_quality_counts(spark: SparkSession, root: str, as_of=None,
                        lookback: str = LOOKBACK) -> DataFrame:
    """Scanned, unpriced, unlisted and kept crypto ticks of the window."""
    win, _ = window_ticks(spark, root, "crypto", as_of, lookback)
    return tk.tick_quality(win, crypto_pairs(spark, root))


def top_movers(spark: SparkSession, root: str, asset_type: str = "crypto", as_of=None,
               lookback: str = LOOKBACK, k: int = 10) -> DataFrame:
    """The k symbols with the highest signed momentum."""
    return tk.top_movers(symbol_price_metrics(spark, root, asset_type, as_of, lookback), k)


def top_volatile(spark: SparkSession, root: str, asset_type: str = "crypto", as_of=None,
                 lookback: str = LOOKBACK, k: int = 10) -> DataFrame:
    """The k symbols with the widest absolute price range."""
    return tk.top_volatile(symbol_price_metrics(spark, root, asset_type, as_of, lookback), k)


def market_snapshot(win: DataFrame, meta: DataFrame, asset_type: str, as_of, log_dir: str,
                    k: int = 10) -> Snapshot:
    """One snapshot of a trailing window: per-symbol metrics appended to the
    symbol log, group metrics to the group log, plus top lists and quality
    counts. An empty window appends nothing."""
    if asset_type == "crypto":
        enriched = tk.enrich_crypto(win, meta)
        per_symbol = tk.symbol_metrics(enriched, tk.CRYPTO_KEYS, carry_sums=True,
                                       unique_times=UNIQUE_TIMES).persist()
        groups = tk.crypto_group_rows(per_symbol)
    else:
        enriched = tk.enrich_stocks(win, meta)
        per_symbol = tk.symbol_metrics(enriched, tk.STOCK_KEYS, carry_sums=True,
                                       unique_times=UNIQUE_TIMES).persist()
        groups = tk.sector_group_rows(per_symbol)
    try:
        symbol_rows = tk.to_metric_rows(per_symbol, "symbol", as_of, key_name="key")
        group_rows = groups.select(tk.as_time(as_of).alias("summary_time"),
                                   F.col("group_key").alias("key"), "metric_type",
                                   F.col("metric_value").cast("double").alias("metric_value"))
        # One stamp for both logs tells this run's rows from those of earlier runs.
        written_at = F.lit(dt.datetime.now(dt.timezone.utc))
        append_metrics(symbol_rows.withColumn("created_at", written_at), f"{log_dir}/symbol_metrics")
        append_metrics(group_rows.withColumn("created_at", written_at), f"{log_dir}/group_metrics")
        movers = tk.top_movers(per_symbol, k).collect()
        volatile = tk.top_volatile(per_symbol, k).collect()
    finally:
        per_symbol.unpersist()
    quality = tk.tick_quality(win, meta).first()
    spark = win.sparkSession
    logs = (spark.read.parquet(f"{log_dir}/symbol_metrics").withColumn("log", F.lit("symbol"))
            .unionByName(spark.read.parquet(f"{log_dir}/group_metrics")
                         .withColumn("log", F.lit("group"))))
    appended = logs.where(F.col("created_at") == written_at).select(
        "summary_time", "key", "log", "metric_type", "metric_value")
    return Snapshot(appended, movers, volatile, quality)


def report(snapshot: Snapshot) -> DataFrame:
    """Log a snapshot's top lists and quality counts; return its appended rows."""
    log.info("top movers: %s", [(r.symbol, r.momentum) for r in snapshot.top_movers])
    log.info("top volatile: %s", [(r.symbol, r.price_range) for r in snapshot.top_volatile])
    log.info("quality: %s", snapshot.quality.asDict() if snapshot.quality else None)
    return snapshot.appended


def crypto_market_snapshot(spark: SparkSession, root: str, as_of=None,
                           lookback: str = LOOKBACK, log_dir: str | None = None) -> DataFrame:
    """One crypto snapshot; returns the metric rows it appended."""
    win, at = window_ticks(spark, root, "crypto", as_of, lookback)
    log_dir = log_dir or f"{stage_folder(spark, 'metric_logs')}/crypto"
    return report(market_snapshot(win, crypto_pairs(spark, root), "crypto", at, log_dir))


def stock_market_snapshot(spark: SparkSession, root: str, as_of=None,
                          lookback: str = LOOKBACK, log_dir: str | None = None) -> DataFrame:
    """One US stock snapshot; returns the metric rows it appended."""
    win, at = window_ticks(spark, root, "us_stock", as_of, lookback)
    log_dir = log_dir or f"{stage_folder(spark, 'metric_logs')}/us_stock"
    return report(market_snapshot(win, stock_sectors(spark, root), "us_stock", at, log_dir))


def crypto_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """Daily price statistics of every stored crypto symbol."""
    return tk.crypto_daily_prices(ticks(spark, root))


def daily_metric_max(spark: SparkSession, root: str, symbol: str = "BTCUSDT",
                     metric: str = "avg_price") -> DataFrame:
    """Daily maximum logged value of one metric of one symbol."""
    return tk.daily_metric(metric_log(spark, root), symbol, metric)


def tick_candle_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored crypto ticks against exchange candles, per symbol and hour: hours
    that only one side has, and ticks priced outside their candle's range.

    Equal prices of an hour are counted together before they meet the candles.
    """
    bars = candles(spark, root).select("symbol", "hour_bucket", F.lit(True).alias("has_candle"),
                                       F.col("low").alias("candle_low"), F.col("high").alias("candle_high"))
    priced = ticks(spark, root).where("type = 'crypto' AND avg_price IS NOT NULL")
    prices = (priced.join(bars.select("symbol").distinct(), "symbol", "left_semi")
              .groupBy("symbol", F.date_trunc("hour", "window_start").alias("hour_bucket"), "avg_price")
              .agg(F.count(F.lit(1)).alias("n")))
    outside = F.expr("avg_price < candle_low OR avg_price > candle_high")
    total = lambda n: F.coalesce(F.sum(n), F.lit(0))
    hours = prices.join(bars, ["symbol", "hour_bucket"], "full").groupBy(
        "symbol", "hour_bucket", "has_candle", "candle_low", "candle_high").agg(
        total(F.col("n")).alias("tick_count"), F.min("avg_price").alias("tick_low"),
        F.max("avg_price").alias("tick_high"), total(F.when(outside, F.col("n"))).alias("outside"))
    return hours.select(
        "symbol", "hour_bucket", F.coalesce("has_candle", F.lit(False)).alias("has_candle"), "tick_count",
        "tick_low", "tick_high", "candle_low", "candle_high",
        F.expr("CASE WHEN candle_low IS NOT NULL AND candle_high IS NOT NULL THEN outside END").alias("outside_count"))


# ---------------------------------------------------------------- feeds

def mini_ticker_parse(spark: SparkSession, root: str,
                      watchlist: DataFrame | None = None) -> DataFrame:
    """Crypto ticks from mini-ticker frames for the listed pairs (by default)."""
    wl = watchlist if watchlist is not None else crypto_pairs(spark, root)
    return fd.parse_mini_tickers(frames(spark, root), wl)


def trade_frame_parse(spark: SparkSession, root: str,
                      watchlist: DataFrame | None = None) -> DataFrame:
    """US stock trade ticks from stock frames for the listed stocks (by default)."""
    wl = watchlist if watchlist is not None else stock_sectors(spark, root)
    return fd.parse_trades(frames(spark, root), wl)


def quote_message_decode(spark: SparkSession, root: str,
                         quarantine: str | None = None) -> DataFrame:
    """Every quote-bus frame with its validity; rejected frames are also
    written, with their payload, to a quarantine folder."""
    raw = frames(spark, root)
    decoded = fd.decode_quotes(raw)
    target = quarantine or f"{stage_folder(spark, 'quarantine')}/quote_bus"
    rejected = (decoded.where(~F.col("valid")).select("frame_id")
                .join(raw.where(F.col("feed") == "quote_bus"), "frame_id"))
    rejected.write.mode("append").parquet(target)
    return decoded


def quote_encode(spark: SparkSession, root: str) -> DataFrame:
    """Quote-bus JSON for every priced Hong Kong and index tick."""
    return fd.encode_quotes(ticks(spark, root))


def tick_merge_first_wins(spark: SparkSession, root: str,
                          store_path: str | None = None) -> DataFrame:
    """Merge valid quote-bus ticks into the tick store; first write wins.

    The store is the stored tick table plus an append-only folder; returns
    the whole store after the merge.
    """
    decoded, _ = fd.split_decoded(fd.decode_quotes(frames(spark, root)))
    store = TickStore(spark, store_path or f"{stage_folder(spark, 'tick_store')}/appended",
                      base=ticks(spark, root))
    store.insert_new(decoded, order=["frame_id"])
    return store.read()


def stock_bar_backfill(spark: SparkSession, root: str,
                       store_path: str | None = None) -> DataFrame:
    """Backfill zoned 5-minute bars into the tick store as US stock ticks."""
    bars = fd.bars_to_ticks(read_table(spark, root, "stock_bars"))
    store = TickStore(spark, store_path or f"{stage_folder(spark, 'tick_store')}/appended",
                      base=ticks(spark, root))
    store.insert_new(bars)
    return store.read()
