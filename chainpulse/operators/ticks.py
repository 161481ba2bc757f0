"""Tick analytics: trailing windows, symbol enrichment, per-symbol and
per-group metrics, quality counts, top lists and daily price statistics.

Per-symbol metrics are one aggregate (mean, extremes and the latest price by
``max_by``), so ticks are combined inside each scan task before the shuffle and
a symbol holding a third of all ticks still moves one row per task. Group
metrics start from the per-symbol rows, which carry tick sums and counts so
that group means stay tick-weighted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainpulse.functions import split_symbol

METRIC_TYPES = ["avg_price", "max_price", "min_price", "latest_price", "price_range", "momentum"]


def as_time(value) -> Column:
    """A timestamp literal from a string or datetime, or a Column as is."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value).cast("timestamp")


def recent_ticks(ticks: DataFrame, asset_type: str, as_of, lookback: str = "1 hour",
                 until=None) -> DataFrame:
    """Ticks of one asset type with ``window_start >= as_of - lookback``, and
    ``< until`` when given. NULL prices are kept. Filters are plain
    comparisons on stored columns, so they reach the Parquet scan."""
    start = as_time(as_of) - F.expr(f"INTERVAL {lookback}")
    cond = (F.col("type") == asset_type) & (F.col("window_start") >= start)
    if until is not None:
        cond = cond & (F.col("window_start") < as_time(until))
    return ticks.where(cond)


def enrich_crypto(ticks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Drop NULL prices and attach ``base, quote, category``.

    Listed pairs take their attributes from ``pairs``; an unlisted symbol is
    split by its quote suffix.
    """
    meta = pairs.select("symbol", F.col("base").alias("_b"), F.col("quote").alias("_q"),
                        F.col("category").alias("_c"), F.lit(True).alias("_listed"))
    priced = ticks.where(F.col("avg_price").isNotNull())
    joined = priced.join(meta, "symbol", "left")
    parts = split_symbol(F.col("symbol"))
    return joined.withColumns({
        "base": F.coalesce(F.col("_b"), parts["base"]),
        "quote": F.coalesce(F.col("_q"), parts["quote"]),
        "category": F.coalesce(F.col("_c"), parts["category"]),
        "listed": F.coalesce(F.col("_listed"), F.lit(False)),
    }).drop("_b", "_q", "_c", "_listed")


def enrich_stocks(ticks: DataFrame, sectors: DataFrame) -> DataFrame:
    """Drop NULL prices and attach ``sector``, 'unknown' for unlisted symbols."""
    meta = sectors.select("symbol", F.col("sector").alias("_s"), F.lit(True).alias("_listed"))
    priced = ticks.where(F.col("avg_price").isNotNull())
    return (priced.join(meta, "symbol", "left")
            .withColumns({"sector": F.coalesce(F.col("_s"), F.lit("unknown")),
                          "listed": F.coalesce(F.col("_listed"), F.lit(False))})
            .drop("_s", "_listed"))


def _latest(price: str = "avg_price", time: str = "window_start",
            unique_times: bool = False) -> Column:
    """Price at the greatest time; among equal times the higher price.

    With ``unique_times`` (each symbol has at most one price per time, as in
    the tick store, whose key includes the time) the ordering is the time
    alone: a fixed-width buffer that Spark aggregates in a hash table instead
    of sorting each task's rows.
    """
    if unique_times:
        return F.max_by(F.col(price), F.col(time))
    return F.max_by(F.col(price), F.struct(F.col(time), F.col(price)))


def symbol_metrics(ticks: DataFrame, by: Sequence[str] = ("symbol",),
                   carry_sums: bool = False, unique_times: bool = False) -> DataFrame:
    """Per symbol over non-NULL prices: mean, max, min, latest, range and
    momentum (latest minus mean). ``carry_sums`` keeps ``price_sum`` and
    ``tick_count`` for tick-weighted group means; ``unique_times`` promises
    one price per symbol and time (see ``_latest``)."""
    priced = ticks.where(F.col("avg_price").isNotNull())
    aggs = [F.avg("avg_price").alias("avg_price"), F.max("avg_price").alias("max_price"),
            F.min("avg_price").alias("min_price"),
            _latest(unique_times=unique_times).alias("latest_price")]
    if carry_sums:
        aggs += [F.sum("avg_price").alias("price_sum"), F.count("avg_price").alias("tick_count")]
    out = priced.groupBy(*by).agg(*aggs)
    out = out.withColumns({"price_range": F.col("max_price") - F.col("min_price"),
                           "momentum": F.col("latest_price") - F.col("avg_price")})
    extra = ["price_sum", "tick_count"] if carry_sums else []
    return out.select(*by, *METRIC_TYPES, *extra)


def to_metric_rows(wide: DataFrame, key: str, summary_time,
                   metrics: Sequence[str] = METRIC_TYPES, key_name: str | None = None) -> DataFrame:
    """Wide metrics to long rows ``(summary_time, key, metric_type, metric_value)``."""
    long = wide.select(key, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        [key], list(metrics), "metric_type", "metric_value")
    return long.select(as_time(summary_time).alias("summary_time"),
                       F.col(key).alias(key_name or key), "metric_type",
                       F.col("metric_value").cast("double").alias("metric_value"))


def crypto_group_rows(per_symbol: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Category and quote metrics from per-symbol rows that carry ``category``,
    ``quote``, ``price_sum``, ``tick_count`` and ``momentum``, for each value of ``by``.

    Each symbol row is sent to its category group and its quote group in one
    aggregate, so the window is scanned and shuffled once for both.
    """
    keyed = per_symbol.select(
        *by, "symbol", "price_sum", "tick_count", "momentum",
        F.explode(F.array(
            F.struct(F.lit("category").alias("kind"), F.col("category").alias("group_key")),
            F.struct(F.lit("quote").alias("kind"), F.col("quote").alias("group_key")),
        )).alias("g"))
    grouped = keyed.groupBy(*by, F.col("g.kind").alias("kind"),
                            F.col("g.group_key").alias("group_key")).agg(
        (F.sum("price_sum") / F.sum("tick_count")).alias("avg_price"),
        F.avg("momentum").alias("avg_momentum"),
        F.count_distinct("symbol").cast("double").alias("symbols"))
    metric = F.when(F.col("kind") == "category", F.array(
        F.struct(F.lit("avg_price_by_category").alias("metric_type"),
                 F.col("avg_price").alias("metric_value")),
        F.struct(F.lit("avg_momentum_by_category").alias("metric_type"),
                 F.col("avg_momentum").alias("metric_value")),
    )).otherwise(F.array(
        F.struct(F.lit("symbol_count_by_quote").alias("metric_type"),
                 F.col("symbols").alias("metric_value"))))
    return (grouped.select(*by, "group_key", F.explode(metric).alias("m"))
            .select(*by, "group_key", "m.metric_type", "m.metric_value"))


def sector_group_rows(per_symbol: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sector metrics from per-symbol rows that carry ``sector`` and sums, for each value of ``by``."""
    g = per_symbol.groupBy(*by, F.col("sector").alias("group_key")).agg(
        (F.sum("price_sum") / F.sum("tick_count")).alias("avg_price_by_sector"),
        F.avg("momentum").alias("avg_momentum_by_sector"),
        F.count(F.lit(1)).cast("double").alias("symbol_count_by_sector"))
    return g.unpivot([*by, "group_key"], ["avg_price_by_sector", "avg_momentum_by_sector",
                                     "symbol_count_by_sector"], "metric_type", "metric_value")


CRYPTO_KEYS = ("symbol", "category", "quote")
STOCK_KEYS = ("symbol", "sector")


def crypto_group_metrics(enriched: DataFrame, unique_times: bool = False) -> DataFrame:
    """Long rows ``(group_key, metric_type, metric_value)``: per category the
    tick-weighted mean price and the symbol-weighted mean momentum; per quote
    currency the number of distinct symbols."""
    return crypto_group_rows(symbol_metrics(enriched, CRYPTO_KEYS, carry_sums=True,
                                            unique_times=unique_times))


def sector_metrics(enriched: DataFrame, unique_times: bool = False) -> DataFrame:
    """Long rows per sector: tick-weighted mean price, symbol-weighted mean
    momentum and the number of distinct symbols."""
    return sector_group_rows(symbol_metrics(enriched, STOCK_KEYS, carry_sums=True,
                                            unique_times=unique_times))


def tick_quality(window_ticks: DataFrame, meta: DataFrame) -> DataFrame:
    """One row: ticks scanned, ticks with a NULL price, priced ticks of
    unlisted symbols, and ticks kept (priced)."""
    listed = meta.select("symbol").distinct().withColumn("_listed", F.lit(True))
    flagged = window_ticks.join(listed, "symbol", "left")
    priced = F.col("avg_price").isNotNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("scanned"),
        F.count_if(~priced).alias("bad_price"),
        F.count_if(priced & F.col("_listed").isNull()).alias("missing_metadata"),
        F.count_if(priced).alias("kept"))


def top_k(metrics: DataFrame, col: str, k: int = 10) -> DataFrame:
    """Ranks 1..k by ``col`` descending, ties by symbol ascending.

    ``orderBy().limit()`` plans as a take-ordered: each task keeps its own k
    best rows and only those reach the final merge.
    """
    best = metrics.orderBy(F.desc(col), F.asc("symbol")).limit(k).select("symbol", col)
    rank = F.row_number().over(Window.orderBy(F.desc(col), F.asc("symbol")))
    return best.select(rank.alias("rank"), "symbol", col)


def top_movers(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The k highest signed momenta; falling symbols rank last."""
    return top_k(metrics, "momentum", k)


def top_volatile(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The k widest absolute price ranges."""
    return top_k(metrics, "price_range", k)


def price_buckets(ticks: DataFrame, width: str = "5 minutes", unique_times: bool = False) -> DataFrame:
    """Per type, symbol and ``width`` of time: what a longer window needs of its
    priced ticks. Buckets of the same time can be put together in any order.
    ``unique_times`` promises one price per symbol and time (see ``_latest``)."""
    priced = ticks.where(F.col("avg_price").isNotNull())
    return priced.groupBy("type", "symbol", F.window("window_start", width).alias("w")).agg(
        F.count(F.lit(1)).alias("tick_count"), F.sum("avg_price").alias("price_sum"),
        F.max("avg_price").alias("max_price"), F.min("avg_price").alias("min_price"),
        _latest(unique_times=unique_times).alias("latest_price"), F.max("window_start").alias("latest_at"),
    ).withColumn("bucket_at", F.col("w.start")).drop("w")


def sliding_metrics(buckets: DataFrame, length: str = "1 hour", every: str = "5 minutes",
                    unique_times: bool = False) -> DataFrame:
    """Per-symbol metrics of every window of ``length``, one starting each ``every``.

    ``every`` is the width of the buckets. Each bucket, not each tick, goes to all
    the windows that it lies in.
    """
    starts = F.sequence(F.col("bucket_at") - F.expr(f"INTERVAL {length}") + F.expr(f"INTERVAL {every}"),
                        F.col("bucket_at"), F.expr(f"INTERVAL {every}"))
    windows = buckets.withColumn("window_start_at", F.explode(starts)).groupBy("window_start_at", "type", "symbol").agg(
        F.sum("tick_count").alias("tick_count"), F.sum("price_sum").alias("price_sum"),
        F.max("max_price").alias("max_price"), F.min("min_price").alias("min_price"),
        _latest("latest_price", "latest_at", unique_times).alias("latest_price"))
    average = F.col("price_sum") / F.col("tick_count")
    return windows.select("window_start_at", "type", "symbol", "tick_count", "price_sum", average.alias("avg_price"),
                          "max_price", "min_price", "latest_price",
                          (F.col("max_price") - F.col("min_price")).alias("price_range"),
                          (F.col("latest_price") - average).alias("momentum"))


def crypto_daily_prices(ticks: DataFrame) -> DataFrame:
    """Per UTC day, symbol and type of crypto ticks: mean price (2 places),
    extremes, all rows counted, and the first and last tick times."""
    crypto = ticks.where(F.col("type") == "crypto")
    return crypto.groupBy(F.to_date("window_start").alias("price_date"), "symbol", "type").agg(
        F.round(F.avg("avg_price"), 2).alias("daily_avg_price"),
        F.min("avg_price").alias("daily_min_price"),
        F.max("avg_price").alias("daily_max_price"),
        F.count(F.lit(1)).alias("price_points"),
        F.min("window_start").alias("first_price_time"),
        F.max("window_start").alias("last_price_time"))


def daily_metric(log: DataFrame, symbol: str = "BTCUSDT", metric: str = "avg_price") -> DataFrame:
    """Per UTC day of the snapshot time, the largest logged value of one metric
    of one symbol; repeated log rows do not change it."""
    rows = log.where((F.col("symbol") == symbol) & (F.col("metric_type") == metric))
    return rows.groupBy(F.to_date("summary_time").alias("market_date")).agg(
        F.max("metric_value").alias("value"))


def daily_returns(prices: DataFrame, price: str = "close", order: str = "date",
                  by: Sequence[str] = ()) -> DataFrame:
    """``prev_price``, ``daily_return`` and the next row's return."""
    w = Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order)
    out = prices.withColumn("prev_price", F.lag(price, 1).over(w))
    out = out.withColumn("daily_return", F.try_divide(F.col(price) - F.col("prev_price"),
                                                       F.col("prev_price")))
    return out.withColumn("daily_return_t+1", F.lead("daily_return", 1).over(w))
