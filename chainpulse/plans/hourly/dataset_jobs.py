"""Jobs that build the hourly candles and the labelled hourly risk dataset."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.operators import candles as cdl
from chainpulse.operators import dataset as ds
from chainpulse.operators import timeseries as ts
from chainpulse.plans.chain.jobs import hourly_features
from chainpulse.plans.common import kline_lines, stage_folder, transactions
from chainpulse.schemas import DIRECTION_LABEL, MODEL_FEATURES, SPIKE_LABEL
from chainpulse.sinks import write_stage

log = logging.getLogger(__name__)

DATASET_COLUMNS = [
    "hour_bucket", "symbol", "market_open", "market_high", "market_low", "market_close",
    "market_volume", "market_quote_volume", "market_trade_count",
    "close_lag_1h", "market_return_1h", "market_abs_return_1h",
    "close_lag_6h", "market_return_6h", "market_abs_return_6h",
    "close_lag_24h", "market_return_24h", "market_abs_return_24h",
    "market_volume_24h_avg", "market_trade_count_24h_avg",
    "next_24h_close", "next_24h_log_return", "next_24h_abs_return", "next_24h_direction",
    "next_24h_volatility_spike",
]
CHAIN_FEATURE_COLUMNS = [
    "tx_count", "avg_tx_size", "max_tx_size", "avg_fee", "max_fee", "total_fee",
    "avg_input_value", "total_input_value", "avg_output_value", "total_output_value",
    "tx_count_24h_avg", "tx_count_24h_std", "tx_count_24h_zscore",
    "total_fee_24h_avg", "total_fee_24h_std", "total_fee_24h_zscore",
    "total_input_value_24h_avg", "total_input_value_24h_std", "total_input_value_24h_zscore",
    "is_anomaly",
]


def candles(spark: SparkSession, root: str) -> DataFrame:
    """Typed, de-duplicated hourly candles of every symbol."""
    return cdl.hourly_candles(kline_lines(spark, root))


def hourly_candles_load(spark: SparkSession, root: str) -> DataFrame:
    """Load raw candle lines into the typed candle stage and report its span."""
    stored = write_stage(candles(spark, root), f"{stage_folder(spark, 'candles')}/candles")
    profile = ts.profile_series(stored).first()
    log.info("candles: %s rows from %s to %s", *profile)
    return stored


def kline_archive_backfill(spark: SparkSession, root: str, symbol: str = "BTCUSDT",
                           start_month: str | None = None, end_month: str | None = None,
                           interval: str = "1h") -> DataFrame:
    """Backfill one symbol's candles for an inclusive month range of archives.

    Without a range, every month from the first to the last landed archive of
    the symbol is taken.
    """
    lines = kline_lines(spark, root)
    if start_month is None or end_month is None:
        month = F.regexp_extract("source_file", r"-(\d{4}-\d{2})\.csv$", 1)
        bounds = (lines.where(F.col("source_file").startswith(f"{symbol}-{interval}-"))
                  .agg(F.min(F.nullif(month, F.lit(""))), F.max(F.nullif(month, F.lit(""))))
                  .first())
        start_month, end_month = start_month or bounds[0], end_month or bounds[1]
    if start_month is None:
        picked = lines.limit(0)
    else:
        picked = cdl.backfill_lines(lines, symbol, start_month, end_month, interval)
    typed = cdl.hourly_candles(picked, symbol)
    return write_stage(typed, f"{stage_folder(spark, 'backfill')}/{symbol}-{interval}")


def joined_series(spark: SparkSession, root: str, symbol: str = "BTCUSDT") -> DataFrame:
    """Hourly chain features inner-joined with the symbol's candles."""
    return ds.join_hourly_market(hourly_features(transactions(spark, root)),
                                 candles(spark, root), symbol)


def hourly_market_join(spark: SparkSession, root: str, symbol: str = "BTCUSDT") -> DataFrame:
    """Hours present on both sides, with the chain flag and seven market columns."""
    return joined_series(spark, root, symbol).select(
        "hour_bucket", "symbol", "tx_count", "total_fee", "is_anomaly",
        *[f"market_{c}" for c in ds.MARKET_RENAMES])


def hourly_market_features(spark: SparkSession, root: str, symbol: str = "BTCUSDT") -> DataFrame:
    """Lagged closes, returns and 24-row market means on the joined series."""
    out = ds.market_features(joined_series(spark, root, symbol))
    return out.select("hour_bucket", "market_close",
                      *[c for k in ds.HORIZONS for c in
                        (f"close_lag_{k}h", f"market_return_{k}h", f"market_abs_return_{k}h")],
                      *ds.MEAN_COLUMNS)


def labelled_series(spark: SparkSession, root: str, symbol: str = "BTCUSDT") -> DataFrame:
    """The joined series with market features and forward labels, no row dropped."""
    return ds.forward_labels(ds.market_features(joined_series(spark, root, symbol)))


def forward_labels(spark: SparkSession, root: str, symbol: str = "BTCUSDT") -> DataFrame:
    """24-row-ahead close, returns and direction on every joined hour."""
    return labelled_series(spark, root, symbol).select(
        "hour_bucket", "market_close", "next_24h_close", "next_24h_log_return",
        "next_24h_abs_return", "next_24h_direction")


def spike_threshold_exact(spark: SparkSession, root: str, symbol: str = "BTCUSDT",
                          q: float = 0.75) -> DataFrame:
    """Exact q-quantile of the forward absolute return over all joined hours."""
    returns = labelled_series(spark, root, symbol).select("next_24h_abs_return")
    stored = write_stage(returns, f"{stage_folder(spark, 'spike_threshold')}/returns")
    return ts.exact_quantile(stored, "next_24h_abs_return", q)


def spike_threshold_approx(spark: SparkSession, root: str, symbol: str = "BTCUSDT",
                           q: float = 0.75, relative_error: float = 0.001) -> DataFrame:
    """Approximate q-quantile of the forward absolute return."""
    return ts.quantile_threshold(labelled_series(spark, root, symbol),
                                 "next_24h_abs_return", q, relative_error)


def build_dataset(labelled: DataFrame, q: float = 0.75, relative_error: float = 0) -> DataFrame:
    """Spike label against the quantile of all rows, then the warm-up drop."""
    threshold = ts.quantile_threshold(labelled, "next_24h_abs_return", q, relative_error)
    out = ds.drop_warmup(ds.spike_label(labelled, threshold))
    return out.select(*DATASET_COLUMNS, *CHAIN_FEATURE_COLUMNS)


def hourly_risk_dataset(spark: SparkSession, root: str, symbol: str = "BTCUSDT",
                        path: str | None = None) -> DataFrame:
    """Build, store and profile the labelled hourly risk dataset."""
    # Stored first, because the threshold and the rows both read it.
    labelled = write_stage(labelled_series(spark, root, symbol), f"{stage_folder(spark, 'dataset')}/labelled")
    data = build_dataset(labelled)
    stored = write_stage(data, path or f"{stage_folder(spark, 'dataset')}/hourly_dataset")
    profile = series_profile_of(stored).first()
    log.info("dataset: %s rows, %s to %s, direction rate %s, spike rate %s", *profile)
    return stored


def series_profile_of(dataset: DataFrame) -> DataFrame:
    return ts.profile_series(dataset, "hour_bucket", {
        "direction_positive_rate": DIRECTION_LABEL,
        "volatility_spike_rate": SPIKE_LABEL,
    })


def series_profile(spark: SparkSession, root: str, symbol: str = "BTCUSDT") -> DataFrame:
    """Row count, hour range and positive label rates of the dataset."""
    return series_profile_of(hourly_risk_dataset(spark, root, symbol))


def with_realized_volatility(dataset: DataFrame) -> DataFrame:
    """Forward (label) and trailing (rule predictor) 24-row realized volatility."""
    out = ts.realized_volatility(dataset, "market_return_1h", 24, ahead=True)
    return ts.realized_volatility(out, "market_return_1h", 24, ahead=False,
                                  name="trailing_volatility_24h")


def realized_volatility_forward(spark: SparkSession, root: str,
                                symbol: str = "BTCUSDT") -> DataFrame:
    """Forward 24-hour realized volatility of each dataset hour."""
    out = with_realized_volatility(hourly_risk_dataset(spark, root, symbol))
    return out.select("hour_bucket", "market_close", "realized_volatility_24h")


def split_rows(dataset: DataFrame, label: str = DIRECTION_LABEL, extra=()) -> DataFrame:
    """Model-ready rows with the chronological 80/20 ``split`` column."""
    return ts.chronological_split(ds.model_rows(dataset, label, MODEL_FEATURES, extra))


def chronological_split(spark: SparkSession, root: str, label: str = DIRECTION_LABEL,
                        gap: int = 0) -> DataFrame:
    """Earlier 80% of the clean rows train, the rest test."""
    rows = ds.model_rows(hourly_risk_dataset(spark, root), label)
    return ts.chronological_split(rows, 0.8, gap).select("hour_bucket", "split")


def training_rows(spark: SparkSession, root: str, label: str = DIRECTION_LABEL) -> DataFrame:
    """Model-ready rows: numeric anomaly flag, no missing feature or label."""
    rows = ds.model_rows(hourly_risk_dataset(spark, root), label)
    return rows.select("hour_bucket", "is_anomaly_numeric", F.col(label).alias("label"))


def chain_anomaly_market_moves(spark: SparkSession, root: str) -> DataFrame:
    """Forward market moves after hours with and without on-chain anomalies."""
    data = hourly_risk_dataset(spark, root).where(F.col("next_24h_abs_return").isNotNull())
    return data.groupBy("is_anomaly").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("next_24h_abs_return").alias("mean_next_abs_return"),
        F.avg(SPIKE_LABEL).alias("spike_rate"),
        F.avg(DIRECTION_LABEL).alias("direction_rate"))


def symbol_hourly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Hourly log returns and 24-row mean volume of every symbol, each on its own."""
    c = candles(spark, root)
    w = ts.series_window("hour_bucket", ["symbol"])
    from chainpulse.functions import log_return
    out = c.withColumns({f"return_{k}h": log_return(F.col("close"),
                                                    F.lag("close", k).over(w))
                         for k in (1, 6, 24)})
    out = out.withColumn("volume_24h_avg",
                         F.avg("volume").over(ts.trailing("hour_bucket", 24, ["symbol"])))
    return out.select("symbol", "hour_bucket", "close", "return_1h", "return_6h", "return_24h",
                      "volume_24h_avg")


def kline_page_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily closes from landed REST kline pages, with the previous close, the
    daily return and the next day's return, per symbol.

    Pages cut off in transfer give no candles; a day repeated by overlapping
    pages takes the close of the page fetched last.
    """
    from chainpulse.operators.ticks import daily_returns
    from chainpulse.sources.files import kline_page_rows
    from chainpulse.sources.tables import read_table

    pages = read_table(spark, root, "kline_pages")
    closes = cdl.daily_closes(kline_page_rows(pages))
    out = daily_returns(closes, "close", "date", by=["symbol"])
    return out.select("symbol", "date", "close", "prev_price", "daily_return",
                      F.col("`daily_return_t+1`").alias("next_daily_return"))
