"""The hourly risk dataset: chain features joined with one symbol's candles,
market features, forward labels, the volatility-spike label and model rows.

Both join inputs are already one row per hour, so the join moves at most one
row per hour and side; AQE turns it into a broadcast when one side is small.
Windows run on the joined series, whose size is bounded by the hours covered
(26,280 rows for three years), never on raw facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.functions import log_return
from chainpulse.operators.timeseries import series_window, trailing
from chainpulse.schemas import MODEL_FEATURES

MARKET_RENAMES = ["open", "high", "low", "close", "volume", "quote_volume", "trade_count"]
HORIZONS = (1, 6, 24)
RETURN_COLUMNS = [f"market_return_{k}h" for k in HORIZONS] + \
    [f"market_abs_return_{k}h" for k in HORIZONS]
MEAN_COLUMNS = ["market_volume_24h_avg", "market_trade_count_24h_avg"]


def join_hourly_market(chain: DataFrame, candles: DataFrame, symbol: str = "BTCUSDT") -> DataFrame:
    """Inner join of hourly chain features with one symbol's candles on the hour.

    The candle measures are renamed ``market_*``; hours present on only one
    side are dropped.
    """
    market = (candles.where(F.col("symbol") == symbol)
              .select("hour_bucket", "symbol",
                      *[F.col(c).alias(f"market_{c}") for c in MARKET_RENAMES]))
    return chain.join(market, "hour_bucket", "inner")


def market_features(joined: DataFrame, horizons: Sequence[int] = HORIZONS,
                    order: str = "hour_bucket", by: Sequence[str] = ()) -> DataFrame:
    """Lagged closes, log returns and absolute returns for each horizon, and
    24-row means of market volume and trade count."""
    w = series_window(order, by)
    c = F.col("market_close")
    out = joined.withColumns({f"close_lag_{k}h": F.lag("market_close", k).over(w)
                              for k in horizons})
    out = out.withColumns({f"market_return_{k}h": log_return(c, F.col(f"close_lag_{k}h"))
                           for k in horizons})
    out = out.withColumns({f"market_abs_return_{k}h": F.abs(f"market_return_{k}h")
                           for k in horizons})
    w24 = trailing(order, 24, by)
    return out.withColumns({
        "market_volume_24h_avg": F.avg("market_volume").over(w24),
        "market_trade_count_24h_avg": F.avg("market_trade_count").over(w24),
    })


def forward_labels(df: DataFrame, horizon: int = 24, order: str = "hour_bucket",
                   by: Sequence[str] = (), unknown_as_null: bool = False) -> DataFrame:
    """Close ``horizon`` rows ahead, its log and absolute return, and the
    direction label (1.0 when the future close is higher, else 0.0, also
    when it is unknown). ``unknown_as_null`` leaves the label NULL where the
    future is unknown, so the last rows drop out of training and testing."""
    w = series_window(order, by)
    c = F.col("market_close")
    out = df.withColumn("next_24h_close", F.lead("market_close", horizon).over(w))
    nxt = F.col("next_24h_close")
    out = out.withColumn("next_24h_log_return", log_return(nxt, c))
    return out.withColumns({
        "next_24h_abs_return": F.abs("next_24h_log_return"),
        "next_24h_direction": (F.when(nxt > c, F.lit(1.0)).when(nxt.isNotNull(), F.lit(0.0))
                               if unknown_as_null else
                               F.when(nxt > c, F.lit(1.0)).otherwise(F.lit(0.0))),
    })


def spike_label(df: DataFrame, threshold: DataFrame, col: str = "next_24h_abs_return",
                name: str = "next_24h_volatility_spike",
                unknown_as_null: bool = False) -> DataFrame:
    """1.0 where ``col`` reaches the threshold, else 0.0 (also when unknown,
    unless ``unknown_as_null``).

    ``threshold`` is a one-row DataFrame (see ``quantile_threshold``), computed
    over all rows or only training rows; it is used as a scalar subquery, so
    Spark computes it once and ships one value.
    """
    t = threshold.select(F.col("threshold")).scalar()
    v = F.col(col)
    label = (F.when(v >= t, F.lit(1.0)).when(v.isNotNull(), F.lit(0.0)) if unknown_as_null
             else F.when(v >= t, F.lit(1.0)).otherwise(F.lit(0.0)))
    return df.withColumn(name, label)


def drop_warmup(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL return or 24-row mean, i.e. the first 24 rows."""
    return df.dropna(subset=RETURN_COLUMNS + MEAN_COLUMNS)


def with_numeric_anomaly(df: DataFrame) -> DataFrame:
    """``is_anomaly_numeric``: 1.0 when the flag is true, else 0.0 (NULL too)."""
    return df.withColumn("is_anomaly_numeric",
                         F.when(F.col("is_anomaly"), F.lit(1.0)).otherwise(F.lit(0.0)))


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no NULL or NaN in any of ``cols``, which may include ``is_anomaly_numeric``."""
    out = with_numeric_anomaly(df) if "is_anomaly_numeric" not in df.columns else df
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return out.where(cond)


def model_rows(df: DataFrame, label: str, features: Sequence[str] = MODEL_FEATURES,
               extra: Sequence[str] = ()) -> DataFrame:
    """Rows a model can use: no NULL or NaN in any feature, the label or ``extra``."""
    return complete_rows(df, [*features, label, *extra])
