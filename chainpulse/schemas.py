"""Declared schemas for text inputs and the fixed feature list of the hourly models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Raw kline CSV positions, all read as text.
KLINE_FIELDS = [
    "open_time", "open", "high", "low", "close", "volume", "close_time",
    "quote_volume", "trade_count", "taker_buy_base_volume",
    "taker_buy_quote_volume", "ignore",
]
KLINE_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in KLINE_FIELDS])

# Block file columns with the types the daily block rollup needs.
BLOCK_SCHEMA = T.StructType([
    T.StructField("height", T.LongType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("day", T.DateType()),
    T.StructField("n_tx", T.LongType()),
    T.StructField("size", T.LongType()),
    T.StructField("miner", T.StringType()),
])

# The tick store row.
TICK_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
])
TICK_KEY = ["symbol", "type", "window_start"]

# The 28 model features, in the order the models see them.
HOURLY_MEASURES = [
    "tx_count", "avg_tx_size", "max_tx_size", "avg_fee", "max_fee", "total_fee",
    "avg_input_value", "total_input_value", "avg_output_value", "total_output_value",
]
MODEL_FEATURES = HOURLY_MEASURES + [
    "tx_count_24h_avg", "tx_count_24h_zscore",
    "total_fee_24h_avg", "total_fee_24h_zscore",
    "total_input_value_24h_avg", "total_input_value_24h_zscore",
    "market_volume", "market_quote_volume", "market_trade_count",
    "is_anomaly_numeric",
    "market_return_1h", "market_return_6h", "market_return_24h",
    "market_abs_return_1h", "market_abs_return_6h", "market_abs_return_24h",
    "market_volume_24h_avg", "market_trade_count_24h_avg",
]

DIRECTION_LABEL = "next_24h_direction"
SPIKE_LABEL = "next_24h_volatility_spike"
VOLATILITY_TARGET = "realized_volatility_24h"


def require_columns(df: DataFrame, required, what: str = "input") -> DataFrame:
    """Fail fast when an upstream stage lacks columns this step reads."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {missing}")
    return df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types."""
    require_columns(df, [f.name for f in schema.fields])
    from pyspark.sql import functions as F
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
