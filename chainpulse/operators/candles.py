"""Exchange candles: raw kline lines to typed, de-duplicated hourly candles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainpulse.functions import epoch_to_timestamp, to_number
from chainpulse.functions.columns import INTEGER_PATTERN
from chainpulse.schemas import KLINE_FIELDS

PRICE_MEASURES = ["open", "high", "low", "close", "volume", "quote_volume",
                  "taker_buy_base_volume", "taker_buy_quote_volume"]
CANDLE_COLUMNS = ["hour_bucket", "close_time_ts", "symbol", "open", "high", "low", "close",
                  "volume", "quote_volume", "trade_count", "taker_buy_base_volume",
                  "taker_buy_quote_volume"]


def normalize_klines(raw: DataFrame, symbol: str | None = None) -> DataFrame:
    """Type raw kline text.

    Lines whose open time is not an integer (header lines repeated inside an
    archive) are dropped. Epochs above 10^13 are microseconds, else
    milliseconds, truncated to whole seconds. A measure that is not a plain
    decimal number becomes NULL. ``symbol`` overrides the symbol column.
    The raw text columns are kept alongside for de-duplication.
    """
    rows = raw.where(F.trim("open_time").rlike(INTEGER_PATTERN))
    if symbol is not None:
        rows = rows.withColumn("symbol", F.lit(symbol))
    typed = {
        "hour_bucket": F.date_trunc("hour", epoch_to_timestamp("open_time")),
        "close_time_ts": epoch_to_timestamp("close_time"),
        **{f"_{m}": to_number(m) for m in PRICE_MEASURES},
        "_trade_count": to_number("trade_count").cast("long"),
    }
    return rows.withColumns(typed)


def dedupe_klines(typed: DataFrame, key: Sequence[str] = ("symbol", "hour_bucket")) -> DataFrame:
    """One candle per (symbol, hour): among differing lines the one whose
    (source file, raw fields as text) sorts first.

    ``min`` over a struct is a plain aggregate, so repeats collapse inside each
    task before the shuffle.
    """
    order = [F.coalesce(F.col("source_file"), F.lit(""))] if "source_file" in typed.columns else []
    order += [F.col(f) for f in KLINE_FIELDS if f in typed.columns]
    payload = ["close_time_ts"] + [f"_{m}" for m in PRICE_MEASURES] + ["_trade_count"]
    best = F.min(F.struct(*order, *[F.col(c) for c in payload])).alias("_b")
    out = typed.groupBy(*key).agg(best)
    return out.select(
        "hour_bucket", F.col("_b.close_time_ts").alias("close_time_ts"), "symbol",
        *[F.col(f"_b._{m}").alias(m) for m in ("open", "high", "low", "close", "volume",
                                               "quote_volume")],
        F.col("_b._trade_count").alias("trade_count"),
        F.col("_b._taker_buy_base_volume").alias("taker_buy_base_volume"),
        F.col("_b._taker_buy_quote_volume").alias("taker_buy_quote_volume"),
    )


def hourly_candles(raw: DataFrame, symbol: str | None = None) -> DataFrame:
    """Typed, de-duplicated hourly candles from raw kline lines."""
    return dedupe_klines(normalize_klines(raw, symbol))


def month_range_files(symbol: str, interval: str, start_month: str, end_month: str) -> list[str]:
    """Archive CSV names ``SYMBOL-INTERVAL-YYYY-MM.csv`` of an inclusive month range."""
    from chainpulse.sources.files import archive_names

    return [f"{n}.csv" for n in archive_names(symbol, interval, start_month, end_month)]


def backfill_lines(lines: DataFrame, symbol: str, start_month: str, end_month: str,
                   interval: str = "1h") -> DataFrame:
    """Lines of one symbol's monthly archives in an inclusive month range;
    months without an archive simply contribute nothing."""
    wanted = month_range_files(symbol, interval, start_month, end_month)
    return lines.where(F.col("source_file").isin(wanted))


def daily_closes(rows: DataFrame) -> DataFrame:
    """Daily ``(date, symbol, close)`` from kline rows, dated by their open time.

    Consecutive pages may overlap by a day; the close of the page fetched
    last wins for that day.
    """
    typed = normalize_klines(rows)
    typed = typed.withColumn("date", F.to_date(epoch_to_timestamp("open_time")))
    order = F.struct(F.coalesce(F.col("fetched_at"), F.lit(None).cast("timestamp")),
                     F.col("page_id"))
    latest = F.max_by(F.col("_close"), order)
    return typed.groupBy("symbol", "date").agg(latest.alias("close"))
