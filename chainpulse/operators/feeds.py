"""Feed payloads to ticks and back: crypto mini-ticker frames, stock trade
frames, quote-bus messages and zoned exchange bars.

Payloads are parsed with ``from_json`` against schemas that declare only the
keys read; keys are matched case-sensitively, so a stock item's ``T`` (item
kind) and ``t`` (trade time) stay apart. Malformed JSON parses to NULL and is
routed to the rejected side instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


MINI_TICKER = T.ArrayType(T.StructType([
    T.StructField("s", T.StringType()),
    T.StructField("c", T.StringType()),
    T.StructField("E", T.LongType()),
]))
TRADE_ITEMS = T.ArrayType(T.StructType([
    T.StructField("T", T.StringType()),
    T.StructField("S", T.StringType()),
    T.StructField("p", T.DoubleType()),
]))
QUOTE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("type", T.StringType()),
])
QUOTE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
JSON_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
TICK_COLUMNS = ["frame_id", "position", "symbol", "type", "avg_price", "window_start"]


def _in_watchlist(items: DataFrame, watchlist: DataFrame | None) -> DataFrame:
    if watchlist is None:
        return items
    return items.join(watchlist.select("symbol"), "symbol", "left_semi")


def _json_array(kind: T.ArrayType) -> Column:
    """The payload as an array, NULL for anything else: ``from_json`` alone
    would read a single object as an array of one."""
    return F.when(F.col("payload").rlike(r"^\s*\["), F.from_json("payload", kind))


def event_times(feed: Column, payload: Column) -> Column:
    """When the prices in a frame were made, as an array of epoch microseconds;
    items without a readable time are left out."""
    def items(fields: str) -> Column:
        return F.when(payload.rlike(r"^\s*\["), F.from_json(payload, f"array<struct<{fields}>>"))

    # Names that differ in case only must be changed before they can be used.
    trades = F.filter(items("T string, t string").cast("array<struct<kind string, made string>>"), lambda x: x["kind"] == "t")
    message = F.when(payload.rlike(r"^\s*\{"), F.from_json(payload, "timestamp string"))
    times = (F.when(feed == "crypto_ws", F.transform(items("E long"), lambda x: x["E"] * 1000))
             .when(feed == "stock_ws", F.transform(trades, lambda x: F.unix_micros(x["made"].try_cast("timestamp"))))
             .when(feed == "quote_bus", F.array(F.unix_micros(
                 F.try_to_timestamp(message["timestamp"], F.lit(QUOTE_TIME_FORMAT))))))
    return F.filter(times, lambda t: t.isNotNull())


def parse_mini_tickers(frames: DataFrame, watchlist: DataFrame | None = None) -> DataFrame:
    """Crypto ticks from mini-ticker frames: one row per array item whose
    symbol is watched, with its 0-based position, the close as price and the
    event time (epoch ms) as ``window_start``."""
    items = (frames.where(F.col("feed") == "crypto_ws")
             .select("frame_id", F.posexplode(_json_array(MINI_TICKER)).alias("position", "item")))
    ticks = items.select(
        "frame_id", "position", F.col("item.s").alias("symbol"), F.lit("crypto").alias("type"),
        F.col("item.c").try_cast("double").alias("avg_price"),
        F.timestamp_millis(F.col("item.E")).alias("window_start"))
    return _in_watchlist(ticks, watchlist).select(*TICK_COLUMNS)


def parse_trades(frames: DataFrame, watchlist: DataFrame | None = None) -> DataFrame:
    """US stock trade ticks from stock feed frames: items whose ``T`` is 't',
    stamped with the frame's arrival time plus the item position in µs so
    that trades of one frame keep distinct keys."""
    items = (frames.where(F.col("feed") == "stock_ws")
             .select("frame_id", "received_at",
                     F.posexplode(_json_array(TRADE_ITEMS)).alias("position", "item"))
             .where(F.col("item.T") == "t"))
    ticks = items.select(
        "frame_id", "position", F.col("item.S").alias("symbol"), F.lit("us_stock").alias("type"),
        F.col("item.p").alias("avg_price"),
        F.timestamp_micros(F.unix_micros("received_at") + F.col("position")).alias("window_start"))
    return _in_watchlist(ticks, watchlist).select(*TICK_COLUMNS)


def _filled(c: Column) -> Column:
    return c.isNotNull() & (F.length(c) > 0)


def parse_quotes(messages: DataFrame) -> DataFrame:
    """``messages`` with the tick that each quote-bus ``payload`` holds and a ``valid`` flag.

    A message is valid when it is a JSON object whose symbol, price,
    timestamp and type are present and non-empty, whose price is a number
    other than 0 (negatives are kept) and whose timestamp parses. Fields of
    rejected rows are NULL.
    """
    msgs = messages.withColumn("q", F.from_json("payload", QUOTE))
    price = F.when(F.col("q.price").rlike(JSON_NUMBER), F.col("q.price").try_cast("double"))
    ts = F.try_to_timestamp(F.col("q.timestamp"), F.lit(QUOTE_TIME_FORMAT))
    valid = (F.col("q").isNotNull() & _filled(F.col("q.symbol")) & _filled(F.col("q.type"))
             & _filled(F.col("q.timestamp")) & price.isNotNull() & (price != 0) & ts.isNotNull())
    valid = F.coalesce(valid, F.lit(False))
    return msgs.withColumns({
        "valid": valid,
        "symbol": F.when(valid, F.col("q.symbol")),
        "type": F.when(valid, F.col("q.type")),
        "avg_price": F.when(valid, price),
        "window_start": F.when(valid, ts)}).drop("q")


def decode_quotes(frames: DataFrame) -> DataFrame:
    """Quote-bus frames to ticks, one row per frame (see ``parse_quotes``)."""
    quotes = frames.where(F.col("feed") == "quote_bus").select("frame_id", "payload")
    return parse_quotes(quotes).drop("payload")


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid ticks, rejected frame ids)."""
    return (decoded.where("valid").drop("valid"),
            decoded.where(~F.col("valid")).select("frame_id"))


def encode_quotes(ticks: DataFrame, indices: DataFrame | None = None) -> DataFrame:
    """Quote-bus JSON for Hong Kong and index ticks with a price: symbol,
    price rounded half-even to 3 places, UTC time to the second, and type
    'index' for symbols in ``indices`` (default: symbols stored as index)."""
    rows = ticks.where(F.col("type").isin("hk_stock", "index") & F.col("avg_price").isNotNull())
    if indices is None:
        indices = ticks.where(F.col("type") == "index").select("symbol").distinct()
    marks = indices.select("symbol").distinct().withColumn("_index", F.lit(True))
    rows = rows.join(marks, "symbol", "left")
    kind = F.when(F.col("_index"), F.lit("index")).otherwise(F.lit("hk_stock"))
    message = F.to_json(F.struct(
        F.col("symbol").alias("symbol"),
        F.bround("avg_price", 3).alias("price"),
        F.date_format("window_start", QUOTE_TIME_FORMAT).alias("timestamp"),
        kind.alias("type")))
    return rows.select("symbol", "window_start", message.alias("message"))


BAR_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"


def bars_to_ticks(bars: DataFrame, minutes: int = 5) -> DataFrame:
    """Zoned exchange bars to US stock ticks: the close as price, the bar
    time as a UTC instant and ``window_end`` ``minutes`` later. Bars without a
    close are skipped."""
    start = F.try_to_timestamp(F.col("bar_time"), F.lit(BAR_TIME_FORMAT))
    return (bars.where(F.col("close").isNotNull())
            .select("symbol", F.lit("us_stock").alias("type"),
                    F.col("close").cast("double").alias("avg_price"),
                    start.alias("window_start"),
                    (start + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end"))
            .where(F.col("window_start").isNotNull()))
