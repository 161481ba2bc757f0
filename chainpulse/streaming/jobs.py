"""Streaming jobs.

Every job keeps a checkpoint, so a restart resumes where the last committed
micro-batch ended: nothing is lost and nothing is processed twice. Sinks are
idempotent as well (the tick store only appends unseen keys; price buckets and
the message ledger keep a folder for each batch), so a batch replayed after a
failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainpulse.operators import feeds as fd
from chainpulse.operators.ticks import price_buckets
from chainpulse.sinks import TickStore, replace_table
from chainpulse.sinks.ticks import first_per_key
from chainpulse.sources.files import path_exists, stored_or_none
from chainpulse.sources.tables import as_instant


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of a table folder as a stream, be it one file or a folder
    of part files; parts that land later are picked up by later micro-batches.

    The path is given as a pattern because a stream takes a single file only so.
    """
    base = f"{root.rstrip('/')}/{name}"
    reader = spark.readStream.schema(spark.read.parquet(f"{base}.parquet").schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base}.parque[t]")


def read_topic_stream(spark: SparkSession, servers: str, topic: str = "stock_data",
                      starting: str = "earliest") -> DataFrame:
    """The messages of a topic of one partition, as ``ingest_messages`` takes them:
    offset, arrival time and text."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting).load()
            .select(F.col("offset").alias("message_offset"), F.col("timestamp").alias("received_at"),
                    F.col("value").cast("string").alias("payload")))


def _run(writer, trigger_once: bool):
    q = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    if trigger_once:
        q.awaitTermination()
    return q


def frame_ticks(batch: DataFrame, pairs: DataFrame, sectors: DataFrame,
                decoded: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Ticks of one batch of raw frames from all three feeds, with their
    arrival order (frame id, position), and the rejected quote frames.
    ``decoded`` may hold the batch's quotes, if they have been decoded before."""
    crypto = fd.parse_mini_tickers(batch, pairs)
    stocks = fd.parse_trades(batch, sectors)
    quotes, rejected = fd.split_decoded(fd.decode_quotes(batch) if decoded is None else decoded)
    quotes = quotes.withColumn("position", F.lit(0))
    cols = ["frame_id", "position", "symbol", "type", "avg_price", "window_start"]
    ticks = (crypto.select(*cols).unionByName(stocks.select(*cols))
             .unionByName(quotes.select(*cols))
             .where(F.col("symbol").isNotNull() & F.col("window_start").isNotNull()))
    rejected = rejected.join(batch.where(F.col("feed") == "quote_bus"), "frame_id")
    return ticks, rejected


def ingest_ticks(frames: DataFrame, store: TickStore, pairs: DataFrame, sectors: DataFrame,
                 checkpoint: str, quarantine: str, trigger_once: bool = True):
    """Merge the raw feeds into the tick store, micro-batch by micro-batch.

    Lateness is unbounded: the store's key check, not a watermark, decides
    what is new, so a frame arriving hours late still inserts its unseen keys
    and a replayed frame inserts nothing. Rejected quote messages go to
    ``quarantine``. Each micro-batch is read and parsed once.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        decoded = fd.decode_quotes(batch).persist()
        try:
            ticks, rejected = frame_ticks(batch, pairs, sectors, decoded)
            store.insert_new(ticks, order=["frame_id", "position"])
            rejected.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        finally:
            decoded.unpersist()
            batch.unpersist()

    writer = frames.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _run(writer, trigger_once)


LEDGER = (T.StructType().add("message_offset", "long").add("received_at", "timestamp")
          .add("payload", "string").add("outcome", "string"))


def message_outcomes(messages: DataFrame, store: TickStore) -> DataFrame:
    """``messages`` with their ticks and an ``outcome``: 'rejected' if invalid,
    'stored' for the first message of a key that ``store`` lacks, else 'duplicate'.

    Only the first offset of each key is compared with the store, and outcomes go
    back to the messages by offset, so a quote repeated a million times is no
    hot key.
    """
    first = first_per_key(messages.where("valid"), ["message_offset"], payload=["message_offset"])
    fresh = store.unseen(first).select("message_offset", F.lit(True).alias("fresh"))
    outcome = (F.when(~F.col("valid"), "rejected").when(F.col("fresh"), "stored").otherwise("duplicate"))
    return messages.join(fresh, "message_offset", "left").withColumn("outcome", outcome).drop("fresh", "valid")


def ingest_messages(messages: DataFrame, store: TickStore, ledger: str, checkpoint: str,
                    trigger_once: bool = True):
    """Merge a topic of quotes into the tick store and account for every message.

    ``messages`` hold ``message_offset``, ``received_at`` and ``payload`` and come in
    offset order. Outcomes are settled in the ledger before the store changes. A
    micro-batch that is run again after a failure finds them there and only
    repeats the insert, which adds nothing twice; judged anew, its own messages would
    look like duplicates. Rejected messages stay in the ledger with their text.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark, settled = batch.sparkSession, f"{ledger}/batch_id={batch_id}"
        if not path_exists(spark, settled):
            parsed = fd.parse_quotes(batch).persist()
            try:
                replace_table(message_outcomes(parsed, store), settled)
            finally:
                parsed.unpersist()
        store.insert_new(spark.read.parquet(settled).where("outcome = 'stored'"), order=["message_offset"])

    writer = messages.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _run(writer, trigger_once)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """One row per message so far, with its outcome."""
    rows = stored_or_none(spark, ledger, LEDGER)
    return rows.select(LEDGER.names) if rows is not None else spark.createDataFrame([], LEDGER)


def publish_quotes(ticks: DataFrame, sink: str, checkpoint: str, indices: DataFrame | None = None,
                   servers: str | None = None, trigger_once: bool = True):
    """Publish quote-bus messages of a tick stream, without keys.

    With ``servers`` the messages go to topic ``sink``; otherwise ``sink`` is
    a folder of JSON files holding symbol, time and message. With the
    checkpoint the folder gets each row exactly once across restarts; a topic
    gets each row at least once, so its readers must bear repeats.
    """
    encoded = fd.encode_quotes(ticks, indices)
    if servers:
        writer = (encoded.select(F.col("message").alias("value")).writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", servers).option("topic", sink))
    else:
        writer = encoded.writeStream.format("json").option("path", sink)
    return _run(writer.option("checkpointLocation", checkpoint), trigger_once)


def window_metrics(ticks: DataFrame, length: str = "1 hour", every: str = "5 minutes",
                   time_col: str = "window_start") -> DataFrame:
    """Per (window, symbol): count, mean, extremes, latest price (ties to the
    higher price), range and momentum. Windows are aligned to the epoch."""
    priced = ticks.where(F.col("avg_price").isNotNull())
    agg = priced.groupBy(F.window(time_col, length, every).alias("w"), "symbol").agg(
        F.count(F.lit(1)).alias("tick_count"),
        F.avg("avg_price").alias("avg_price"),
        F.max("avg_price").alias("max_price"),
        F.min("avg_price").alias("min_price"),
        F.max_by(F.col("avg_price"), F.struct(F.col(time_col), F.col("avg_price")))
        .alias("latest_price"))
    return agg.select(F.col("w.start").alias("window_start_at"), "symbol",
                      "tick_count", "avg_price", "max_price", "min_price", "latest_price",
                      (F.col("max_price") - F.col("min_price")).alias("price_range"),
                      (F.col("latest_price") - F.col("avg_price")).alias("momentum"))


def closed_windows(ticks: DataFrame, out: str, checkpoint: str, lateness: str, asset_type: str = "crypto",
                   length: str = "1 hour", every: str = "5 minutes", trigger_once: bool = True):
    """Trailing-window symbol metrics, each window written once, as soon as no
    tick less than ``lateness`` late can change it. Later ticks are not counted."""
    rows = as_instant(ticks.where(F.col("type") == asset_type), "window_start")
    metrics = window_metrics(rows.withWatermark("window_start", lateness), length, every)
    writer = metrics.writeStream.outputMode("append").format("parquet").option("path", out)
    return _run(writer.option("checkpointLocation", checkpoint), trigger_once)


def collect_buckets(ticks: DataFrame, out: str, checkpoint: str, every: str = "5 minutes",
                    unique_times: bool = False, trigger_once: bool = True):
    """Keep sums of the priced ticks per symbol and ``every`` of time under ``out``.

    The stream itself holds no state, however late ticks may come: a late one adds
    to its bucket with the micro-batch that brings it. Windows of any length are
    put together when they are read (``read_buckets``, ``sliding_metrics``).
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        price_buckets(batch, every, unique_times).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = as_instant(ticks, "window_start").writeStream.foreachBatch(add)
    return _run(writer.option("checkpointLocation", checkpoint), trigger_once)


def read_buckets(spark: SparkSession, out: str, since: str | None = None, until: str | None = None) -> DataFrame:
    """The buckets from ``since`` up to ``until`` (UTC). A live reader asks for the last hour."""
    buckets = spark.read.parquet(out)
    if since is not None:
        buckets = buckets.where(F.col("bucket_at") >= F.lit(since).cast("timestamp"))
    return buckets if until is None else buckets.where(F.col("bucket_at") < F.lit(until).cast("timestamp"))
