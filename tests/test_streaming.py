"""Streaming jobs: equal to their batch form, across several micro-batches and
a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chainpulse.operators.ticks import sliding_metrics
from chainpulse.plans.market import stream_jobs as jobs
from chainpulse.schemas import TICK_SCHEMA
from chainpulse.sinks import TickStore
from chainpulse.streaming import jobs as stream
from helpers import assert_same_rows, data_root


def _land_in_parts(table, folder, order, cuts):
    """Write a table as files that land one after the other, cut at values of ``order``."""
    path = f"{folder}/feed_frames.parquet"
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = table if low is None else table.where(F.col(order) >= low)
        (part if high is None else part.where(F.col(order) < high)).coalesce(1).write.mode("append").parquet(path)
    return path


def test_restart_adds_nothing(spark, tmp_path):
    root = data_root("sf0.001")
    work = str(tmp_path / "ingest")
    first = jobs.tick_ingest_stream(spark, root, work).count()
    second = jobs.tick_ingest_stream(spark, root, work).count()
    assert first == second


def test_several_micro_batches_equal_one(spark, tmp_path):
    root = data_root("sf0.01")
    frames = spark.read.parquet(f"{root}/feed_frames.parquet")
    # Land the frames as three files, in frame order, to force three micro-batches.
    landed = _land_in_parts(frames, tmp_path, "frame_id", [500, 1000])
    pairs = spark.read.parquet(f"{root}/crypto_pairs.parquet")
    sectors = spark.read.parquet(f"{root}/stock_sectors.parquet")
    base = jobs.ticks(spark, root)

    store = TickStore(spark, str(tmp_path / "store_many"), base=base)
    src = stream.read_table_stream(spark, str(tmp_path), "feed_frames", max_files_per_trigger=1)
    stream.ingest_ticks(src, store, pairs, sectors, str(tmp_path / "ck_many"),
                        str(tmp_path / "q_many"))
    many = store.read()

    one = TickStore(spark, str(tmp_path / "store_one"), base=base)
    single = spark.read.parquet(landed)
    ticks, _ = stream.frame_ticks(single, pairs, sectors)
    one.insert_new(ticks, order=["frame_id", "position"])
    expected = one.read().toPandas()
    assert_same_rows(many, expected, ["symbol", "type", "window_start"])


def test_trailing_metrics_restart_repeats_nothing(spark, tmp_path):
    root = data_root("sf0.001")
    work = str(tmp_path / "trailing")
    first = jobs.trailing_hour_metrics_stream(spark, root, work).toPandas()
    again = jobs.trailing_hour_metrics_stream(spark, root, work)
    assert_same_rows(again, first, ["window_start_at", "symbol"], rel=0, abs_tol=0)


def test_watermarked_windows_equal_batch_on_closed_windows(spark, tmp_path):
    root = data_root("sf0.001")
    source = stream.read_table_stream(spark, root, "price_ticks")
    out = str(tmp_path / "closed")
    stream.closed_windows(source, out, str(tmp_path / "ck"), "0 seconds")
    batch = stream.window_metrics(
        jobs.ticks(spark, root).where(F.col("type") == "crypto")).toPandas()
    closed = spark.read.parquet(out)
    got = {(r.window_start_at, r.symbol) for r in closed.collect()}
    # Append mode withholds windows still open under the watermark; every
    # window it has emitted must equal the batch result.
    expected = batch.set_index(["window_start_at", "symbol"])
    for r in closed.collect():
        row = expected.loc[(r.window_start_at, r.symbol)]
        assert row["tick_count"] == r.tick_count
        assert abs(row["avg_price"] - r.avg_price) < 1e-9
    assert 0 < len(got) <= len(batch)


def _quote(symbol, price, second, kind="index"):
    return json.dumps({"symbol": symbol, "price": price, "timestamp": f"2024-01-05 00:00:{second:02}", "type": kind})


@pytest.fixture
def messages(spark):
    # Made-up messages: repeats in one batch and in a later one, a stored key, a price as text and rejected ones.
    payloads = [_quote("^A", 1.5, 1), _quote("^A", 2.5, 1), "{broken", _quote("^A", "7.25", 2), _quote("^OLD", 3.0, 0),
                _quote("^A", 9.0, 2), _quote(" ^A", 1.0, 2), _quote("^A", 0, 5), _quote("^B", -1.0, 3), _quote("^A", 4.0, 1)]
    at = dt.datetime(2024, 1, 5, 0, 1)
    return spark.createDataFrame([(i, at, p) for i, p in enumerate(payloads)],
                                 "message_offset long, received_at timestamp, payload string")


OUTCOMES = ["stored", "duplicate", "rejected", "stored", "duplicate", "duplicate", "stored", "rejected", "stored", "duplicate"]


def _ingest(spark, messages, folder, cuts, store):
    _land_in_parts(messages, folder, "message_offset", cuts)
    source = stream.read_table_stream(spark, str(folder), "feed_frames", max_files_per_trigger=1)
    stream.ingest_messages(source, store, f"{folder}/ledger", f"{folder}/checkpoint")
    return [r.outcome for r in stream.read_ledger(spark, f"{folder}/ledger").orderBy("message_offset").collect()]


def _store(spark, folder):
    old = spark.createDataFrame([("^OLD", "index", 1.0, dt.datetime(2024, 1, 5), None)], TICK_SCHEMA)
    return TickStore(spark, f"{folder}/store", base=old)


@pytest.mark.parametrize("cuts", [[], [5], [1, 2, 3, 5, 9]])
def test_every_message_is_accounted_for_however_batches_are_cut(spark, messages, tmp_path, cuts):
    store = _store(spark, tmp_path)
    assert _ingest(spark, messages, tmp_path, cuts, store) == OUTCOMES
    prices = {(r.symbol, r.window_start.second): r.avg_price for r in store.read().collect()}
    assert prices == {("^OLD", 0): 1.0, ("^A", 1): 1.5, ("^A", 2): 7.25, (" ^A", 2): 1.0, ("^B", 3): -1.0}


def test_a_batch_that_failed_after_its_insert_keeps_its_outcomes(spark, messages, tmp_path):
    store = _store(spark, tmp_path)
    insert = store.insert_new

    def insert_and_fail(*args, **kwargs):
        insert(*args, **kwargs)
        raise OSError("made-up loss of the driver")
    store.insert_new = insert_and_fail
    with pytest.raises(Exception, match="made-up loss"):
        _ingest(spark, messages, tmp_path, [], store)
    store.insert_new = insert
    source = stream.read_table_stream(spark, str(tmp_path), "feed_frames")
    stream.ingest_messages(source, store, f"{tmp_path}/ledger", f"{tmp_path}/checkpoint")
    ledger = stream.read_ledger(spark, f"{tmp_path}/ledger").orderBy("message_offset").collect()
    assert [r.outcome for r in ledger] == OUTCOMES and store.read().count() == 5
    assert ledger[2].payload == "{broken"


def test_late_ticks_count_in_every_window_they_lie_in(spark, tmp_path):
    ticks = jobs.ticks(spark, data_root("sf0.001"))
    table = ticks.withColumn("n", F.pmod(F.xxhash64("symbol", "window_start"), F.lit(3))).persist()
    _land_in_parts(table, tmp_path, "n", [1, 2])
    source = stream.read_table_stream(spark, str(tmp_path), "feed_frames", max_files_per_trigger=1)
    stream.collect_buckets(source, f"{tmp_path}/buckets", f"{tmp_path}/checkpoint")
    crypto = sliding_metrics(stream.read_buckets(spark, f"{tmp_path}/buckets")).where("type = 'crypto'")
    expected = stream.window_metrics(ticks.where("type = 'crypto'")).toPandas()
    assert_same_rows(crypto, expected, ["window_start_at", "symbol"])
    last = expected.window_start_at.max()
    hour = stream.read_buckets(spark, f"{tmp_path}/buckets", since=str(last), until=str(last + dt.timedelta(hours=1)))
    live = sliding_metrics(hour).where((F.col("type") == "crypto") & (F.col("window_start_at") == F.lit(str(last)).cast("timestamp")))
    assert_same_rows(live, expected[expected.window_start_at == last], ["symbol"])


def test_frames_read_twice_leave_the_snapshots_alone(spark, tmp_path):
    root = data_root("sf0.001")
    first = jobs.live_market_end_to_end(spark, root, work=f"{tmp_path}/live")
    rows = first.toPandas()
    again = jobs.live_market_end_to_end(spark, root, work=f"{tmp_path}/live")
    assert_same_rows(again, rows, ["asset_type", "log", "key", "metric_type"])
    assert set(rows.asset_type) == {"crypto", "us_stock"} and set(rows.log) == {"symbol", "group"}
