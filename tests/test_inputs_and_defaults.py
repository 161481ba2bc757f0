"""Inputs in their various forms, and what jobs do when a parameter is left out."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from chainpulse.plans.chain import jobs as chain
from chainpulse.plans.common import transactions
from chainpulse.plans.market import jobs as market
from chainpulse.plans.market import stream_jobs
from chainpulse.sources import files
from helpers import assert_same_rows, data_root

STREAM_TABLES = ["price_ticks", "feed_frames", "crypto_pairs", "stock_sectors"]


def _copy_as_folders(spark, root, target, rows=None):
    for name in STREAM_TABLES:
        df = spark.read.parquet(f"{root}/{name}.parquet")
        df = df if rows is None else df.limit(rows)
        df.repartition(3).write.parquet(f"{target}/{name}.parquet")


@pytest.mark.parametrize("job", ["tick_ingest_stream", "quote_publish_stream", "trailing_hour_metrics_stream"])
def test_streams_read_folders_of_part_files(spark, tmp_path, job):
    root = data_root("sf0.001")
    _copy_as_folders(spark, root, tmp_path)
    run = getattr(stream_jobs, job)
    columns = [c for c in run(spark, root).columns if c != "created_at"]
    assert_same_rows(run(spark, str(tmp_path)).select(columns), run(spark, root).select(columns).toPandas())


def test_streams_of_empty_tables_are_empty(spark, tmp_path):
    _copy_as_folders(spark, data_root("sf0.001"), tmp_path, rows=0)
    assert stream_jobs.tick_ingest_stream(spark, str(tmp_path)).count() == 0
    assert stream_jobs.quote_publish_stream(spark, str(tmp_path)).count() == 0
    assert stream_jobs.trailing_hour_metrics_stream(spark, str(tmp_path)).count() == 0


@pytest.fixture
def tick_root(spark, tmp_path):
    """Ticks 0, 30, 59 and 90 minutes before the newest one."""
    newest = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    rows = [("BTCUSDT", "crypto", newest - dt.timedelta(minutes=m), newest, 100.0 + m) for m in (0, 30, 59, 90)]
    spark.createDataFrame(rows, "symbol string, type string, window_start timestamp, window_end timestamp, avg_price double"
                          ).write.parquet(f"{tmp_path}/price_ticks.parquet")
    for name in ("crypto_pairs", "stock_sectors"):
        shutil.copy(os.path.join(data_root("sf0.001"), f"{name}.parquet"), tmp_path)
    return str(tmp_path)


def test_snapshots_look_back_one_hour(spark, tick_root):
    assert market.recent_ticks(spark, tick_root).count() == 3
    assert market.recent_ticks(spark, tick_root, lookback="2 hours").count() == 4


def test_repeated_snapshot_returns_only_its_own_rows(spark, tick_root, tmp_path):
    logs = f"{tmp_path}/logs"
    first = market.crypto_market_snapshot(spark, tick_root, log_dir=logs)
    n = first.count()
    second = market.crypto_market_snapshot(spark, tick_root, log_dir=logs)
    assert second.count() == second.select("log", "key", "metric_type").distinct().count() == n
    assert spark.read.parquet(f"{logs}/symbol_metrics").select("created_at").distinct().count() == 2


def test_mirror_takes_seven_days_from_its_start(spark):
    copied = chain.transaction_mirror(spark, data_root("sf0.001"), start="2024-01-10")
    days = [r[0] for r in copied.select(F.date_format("s3_date", "yyyy-MM-dd")).distinct().collect()]
    assert min(days) >= "2024-01-10" and max(days) <= "2024-01-16"


def test_day_range_applies_each_bound_and_reaches_the_scan(spark):
    root = data_root("sf0.001")
    late = transactions(spark, root, start="2024-03-01")
    assert late.agg(F.min("date")).first()[0] >= "2024-03-01"
    assert "GreaterThanOrEqual(date,2024-03-01)" in late._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(ValueError):
        transactions(spark, root, days=3)


def test_block_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "blocks.csv").write_text(
        "n_tx,height,size,event_time,day,miner,block_hash\n7,800001,1500000,2024-01-02 03:04:05,2024-01-02,someone,ab\n")
    row = files.read_blocks_csv(spark, str(tmp_path / "blocks.csv")).first()
    assert (row.n_tx, row.height, row.day) == (7, 800001, dt.date(2024, 1, 2))


def test_damaged_archive_fails_the_job(spark, tmp_path):
    folder = tmp_path / "BTCUSDT" / "1h"
    folder.mkdir(parents=True)
    (folder / "BTCUSDT-1h-2024-01.zip").write_bytes(b"deliberately damaged for this test")
    with pytest.raises(Exception, match="BadZipFile"):
        files.read_kline_archives(spark, str(tmp_path), "BTCUSDT", "1h", "2024-01", "2024-01").collect()
