"""Round trips through the file readers and writers: date-partitioned
transactions, chain layout, stage checks, the block CSV, kline CSVs and
monthly ZIP archives, CSV exports."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from chainpulse.operators import candles as cdl
from chainpulse.plans.chain import jobs as chain
from chainpulse.schemas import KLINE_FIELDS
from chainpulse.sinks import export_csv, write_partitions
from chainpulse.sources import files
from helpers import assert_same_rows, data_root


def _tx(spark):
    return spark.read.parquet(f"{data_root('sf0.01')}/btc_tx.parquet")


def test_read_date_range_reads_only_named_days(spark, tmp_path):
    tx = _tx(spark).drop("outputs")
    base = str(tmp_path / "landed")
    tx.write.partitionBy("date").parquet(base)
    got = files.read_date_range(spark, base, "2024-01-03", 4)
    expected = tx.where(F.col("date").between("2024-01-03", "2024-01-06"))
    assert got.count() == expected.count() > 0
    assert sorted(r[0] for r in got.select("date").distinct().collect()) == \
        [dt.date(2024, 1, d) for d in range(3, 7)]
    with pytest.raises(Exception):
        files.read_date_range(spark, base, "2030-01-01", 2).count()


def test_mirror_replaces_only_written_days(spark, tmp_path):
    tx = _tx(spark)
    dst = str(tmp_path / "mirror")
    chain.mirror_transactions(tx, dst, "btc", "2024-01-01", 5)
    chain.mirror_transactions(tx, dst, "btc", "2024-01-04", 3)
    got = files.read_chain(spark, dst, "btc")
    expected = tx.where(F.to_date("date").between("2024-01-01", "2024-01-06"))
    assert got.count() == expected.count()
    days = {r[0] for r in got.select("s3_date").distinct().collect()}
    assert days == {dt.date(2024, 1, d) for d in range(1, 7)}


def test_stage_requires_columns(spark, tmp_path):
    path = str(tmp_path / "stage")
    spark.range(3).withColumn("tx_count", F.lit(1)).write.parquet(path)
    assert files.read_stage(spark, path, ["tx_count"]).count() == 3
    with pytest.raises(ValueError):
        files.read_stage(spark, path, ["tx_count", "is_anomaly"])


def test_block_csv_round_trip(spark, tmp_path):
    blocks = spark.read.parquet(f"{data_root('sf0.01')}/btc_blocks.parquet")
    path = str(tmp_path / "blocks_csv")
    (blocks.withColumn("event_time", F.date_format("event_time", "yyyy-MM-dd HH:mm:ss"))
     .write.option("header", True).csv(path))
    got = files.read_blocks_csv(spark, path)
    assert dict(got.dtypes)["n_tx"] == "bigint" and dict(got.dtypes)["day"] == "date"
    assert_same_rows(got, blocks.select(*got.columns).toPandas(), ["height", "block_hash"])


def _lines(spark):
    return spark.read.parquet(f"{data_root('sf0.01')}/kline_rows.parquet")


def test_kline_csv_round_trip(spark, tmp_path):
    lines = _lines(spark).where(F.col("source_file") == "BTCUSDT-1h-2024-01.csv")
    path = str(tmp_path / "csv")
    lines.select(*KLINE_FIELDS).coalesce(1).write.csv(path)
    read = files.read_kline_csv(spark, path).withColumn("symbol", F.lit("BTCUSDT"))
    got = cdl.hourly_candles(read.drop("source_file"))
    expected = cdl.hourly_candles(lines.drop("source_file")).toPandas()
    assert_same_rows(got, expected, ["hour_bucket"])


def test_kline_archives_match_landed_lines(spark, tmp_path):
    lines = _lines(spark).where(F.col("symbol") == "BTCUSDT")
    root = tmp_path / "archives"
    folder = root / "BTCUSDT" / "1h"
    folder.mkdir(parents=True)
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.source_file, []).append(",".join(r[f] for f in KLINE_FIELDS))
    for name, rows in by_file.items():
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            z.writestr(name, "\n".join(rows) + "\n")
        (folder / name.replace(".csv", ".zip")).write_bytes(buf.getvalue())
    (folder / "BTCUSDT-1h-2023-12.zip").write_bytes(_empty_zip())
    raw = files.read_kline_archives(spark, str(root), "BTCUSDT", "1h", "2023-12", "2024-03")
    got = cdl.hourly_candles(raw, "BTCUSDT")
    expected = cdl.hourly_candles(lines, "BTCUSDT").toPandas()
    assert_same_rows(got, expected, ["hour_bucket"])


def _empty_zip() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("readme.txt", "no candles in this archive")
    return buf.getvalue()


def test_export_csv_single_sorted_file(spark, tmp_path):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    path = tmp_path / "out"
    export_csv(df, str(path), order_by=["k"])
    parts = list(path.glob("part-*.csv"))
    assert len(parts) == 1
    assert parts[0].read_text().splitlines() == ["k,v", "1,a", "2,b", "3,c"]


def test_partition_overwrite_is_dynamic(spark, tmp_path):
    dst = str(tmp_path / "p")
    a = spark.createDataFrame([(1, "x"), (2, "y")], "v int, part string")
    write_partitions(a, dst, ["part"])
    write_partitions(spark.createDataFrame([(9, "y")], "v int, part string"), dst, ["part"])
    got = sorted(tuple(r) for r in spark.read.parquet(dst).collect())
    assert got == [(1, "x"), (9, "y")]


def test_the_later_of_overlapping_pages_in_a_file_wins(spark, tmp_path):
    # Made-up pages that disagree about one day; the last line is right.
    page = '[[1704067200000,"1","2","1","{}","5",1704153599999,"5",3,"1","1","0"]]'
    (tmp_path / "pages.txt").write_text("\n".join(page.format(close) for close in (10, 30, 20)) + "\n")
    pages = files.read_kline_pages(spark, str(tmp_path), "BTCUSDT")
    assert [r.close for r in cdl.daily_closes(files.kline_page_rows(pages)).collect()] == [20.0]


def test_kline_pages_from_text_files(spark, tmp_path):
    pages = spark.read.parquet(f"{data_root('sf0.01')}/kline_pages.parquet")
    btc = pages.where(F.col("symbol") == "BTCUSDT")
    path = str(tmp_path / "pages")
    btc.select("body").write.text(path)
    read = files.read_kline_pages(spark, path, "BTCUSDT")
    got = files.kline_page_rows(read).select("open_time", "close")
    expected = files.kline_page_rows(btc).select("open_time", "close")
    assert sorted(got.collect()) == sorted(expected.collect())
