"""Properties: partitioning and row order change nothing, future rows never
alter features, series never mix, and worked cases of the daily features."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainpulse.operators import chain as ops
from chainpulse.operators import timeseries as ts
from helpers import assert_same_rows, data_root


def _tx(spark):
    return spark.read.parquet(f"{data_root('sf0.01')}/btc_tx.parquet")


def test_repartitioning_changes_nothing(spark):
    tx = _tx(spark)
    base = ts.hourly_features(ops.hourly_summary(tx)).toPandas()
    shuffled = tx.repartition(13, "hash").sortWithinPartitions(F.rand(5))
    again = ts.hourly_features(ops.hourly_summary(shuffled))
    assert_same_rows(again, base, ["hour_bucket"], rel=0, abs_tol=0)


def test_future_rows_never_alter_features(spark):
    tx = _tx(spark)
    cut = dt.datetime(2024, 2, 15)
    full = ts.hourly_features(ops.hourly_summary(tx)).where(F.col("hour_bucket") < cut)
    early = ts.hourly_features(ops.hourly_summary(tx.where(F.col("block_timestamp") < cut)))
    assert_same_rows(early, full.toPandas(), ["hour_bucket"], rel=1e-12, abs_tol=1e-12)


def test_series_do_not_mix(spark):
    rows = [(s, d, float(v)) for s, base in (("a", 10), ("b", 1000))
            for d, v in enumerate(range(base, base + 12))]
    df = spark.createDataFrame(rows, "sym string, date long, v double")
    both = ts.rolling_stats(df, "v", (3,), (3,), "date", by=["sym"]).toPandas()
    only_a = ts.rolling_stats(df.where("sym = 'a'"), "v", (3,), (3,), "date",
                              by=["sym"]).toPandas()
    assert_same_rows(spark.createDataFrame(both[both.sym == "a"]), only_a, ["date"])


def _daily(spark, counts):
    start = dt.date(2024, 1, 1)
    rows = [(start + dt.timedelta(days=i), c, 1.0, 1.0) for i, c in enumerate(counts)]
    return spark.createDataFrame(rows, "date date, tx_count long, total_fee double, "
                                       "total_input_value double")


def test_daily_spike_worked_case(spark):
    last = ts.daily_features(_daily(spark, [100] * 6 + [200])).orderBy("date").collect()[-1]
    assert last.tx_count_7d_avg == pytest.approx(114.29)
    assert last.tx_count_7d_std == pytest.approx(37.80)
    assert last.tx_count_vs_7d_avg_ratio == pytest.approx(1.7499)
    assert last.tx_count_7d_zscore == pytest.approx(2.27)
    assert last.tx_count_daily_change_pct == pytest.approx(100.0)
    assert last.is_high_spike and last.is_anomaly


def test_daily_drop_worked_case(spark):
    last = ts.daily_features(_daily(spark, [100] * 6 + [50])).orderBy("date").collect()[-1]
    assert last.tx_count_vs_7d_avg_ratio == pytest.approx(0.5384)
    assert last.tx_count_7d_zscore == pytest.approx(-2.27)
    assert last.is_low_drop and last.is_anomaly
    basic = ts.daily_features_basic(_daily(spark, [100] * 6 + [50])).orderBy("date").collect()
    assert basic[-1].is_anomaly is False


def test_constant_series_has_no_anomaly(spark):
    rows = ts.daily_features(_daily(spark, [5] * 4)).collect()
    assert all(r.tx_count_7d_zscore is None and not r.is_anomaly for r in rows)
    hourly = spark.createDataFrame([(i, 5, 1.0, 1.0) for i in range(4)],
                                   "hour_bucket long, tx_count long, total_fee double, "
                                   "total_input_value double")
    flags = ts.hourly_features(hourly).collect()
    assert all(r.tx_count_24h_zscore == 0.0 and r.is_anomaly is False for r in flags)


def test_percent_change_of_zero_is_null(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 5.0)], "date long, v double")
    out = ts.lag_changes(df, "v", (1,), "date").orderBy("date").collect()
    assert out[1].change_1 == 5.0 and out[1].pct_change_1 is None


def test_realized_volatility_worked_case(spark):
    df = spark.createDataFrame([(i, 0.01) for i in range(30)], "hour_bucket long, r double")
    out = ts.realized_volatility(df, "r").orderBy("hour_bucket").collect()
    assert [round(x.realized_volatility_24h, 6) for x in out[:6]] == [0.04899] * 6
    assert all(x.realized_volatility_24h is None for x in out[6:])


def test_chronological_split_worked_case(spark):
    df = spark.range(11).withColumnRenamed("id", "hour_bucket")
    parts = {r.hour_bucket: r.split for r in ts.chronological_split(df).collect()}
    assert [parts[i] for i in range(11)] == ["train"] * 8 + ["test"] * 3
    gapped = ts.chronological_split(df, gap=2).collect()
    assert len(gapped) == 9
