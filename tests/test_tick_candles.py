"""Stored ticks against candles, and the day ranges of the tick store."""

from __future__ import annotations

import datetime as dt

from chainpulse.plans.common import ticks
from chainpulse.plans.hourly.dataset_jobs import candles
from chainpulse.plans.market import jobs
from chainpulse.sinks import TickStore
from helpers import data_root


def test_reconciliation_matches_brute_force(spark):
    root = data_root("sf0.01")
    bars = {(r.symbol, r.hour_bucket): (r.low, r.high) for r in candles(spark, root).collect()}
    symbols = {s for s, _ in bars}
    prices: dict[tuple, list] = {key: [] for key in bars}
    for r in ticks(spark, root).collect():
        if r.type == "crypto" and r.avg_price is not None and r.symbol in symbols:
            hour = r.window_start.replace(minute=0, second=0, microsecond=0)
            prices.setdefault((r.symbol, hour), []).append(r.avg_price)
    expected = set()
    for key, held in prices.items():
        low, high = bars.get(key, (None, None))
        outside = None if low is None or high is None else sum(not low <= p <= high for p in held)
        expected.add((*key, key in bars, len(held), min(held, default=None), max(held, default=None), low, high, outside))
    assert {tuple(r) for r in jobs.tick_candle_reconciliation(spark, root).collect()} == expected


def test_store_reads_only_the_days_asked_for(spark, tmp_path):
    first = dt.datetime(2024, 1, 1, 23, 59)
    rows = [("A", "crypto", 1.0, first + dt.timedelta(days=k)) for k in range(200)]
    base = spark.createDataFrame(rows, "symbol string, type string, avg_price double, window_start timestamp")
    days = [(first + dt.timedelta(days=k)).date() for k in range(200) if k % 5]
    found = TickStore(spark, str(tmp_path / "store"), base)._rows_on(days)
    assert sorted(r.window_start.date() for r in found.collect()) == days
