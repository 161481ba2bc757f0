"""Candles and the hourly risk dataset against their reference SQL."""

from __future__ import annotations

import pytest
from chainpulse.plans.hourly import dataset_jobs as jobs
from helpers import data_root

CASES = [
    ("hourly_candles_load", ["symbol", "hour_bucket"]),
    ("kline_archive_backfill", ["hour_bucket"]),
    ("hourly_market_join", ["hour_bucket"]),
    ("hourly_market_features", ["hour_bucket"]),
    ("forward_labels", ["hour_bucket"]),
    ("spike_threshold_exact", None),
    ("hourly_risk_dataset", ["hour_bucket"]),
    ("realized_volatility_forward", ["hour_bucket"]),
    ("chronological_split", ["hour_bucket"]),
    ("training_rows", ["hour_bucket"]),
    ("series_profile", None),
    ("chain_anomaly_market_moves", None),
    ("symbol_hourly_returns", ["symbol", "hour_bucket"]),
]


def test_approx_threshold_is_close_in_rank(spark):
    root = data_root("sf0.01")
    labelled = jobs.labelled_series(spark, root)
    values = sorted(r[0] for r in labelled.select("next_24h_abs_return").collect()
                    if r[0] is not None)
    approx = jobs.spike_threshold_approx(spark, root).first()[0]
    n = len(values)
    rank = values.index(approx) + 1
    import math
    assert abs(rank - math.ceil(0.75 * n)) <= max(1, 0.001 * n) + 1


def test_kline_page_returns_brute_force(spark):
    import datetime as dt
    import json as js

    import pandas as pd

    root = data_root("sf0.01")
    pages = pd.read_parquet(f"{root}/kline_pages.parquet")
    best = {}
    for page_id, symbol, fetched, body in pages[["page_id", "symbol", "fetched_at",
                                                  "body"]].itertuples(index=False):
        try:
            rows = js.loads(body)
        except ValueError:
            continue
        for k in rows:
            day = dt.datetime.fromtimestamp(int(k[0]) // 1000, dt.timezone.utc).date()
            key = (symbol, day)
            rank = (fetched, page_id)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, float(k[4]))
    expected = {}
    for symbol in {s for s, _ in best}:
        days = sorted(d for s, d in best if s == symbol)
        closes = [best[(symbol, d)][1] for d in days]
        rets = [None] + [(c - p) / p for p, c in zip(closes, closes[1:])]
        for i, d in enumerate(days):
            expected[(symbol, d)] = (closes[i], rets[i], rets[i + 1] if i + 1 < len(days) else None)
    got = jobs.kline_page_daily_returns(spark, root).collect()
    assert len(got) == len(expected)
    for r in got:
        close, ret, nxt = expected[(r.symbol, r.date)]
        assert r.close == close
        assert (r.daily_return is None) == (ret is None)
        if ret is not None:
            assert abs(r.daily_return - ret) < 1e-12
        assert (r.next_daily_return is None) == (nxt is None)


def test_unknown_future_can_stay_null(spark):
    from chainpulse.operators import dataset as ds

    rows = [(i, 100.0 + i) for i in range(30)]
    df = spark.createDataFrame(rows, "hour_bucket long, market_close double")
    kept = ds.forward_labels(df).orderBy("hour_bucket").collect()
    nulls = ds.forward_labels(df, unknown_as_null=True).orderBy("hour_bucket").collect()
    assert [r.next_24h_direction for r in kept[-6:]] == [0.0] * 6
    assert [r.next_24h_direction for r in nulls[-6:]] == [None] * 6
    assert [r.next_24h_direction for r in nulls[:6]] == [1.0] * 6
