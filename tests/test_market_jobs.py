"""Market jobs against their reference SQL, plus worked cases of the tick
operators on small rows built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from chainpulse.operators import feeds as fd
from chainpulse.operators import ticks as tk
from chainpulse.plans import reference_sql
from chainpulse.plans.market import jobs
from helpers import assert_same_rows, data_root, duckdb_result

CASES = [
    ("recent_ticks", ["symbol", "type", "window_start"]),
    ("split_symbol", ["symbol"]),
    ("enrich_crypto_ticks", ["symbol", "window_start"]),
    ("enrich_stock_ticks", ["symbol", "window_start"]),
    ("symbol_price_metrics", ["symbol"]),
    ("snapshot_metric_rows", ["symbol", "metric_type"]),
    ("crypto_group_metrics", ["group_key", "metric_type"]),
    ("sector_metrics", ["group_key", "metric_type"]),
    ("tick_quality_counts", None),
    ("top_movers", ["rank"]),
    ("top_volatile", ["rank"]),
    ("crypto_market_snapshot", ["log", "key", "metric_type"]),
    ("stock_market_snapshot", ["log", "key", "metric_type"]),
    ("crypto_daily_prices", ["price_date", "symbol", "type"]),
    ("daily_metric_max", ["market_date"]),
    ("mini_ticker_parse", ["frame_id", "position"]),
    ("trade_frame_parse", ["frame_id", "position"]),
    ("quote_message_decode", ["frame_id"]),
    ("tick_merge_first_wins", ["symbol", "type", "window_start"]),
    ("stock_bar_backfill", ["symbol", "type", "window_start"]),
]


def test_quote_messages_match_as_json(spark):
    root = data_root("sf0.01")
    got = {(r.symbol, r.window_start): json.loads(r.message)
           for r in jobs.quote_encode(spark, root).collect()}
    exp_df = duckdb_result(reference_sql()["quote_encode"], root)
    assert len(got) == len(exp_df)
    for sym, ts, msg in exp_df[["symbol", "window_start", "message"]].itertuples(index=False):
        assert got[(sym, ts.to_pydatetime())] == json.loads(msg)


T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def _ticks(spark, rows):
    return spark.createDataFrame(
        [(s, t, p, T0 + dt.timedelta(minutes=m), None) for s, t, p, m in rows],
        "symbol string, type string, avg_price double, window_start timestamp, "
        "window_end timestamp")


def test_symbol_metrics_worked_case(spark):
    ticks = _ticks(spark, [("X", "crypto", p, i) for i, p in enumerate([10.0, 14.0, 9.0, 12.0])]
                   + [("X", "crypto", None, 9)])
    m = tk.symbol_metrics(ticks).first()
    assert (m.avg_price, m.latest_price, m.price_range, m.momentum) == (11.25, 12.0, 5.0, 0.75)


def test_latest_price_tie_takes_higher(spark):
    ticks = _ticks(spark, [("X", "crypto", 5.0, 1), ("X", "crypto", 7.0, 1)])
    assert tk.symbol_metrics(ticks).first().latest_price == 7.0


def test_group_means_are_tick_and_symbol_weighted(spark):
    pairs = spark.createDataFrame([("BTCUSDT", "BTC", "USDT", "major"),
                                   ("ETHUSDT", "ETH", "USDT", "major")],
                                  "symbol string, base string, quote string, category string")
    ticks = _ticks(spark, [("BTCUSDT", "crypto", p, i)
                           for i, p in enumerate([10.0, 14.0, 9.0, 12.0])]
                   + [("ETHUSDT", "crypto", 100.0, 1)])
    rows = {(r.group_key, r.metric_type): r.metric_value
            for r in tk.crypto_group_metrics(tk.enrich_crypto(ticks, pairs)).collect()}
    assert rows[("major", "avg_price_by_category")] == pytest.approx(29.0)
    assert rows[("major", "avg_momentum_by_category")] == pytest.approx(0.375)
    assert rows[("USDT", "symbol_count_by_quote")] == 2.0


def test_split_symbol_fallbacks(spark):
    pairs = spark.createDataFrame([], "symbol string, base string, quote string, category string")
    ticks = _ticks(spark, [(s, "crypto", 1.0, 0) for s in ("BTCUSDT", "LTCUSDT", "ETHBTC", "FOO",
                                                            "USDT")])
    got = {r.symbol: (r.base, r.quote, r.category)
           for r in tk.enrich_crypto(ticks, pairs).collect()}
    assert got["LTCUSDT"] == ("LTC", "USDT", "other")
    assert got["ETHBTC"] == ("ETH", "BTC", "other")
    assert got["FOO"] == ("FOO", "UNKNOWN", "unknown")
    assert got["USDT"] == ("", "USDT", "other")


def test_quality_counts_worked_case(spark):
    pairs = spark.createDataFrame([("BTCUSDT", "BTC", "USDT", "major")],
                                  "symbol string, base string, quote string, category string")
    ticks = _ticks(spark, [("BTCUSDT", "crypto", 1.0, 0), ("NEWUSDT", "crypto", 2.0, 0),
                           ("NEWUSDT", "crypto", None, 1)])
    q = tk.tick_quality(ticks, pairs).first()
    assert (q.scanned, q.bad_price, q.missing_metadata, q.kept) == (3, 1, 1, 2)


def test_quote_decode_worked_cases(spark):
    # Messages made up for the test: a zero price, a negative price, an empty
    # symbol and a cut-off payload.
    payloads = [
        '{"symbol":"0001.HK","price":0,"timestamp":"2024-01-01 00:00:00","type":"hk_stock"}',
        '{"symbol":"0001.HK","price":-1,"timestamp":"2024-01-01 00:00:00","type":"hk_stock"}',
        '{"symbol":"","price":1.5,"timestamp":"2024-01-01 00:00:00","type":"hk_stock"}',
        '{"symbol":"0001.HK","pri',
    ]
    frames = spark.createDataFrame([(i, "quote_bus", T0, p) for i, p in enumerate(payloads)],
                                   "frame_id long, feed string, received_at timestamp, "
                                   "payload string")
    got = {r.frame_id: r.valid for r in fd.decode_quotes(frames).collect()}
    assert got == {0: False, 1: True, 2: False, 3: False}


def test_replaying_a_batch_inserts_nothing(spark, tmp_path):
    from chainpulse.sinks import TickStore

    base = _ticks(spark, [("A", "crypto", 1.0, 0)])
    batch = _ticks(spark, [("A", "crypto", 9.0, 0), ("B", "crypto", 2.0, 0),
                           ("B", "crypto", 3.0, 0)])
    store = TickStore(spark, str(tmp_path / "store"), base=base)
    store.insert_new(batch)
    first = sorted((r.symbol, r.avg_price) for r in store.read().collect())
    store.insert_new(batch)
    again = sorted((r.symbol, r.avg_price) for r in store.read().collect())
    assert first == again == [("A", 1.0), ("B", 2.0)]


def test_unique_time_path_matches_the_tie_aware_one(spark):
    ticks = jobs.ticks(spark, data_root("sf0.01")).where("type = 'crypto'")
    fast = tk.symbol_metrics(ticks, unique_times=True).toPandas()
    assert_same_rows(tk.symbol_metrics(ticks), fast, ["symbol"], rel=0, abs_tol=0)
