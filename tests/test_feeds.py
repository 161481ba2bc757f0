"""Worked cases of the feed payload operators on frames built here."""

from __future__ import annotations

import datetime as dt

from chainpulse.operators import feeds as fd

T0 = dt.datetime(2024, 3, 8, 15, 0, 0)


def _frames(spark, rows):
    return spark.createDataFrame(rows, "frame_id long, feed string, received_at timestamp, "
                                       "payload string")


def test_trade_items_are_matched_case_sensitively(spark):
    # A made-up stock frame: a quote, a trade, a control item and an unwatched trade.
    payload = ('[{"T":"q","S":"AAA","bp":1.0,"t":"2024-03-08T15:00:00Z"},'
               '{"T":"t","S":"AAA","p":10.5,"t":"2024-03-08T15:00:00Z"},'
               '{"T":"success","msg":"authenticated"},'
               '{"T":"t","S":"ZZZ","p":3.0,"t":"2024-03-08T15:00:00Z"}]')
    frames = _frames(spark, [(7, "stock_ws", T0, payload)])
    watch = spark.createDataFrame([("AAA",)], "symbol string")
    rows = fd.parse_trades(frames, watch).collect()
    assert [(r.position, r.symbol, r.avg_price) for r in rows] == [(1, "AAA", 10.5)]
    assert rows[0].window_start == T0 + dt.timedelta(microseconds=1)


def test_mini_tickers_keep_positions_and_event_time(spark):
    # A made-up mini-ticker frame with one unwatched pair and one broken frame.
    payload = ('[{"e":"24hrMiniTicker","E":1709910000000,"s":"BTCUSDT","c":"68000.5"},'
               '{"e":"24hrMiniTicker","E":1709910000000,"s":"NOPE","c":"1"}]')
    frames = _frames(spark, [(1, "crypto_ws", T0, payload), (2, "crypto_ws", T0, '[{"s":')])
    watch = spark.createDataFrame([("BTCUSDT",)], "symbol string")
    rows = fd.parse_mini_tickers(frames, watch).collect()
    assert [(r.frame_id, r.position, r.symbol, r.avg_price) for r in rows] == \
        [(1, 0, "BTCUSDT", 68000.5)]
    assert rows[0].window_start == dt.datetime(2024, 3, 8, 15, 0, 0)


def test_payloads_that_are_no_array_give_no_ticks(spark):
    # Made-up frames that hold one bare object, and one array behind a blank.
    ticker, trade = '{"E":1709910000000,"s":"BTCUSDT","c":"1"}', '{"T":"t","S":"AAA","p":1.0}'
    frames = _frames(spark, [(1, "crypto_ws", T0, ticker), (2, "crypto_ws", T0, f" [{ticker}]"),
                             (3, "stock_ws", T0, trade), (4, "stock_ws", T0, f"[{trade}]")])
    assert [r.frame_id for r in fd.parse_mini_tickers(frames).collect()] == [2]
    assert [r.frame_id for r in fd.parse_trades(frames).collect()] == [4]


def test_bars_follow_the_daylight_saving_offset(spark):
    bars = spark.createDataFrame(
        [("AAA", "2024-03-08 09:30:00-05:00", 1.0), ("AAA", "2024-03-11 09:30:00-04:00", 2.0),
         ("AAA", "2024-03-11 09:35:00-04:00", None)],
        "symbol string, bar_time string, close double")
    rows = sorted(fd.bars_to_ticks(bars).collect(), key=lambda r: r.window_start)
    assert [r.window_start for r in rows] == [dt.datetime(2024, 3, 8, 14, 30),
                                             dt.datetime(2024, 3, 11, 13, 30)]
    assert all(r.window_end - r.window_start == dt.timedelta(minutes=5) for r in rows)


def test_quote_encoding_rounds_half_even(spark):
    ticks = spark.createDataFrame(
        [("0001.HK", "hk_stock", 1.23456, T0, None), ("^IDX", "index", 99.9, T0, None),
         ("0002.HK", "hk_stock", None, T0, None)],
        "symbol string, type string, avg_price double, window_start timestamp, "
        "window_end timestamp")
    import json
    got = {r.symbol: json.loads(r.message) for r in fd.encode_quotes(ticks).collect()}
    assert got == {
        "0001.HK": {"symbol": "0001.HK", "price": 1.235, "timestamp": "2024-03-08 15:00:00",
                    "type": "hk_stock"},
        "^IDX": {"symbol": "^IDX", "price": 99.9, "timestamp": "2024-03-08 15:00:00",
                 "type": "index"},
    }
