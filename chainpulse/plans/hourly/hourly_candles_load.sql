-- Typed hourly candles, one per symbol and hour.
WITH candles AS (
  SELECT hour_bucket, close_time_ts, symbol, open, high, low, close, volume, quote_volume,
         trade_count, taker_buy_base_volume, taker_buy_quote_volume
  FROM (
    SELECT date_trunc('hour', to_timestamp(CASE WHEN TRY_CAST(trim(open_time) AS BIGINT) > 10000000000000 THEN TRY_CAST(trim(open_time) AS BIGINT) // 1000000 ELSE TRY_CAST(trim(open_time) AS BIGINT) // 1000 END)) AS hour_bucket,
           to_timestamp(CASE WHEN TRY_CAST(trim(close_time) AS BIGINT) > 10000000000000 THEN TRY_CAST(trim(close_time) AS BIGINT) // 1000000 ELSE TRY_CAST(trim(close_time) AS BIGINT) // 1000 END) AS close_time_ts, symbol,
           CASE WHEN regexp_full_match(trim(open), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(open) AS DOUBLE) END AS open, CASE WHEN regexp_full_match(trim(high), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(high) AS DOUBLE) END AS high, CASE WHEN regexp_full_match(trim(low), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(low) AS DOUBLE) END AS low,
           CASE WHEN regexp_full_match(trim(close), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(close) AS DOUBLE) END AS close, CASE WHEN regexp_full_match(trim(volume), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(volume) AS DOUBLE) END AS volume,
           CASE WHEN regexp_full_match(trim(quote_volume), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(quote_volume) AS DOUBLE) END AS quote_volume,
           CAST(CASE WHEN regexp_full_match(trim(trade_count), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(trade_count) AS DOUBLE) END AS BIGINT) AS trade_count,
           CASE WHEN regexp_full_match(trim(taker_buy_base_volume), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(taker_buy_base_volume) AS DOUBLE) END AS taker_buy_base_volume,
           CASE WHEN regexp_full_match(trim(taker_buy_quote_volume), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(taker_buy_quote_volume) AS DOUBLE) END AS taker_buy_quote_volume,
           row_number() OVER (PARTITION BY symbol, date_trunc('hour', to_timestamp(CASE WHEN TRY_CAST(trim(open_time) AS BIGINT) > 10000000000000 THEN TRY_CAST(trim(open_time) AS BIGINT) // 1000000 ELSE TRY_CAST(trim(open_time) AS BIGINT) // 1000 END))
                              ORDER BY coalesce(source_file, ''), open_time, open, high, low, close, volume, close_time, quote_volume, trade_count, taker_buy_base_volume, taker_buy_quote_volume, ignore) AS rn
    FROM kline_rows
    WHERE regexp_full_match(trim(open_time), '[0-9]+') 
  ) WHERE rn = 1
)
SELECT * FROM candles
