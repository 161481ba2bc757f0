-- Forward moves after hours with and without chain anomalies.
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
),
h0 AS (
  SELECT date_trunc('hour', block_timestamp) AS hour_bucket,
         count(*) AS tx_count,
         round(avg(size)::VARCHAR::DECIMAL(38,18), 8)::DOUBLE AS avg_tx_size,
         max(size)::DOUBLE AS max_tx_size,
         round(sum(fee::VARCHAR::DECIMAL(38,18)) / count(fee), 8)::DOUBLE AS avg_fee,
         max(fee) AS max_fee,
         round(sum(fee::VARCHAR::DECIMAL(38,18)), 8)::DOUBLE AS total_fee,
         round(sum(input_value::VARCHAR::DECIMAL(38,18)) / count(input_value), 8)::DOUBLE AS avg_input_value,
         round(sum(input_value::VARCHAR::DECIMAL(38,18)), 8)::DOUBLE AS total_input_value,
         round(sum(output_value::VARCHAR::DECIMAL(38,18)) / count(output_value), 8)::DOUBLE AS avg_output_value,
         round(sum(output_value::VARCHAR::DECIMAL(38,18)), 8)::DOUBLE AS total_output_value
  FROM btc_tx GROUP BY 1
), h1 AS (
  SELECT *,
    avg(tx_count) OVER r AS tx_count_24h_avg, stddev_samp(tx_count) OVER r AS tx_count_24h_std,
    avg(total_fee) OVER r AS total_fee_24h_avg, stddev_samp(total_fee) OVER r AS total_fee_24h_std,
    avg(total_input_value) OVER r AS total_input_value_24h_avg,
    stddev_samp(total_input_value) OVER r AS total_input_value_24h_std
  FROM h0 WINDOW r AS (ORDER BY hour_bucket ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
), h2 AS (
  SELECT *,
    CASE WHEN coalesce(tx_count_24h_std, 0) = 0 THEN 0.0
         ELSE (tx_count - tx_count_24h_avg) / tx_count_24h_std END AS tx_count_24h_zscore,
    CASE WHEN coalesce(total_fee_24h_std, 0) = 0 THEN 0.0
         ELSE (total_fee - total_fee_24h_avg) / total_fee_24h_std END AS total_fee_24h_zscore,
    CASE WHEN coalesce(total_input_value_24h_std, 0) = 0 THEN 0.0
         ELSE (total_input_value - total_input_value_24h_avg) / total_input_value_24h_std END
      AS total_input_value_24h_zscore
  FROM h1
), hourly AS (
  SELECT *, (abs(tx_count_24h_zscore) > 2 OR abs(total_fee_24h_zscore) > 2
             OR abs(total_input_value_24h_zscore) > 2) AS is_anomaly
  FROM h2
),
joined AS (
  SELECT hourly.*, c.symbol, c.open AS market_open, c.high AS market_high, c.low AS market_low,
         c.close AS market_close, c.volume AS market_volume, c.quote_volume AS market_quote_volume,
         c.trade_count AS market_trade_count
  FROM hourly JOIN candles c ON c.hour_bucket = hourly.hour_bucket AND c.symbol = 'BTCUSDT'
),
f0 AS (
  SELECT *,
    lag(market_close, 1) OVER o AS close_lag_1h,
    lag(market_close, 6) OVER o AS close_lag_6h,
    lag(market_close, 24) OVER o AS close_lag_24h,
    avg(market_volume) OVER (ORDER BY hour_bucket ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS market_volume_24h_avg,
    avg(market_trade_count) OVER (ORDER BY hour_bucket ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS market_trade_count_24h_avg,
    lead(market_close, 24) OVER o AS next_24h_close
  FROM joined WINDOW o AS (ORDER BY hour_bucket)
), f1 AS (
  SELECT *,
    CASE WHEN market_close > 0 AND close_lag_1h > 0 THEN ln(market_close / close_lag_1h) END AS market_return_1h,
    CASE WHEN market_close > 0 AND close_lag_6h > 0 THEN ln(market_close / close_lag_6h) END AS market_return_6h,
    CASE WHEN market_close > 0 AND close_lag_24h > 0 THEN ln(market_close / close_lag_24h) END AS market_return_24h,
    CASE WHEN next_24h_close > 0 AND market_close > 0 THEN ln(next_24h_close / market_close) END AS next_24h_log_return,
    CASE WHEN next_24h_close > market_close THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS next_24h_direction
  FROM f0
), labelled AS (
  SELECT *, abs(market_return_1h) AS market_abs_return_1h, abs(market_return_6h) AS market_abs_return_6h,
         abs(market_return_24h) AS market_abs_return_24h, abs(next_24h_log_return) AS next_24h_abs_return
  FROM f1
),
thr AS (SELECT quantile_disc(next_24h_abs_return, 0.75) AS t FROM labelled),
dataset AS (
  SELECT labelled.*, CASE WHEN next_24h_abs_return >= thr.t THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS next_24h_volatility_spike
  FROM labelled, thr
  WHERE market_return_1h IS NOT NULL AND market_return_6h IS NOT NULL AND market_return_24h IS NOT NULL
    AND market_abs_return_1h IS NOT NULL AND market_abs_return_6h IS NOT NULL AND market_abs_return_24h IS NOT NULL
    AND market_volume_24h_avg IS NOT NULL AND market_trade_count_24h_avg IS NOT NULL
)
SELECT is_anomaly, count(*) AS hours, avg(next_24h_abs_return) AS mean_next_abs_return, avg(next_24h_volatility_spike) AS spike_rate, avg(next_24h_direction) AS direction_rate FROM dataset WHERE next_24h_abs_return IS NOT NULL GROUP BY is_anomaly
