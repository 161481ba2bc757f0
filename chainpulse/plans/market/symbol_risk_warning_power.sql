-- How often the trailing volatility ranks an hour before a spike above another hour.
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
), returns AS (
  SELECT symbol, hour_bucket, CASE WHEN close > 0 AND lag(close) OVER s > 0 THEN ln(close / lag(close) OVER s) END AS r
  FROM candles WINDOW s AS (PARTITION BY symbol ORDER BY hour_bucket)
), hours AS (
  SELECT * FROM (
    SELECT symbol, CASE WHEN count(r) OVER past = 24 THEN list(r * r) OVER past END AS before,
           CASE WHEN count(r) OVER next = 24 THEN list(r * r) OVER next END AS after
    FROM returns
    WINDOW past AS (PARTITION BY symbol ORDER BY hour_bucket ROWS BETWEEN 23 PRECEDING AND CURRENT ROW),
           next AS (PARTITION BY symbol ORDER BY hour_bucket ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING)
  ) WHERE before IS NOT NULL AND after IS NOT NULL
), scored AS (
  SELECT symbol, sqrt(list_sum(before)) AS score, sqrt(list_sum(after)) AS outcome FROM hours
), marked AS (
  SELECT *, quantile_disc(outcome, 0.75) OVER (PARTITION BY symbol) AS spike_threshold FROM scored
), placed AS (
  SELECT CASE WHEN grouped THEN symbol END AS symbol, score, outcome >= spike_threshold AS spike,
         CASE WHEN grouped THEN spike_threshold END AS spike_threshold, grouped
  FROM marked, (VALUES (true), (false)) g(grouped)
), ranked AS (
  SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY grouped, symbol, score) - 1) / 2.0 AS place
  FROM placed WINDOW w AS (PARTITION BY grouped, symbol ORDER BY score)
)
SELECT symbol, count(*) AS hours, count(*) FILTER (spike) AS spikes, any_value(spike_threshold) AS spike_threshold,
       (sum(place) FILTER (spike) - count(*) FILTER (spike) * (count(*) FILTER (spike) + 1) / 2.0)
         / nullif(count(*) FILTER (spike) * count(*) FILTER (NOT spike), 0) AS auc
FROM ranked GROUP BY grouped, symbol
