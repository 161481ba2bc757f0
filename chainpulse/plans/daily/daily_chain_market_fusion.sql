-- Daily chain metrics fused with the daily BTCUSDT price statistics.
WITH d AS (
  SELECT CAST(block_timestamp AS DATE) AS date, count(*) AS tx_count FROM btc_tx GROUP BY 1
), w AS (
  SELECT date, tx_count,
    lag(tx_count, 1) OVER (ORDER BY date) AS lag1,
    round((avg(tx_count) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS avg7,
    round((stddev_samp(tx_count) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS std7
  FROM d
), metrics AS (
  SELECT CAST(date AS TIMESTAMP) AS time_bucket, tx_count, avg7 AS tx_count_7d_avg, lag1 AS tx_count_lag_1,
    CASE WHEN lag1 <> 0 THEN round(((tx_count - lag1) / lag1 * 100)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END AS tx_count_daily_change_pct,
    coalesce(abs(CASE WHEN std7 <> 0 THEN round(((tx_count - avg7) / std7)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) > 2, false) AS is_anomaly
  FROM w
),
prices AS (
  SELECT strftime(CAST(window_start AS DATE), '%Y-%m-%d') AS join_date, symbol,
         round(avg(avg_price)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS btc_avg_price,
         min(avg_price) AS btc_min_price, max(avg_price) AS btc_max_price
  FROM price_ticks WHERE type = 'crypto' AND symbol = 'BTCUSDT' GROUP BY 1, 2
), fused AS (
  SELECT p.join_date, m.time_bucket, m.tx_count, m.tx_count_7d_avg, m.tx_count_lag_1, m.tx_count_daily_change_pct,
         m.is_anomaly, p.symbol, p.btc_avg_price, p.btc_min_price, p.btc_max_price
  FROM metrics m JOIN prices p ON p.join_date = strftime(m.time_bucket, '%Y-%m-%d')
)
SELECT * FROM fused
