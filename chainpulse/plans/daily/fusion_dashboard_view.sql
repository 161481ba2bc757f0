-- Dashboard series of daily transaction counts with the logged daily BTC price.
WITH d AS (
  SELECT CAST(CAST(block_timestamp AS DATE) AS TIMESTAMP) AS time, count(*) AS tx_count FROM btc_tx GROUP BY 1
), s AS (
  SELECT time, tx_count,
    round((avg(tx_count) OVER (ORDER BY time ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::VARCHAR::DECIMAL(38,18), 0)::DOUBLE AS tx_count_7d_avg,
    lag(tx_count) OVER (ORDER BY time) AS prev_tx_count
  FROM d
), price AS (
  SELECT CAST(summary_time AS DATE) AS market_date, max(metric_value) AS btc_avg_price
  FROM metric_log WHERE symbol = 'BTCUSDT' AND metric_type = 'avg_price' GROUP BY 1
)
SELECT s.time, s.tx_count, s.tx_count_7d_avg, s.prev_tx_count,
  CASE WHEN prev_tx_count <> 0 THEN (tx_count - prev_tx_count) / prev_tx_count * 100 END AS daily_change_pct,
  price.btc_avg_price
FROM s LEFT JOIN price ON price.market_date = CAST(s.time AS DATE)
