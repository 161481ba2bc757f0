-- Basic daily activity features over the block-date daily counts.
WITH d AS (
  SELECT CAST(block_timestamp AS DATE) AS date, count(*) AS tx_count FROM btc_tx GROUP BY 1
), f AS (
  SELECT date, tx_count,
    round((avg(tx_count) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::VARCHAR::DECIMAL(38,18), 0)::DOUBLE AS tx_count_7d_avg,
    lag(tx_count, 1) OVER (ORDER BY date) AS tx_count_lag_1
  FROM d
)
SELECT date, tx_count, tx_count_7d_avg, tx_count_lag_1,
  CASE WHEN tx_count_lag_1 <> 0 THEN
    round(((tx_count - tx_count_lag_1) / tx_count_lag_1 * 100)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END
    AS tx_count_daily_change_pct,
  coalesce(tx_count > 1.3 * tx_count_7d_avg, false) AS is_anomaly
FROM f
