-- Daily chain metrics table as the dashboards read it.
WITH d AS (
  SELECT CAST(block_timestamp AS DATE) AS date, count(*) AS tx_count FROM btc_tx GROUP BY 1
), w AS (
  SELECT date, tx_count,
    lag(tx_count, 1) OVER (ORDER BY date) AS lag1,
    round((avg(tx_count) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS avg7,
    round((stddev_samp(tx_count) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS std7
  FROM d
)
SELECT CAST(date AS TIMESTAMP) AS time_bucket, tx_count, avg7 AS tx_count_7d_avg,
  CASE WHEN lag1 <> 0 THEN round(((tx_count - lag1) / lag1 * 100)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END
    AS tx_count_daily_change_pct,
  coalesce(abs(CASE WHEN std7 <> 0 THEN round(((tx_count - avg7) / std7)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END) > 2, false)
    AS is_anomaly
FROM w
