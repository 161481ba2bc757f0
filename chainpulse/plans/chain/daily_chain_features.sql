-- Full daily activity features of the block-date daily counts.
WITH d AS (
  SELECT CAST(block_timestamp AS DATE) AS date, count(*) AS tx_count,
         sum(fee::VARCHAR::DECIMAL(38,18))::DOUBLE AS total_fee,
         sum(input_value::VARCHAR::DECIMAL(38,18))::DOUBLE AS total_input_value
  FROM btc_tx GROUP BY 1
), w AS (
  SELECT date,
    tx_count,
    total_fee,
    total_input_value,
    lag(tx_count, 1) OVER (ORDER BY date) AS tx_count_lag_1,
    lag(tx_count, 7) OVER (ORDER BY date) AS tx_count_lag_7,
    round((avg(tx_count) OVER (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS tx_count_3d_avg,
    round((avg(tx_count) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS tx_count_7d_avg,
    round((avg(tx_count) OVER (ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS tx_count_14d_avg,
    round((avg(tx_count) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS tx_count_30d_avg,
    round((stddev_samp(tx_count) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS tx_count_7d_std
  FROM d
), f AS (
  SELECT *,
  tx_count - tx_count_lag_1 AS tx_count_change_1d,
  tx_count - tx_count_lag_7 AS tx_count_change_7d,
  CASE WHEN tx_count_lag_1 <> 0 THEN round(((tx_count - tx_count_lag_1) / tx_count_lag_1 * 100)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END AS tx_count_daily_change_pct,
  CASE WHEN tx_count_lag_7 <> 0 THEN round(((tx_count - tx_count_lag_7) / tx_count_lag_7 * 100)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END AS tx_count_7d_change_pct,
  CASE WHEN tx_count_7d_avg <> 0 THEN round((tx_count / tx_count_7d_avg)::VARCHAR::DECIMAL(38,18), 4)::DOUBLE END AS tx_count_vs_7d_avg_ratio,
  CASE WHEN tx_count_7d_std <> 0 THEN round(((tx_count - tx_count_7d_avg) / tx_count_7d_std)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END AS tx_count_7d_zscore
  FROM w
)
SELECT date, tx_count, tx_count_lag_1, tx_count_lag_7, tx_count_change_1d, tx_count_change_7d,
  tx_count_3d_avg, tx_count_7d_avg, tx_count_14d_avg, tx_count_30d_avg, tx_count_7d_std,
  tx_count_daily_change_pct, tx_count_7d_change_pct, tx_count_vs_7d_avg_ratio, tx_count_7d_zscore,
  coalesce(tx_count_vs_7d_avg_ratio > 1.3, false) AS is_high_spike,
  coalesce(tx_count_vs_7d_avg_ratio < 0.7, false) AS is_low_drop,
  coalesce(abs(tx_count_7d_zscore) > 2, false) AS is_anomaly,
  CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
  CAST(dayofmonth(date) AS INTEGER) AS day_of_month,
  CAST(weekofyear(date) AS INTEGER) AS week_of_year,
  CAST(month(date) AS INTEGER) AS month,
  dayofweek(date) IN (0, 6) AS is_weekend
FROM f
