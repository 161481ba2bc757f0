-- Hourly on-chain measures with trailing 24-row z-scores and the anomaly flag.
WITH h AS (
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
), w AS (
  SELECT *,
    avg(tx_count) OVER r AS tx_count_24h_avg,
    stddev_samp(tx_count) OVER r AS tx_count_24h_std,
    avg(total_fee) OVER r AS total_fee_24h_avg,
    stddev_samp(total_fee) OVER r AS total_fee_24h_std,
    avg(total_input_value) OVER r AS total_input_value_24h_avg,
    stddev_samp(total_input_value) OVER r AS total_input_value_24h_std
  FROM h
  WINDOW r AS (ORDER BY hour_bucket ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
), z AS (
  SELECT *,
    CASE WHEN tx_count_24h_std IS NULL OR tx_count_24h_std = 0 THEN 0.0
         ELSE (tx_count - tx_count_24h_avg) / tx_count_24h_std END AS tx_count_24h_zscore,
    CASE WHEN total_fee_24h_std IS NULL OR total_fee_24h_std = 0 THEN 0.0
         ELSE (total_fee - total_fee_24h_avg) / total_fee_24h_std END AS total_fee_24h_zscore,
    CASE WHEN total_input_value_24h_std IS NULL OR total_input_value_24h_std = 0 THEN 0.0
         ELSE (total_input_value - total_input_value_24h_avg) / total_input_value_24h_std END
      AS total_input_value_24h_zscore
  FROM w
)
SELECT hour_bucket, tx_count, avg_tx_size, max_tx_size, avg_fee, max_fee, total_fee,
       avg_input_value, total_input_value, avg_output_value, total_output_value,
       tx_count_24h_avg, tx_count_24h_std, tx_count_24h_zscore,
       total_fee_24h_avg, total_fee_24h_std, total_fee_24h_zscore,
       total_input_value_24h_avg, total_input_value_24h_std, total_input_value_24h_zscore,
       (abs(tx_count_24h_zscore) > 2 OR abs(total_fee_24h_zscore) > 2
        OR abs(total_input_value_24h_zscore) > 2) AS is_anomaly
FROM z
