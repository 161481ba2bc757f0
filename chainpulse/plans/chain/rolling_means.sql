-- Trailing means and 7-row deviation of daily total input value.
WITH d AS (
  SELECT CAST(block_timestamp AS DATE) AS date,
         sum(input_value::VARCHAR::DECIMAL(38,18))::DOUBLE AS v
  FROM btc_tx GROUP BY 1
)
SELECT date,
  avg(v) OVER (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS mean_3,
  avg(v) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7,
  avg(v) OVER (ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS mean_14,
  avg(v) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS mean_30,
  stddev_samp(v) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS std_7
FROM d
