-- Lag 1 and 7 of daily total fee with absolute and percent changes.
WITH d AS (
  SELECT CAST(block_timestamp AS DATE) AS date,
         sum(fee::VARCHAR::DECIMAL(38,18))::DOUBLE AS value
  FROM btc_tx GROUP BY 1
), l AS (
  SELECT date, value, lag(value, 1) OVER (ORDER BY date) AS lag_1,
         lag(value, 7) OVER (ORDER BY date) AS lag_7
  FROM d
)
SELECT date, value,
  lag_1, value - lag_1 AS change_1, CASE WHEN lag_1 <> 0 THEN (value - lag_1) / lag_1 * 100 END AS pct_change_1,
  lag_7, value - lag_7 AS change_7, CASE WHEN lag_7 <> 0 THEN (value - lag_7) / lag_7 * 100 END AS pct_change_7
FROM l
