-- Calendar parts of each block date.
SELECT DISTINCT CAST(block_timestamp AS DATE) AS date,
  CAST(dayofweek(CAST(block_timestamp AS DATE)) + 1 AS INTEGER) AS day_of_week,
  CAST(dayofmonth(CAST(block_timestamp AS DATE)) AS INTEGER) AS day_of_month,
  CAST(weekofyear(CAST(block_timestamp AS DATE)) AS INTEGER) AS week_of_year,
  CAST(month(CAST(block_timestamp AS DATE)) AS INTEGER) AS month,
  dayofweek(CAST(block_timestamp AS DATE)) IN (0, 6) AS is_weekend
FROM btc_tx
