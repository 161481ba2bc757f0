-- The ten crypto symbols with the highest momentum in the trailing day.
WITH metrics AS (
  SELECT symbol, avg(avg_price) AS avg_price, max(avg_price) AS max_price, min(avg_price) AS min_price,
         first(avg_price ORDER BY window_start DESC, avg_price DESC) AS latest_price
  FROM price_ticks
  WHERE type = 'crypto' AND avg_price IS NOT NULL AND window_start >= (SELECT max(window_start) FROM price_ticks) - INTERVAL 1 HOUR
  GROUP BY symbol
), wide AS (
  SELECT *, max_price - min_price AS price_range, latest_price - avg_price AS momentum FROM metrics
)
SELECT CAST(row_number() OVER (ORDER BY momentum DESC, symbol) AS INTEGER) AS rank, symbol, momentum
FROM wide ORDER BY momentum DESC, symbol LIMIT 10
