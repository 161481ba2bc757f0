-- Per-symbol crypto metrics of one-hour windows starting every five minutes.
WITH t AS (
  SELECT symbol, avg_price, window_start,
         time_bucket(INTERVAL 5 MINUTE, window_start) - k * INTERVAL 5 MINUTE AS window_start_at
  FROM price_ticks, (SELECT unnest(range(12)) AS k)
  WHERE type = 'crypto' AND avg_price IS NOT NULL
), m AS (
  SELECT window_start_at, symbol, count(*) AS tick_count, avg(avg_price) AS avg_price,
         max(avg_price) AS max_price, min(avg_price) AS min_price,
         first(avg_price ORDER BY window_start DESC, avg_price DESC) AS latest_price
  FROM t GROUP BY 1, 2
)
SELECT *, max_price - min_price AS price_range, latest_price - avg_price AS momentum FROM m
