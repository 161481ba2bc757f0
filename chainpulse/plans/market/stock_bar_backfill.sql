-- The tick store after backfilling 5-minute stock bars; existing keys are kept.
WITH bars AS (
  SELECT symbol, 'us_stock' AS type, close AS avg_price,
         timezone('UTC', strptime(bar_time, '%Y-%m-%d %H:%M:%S%z')) AS window_start
  FROM stock_bars WHERE close IS NOT NULL
), batch AS (
  SELECT symbol, type, window_start, min(avg_price) AS avg_price FROM bars GROUP BY 1, 2, 3
)
SELECT symbol, type, avg_price, window_start, window_end FROM price_ticks
UNION ALL
SELECT b.symbol, b.type, b.avg_price, b.window_start, b.window_start + INTERVAL 5 MINUTE FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM price_ticks p WHERE p.symbol = b.symbol AND p.type = b.type AND p.window_start = b.window_start)
