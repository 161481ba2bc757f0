-- US stock ticks of the trailing day with sectors.
WITH enriched AS (
  SELECT t.symbol, t.window_start, t.avg_price, coalesce(m.sector, 'unknown') AS sector
  FROM price_ticks t LEFT JOIN stock_sectors m ON m.symbol = t.symbol
  WHERE t.type = 'us_stock' AND t.avg_price IS NOT NULL AND t.window_start >= (SELECT max(window_start) FROM price_ticks) - INTERVAL 1 HOUR
)
SELECT * FROM enriched
