-- Sector metrics of the trailing day's US stock ticks.
WITH enriched AS (
  SELECT t.symbol, t.window_start, t.avg_price, coalesce(m.sector, 'unknown') AS sector
  FROM price_ticks t LEFT JOIN stock_sectors m ON m.symbol = t.symbol
  WHERE t.type = 'us_stock' AND t.avg_price IS NOT NULL AND t.window_start >= (SELECT max(window_start) FROM price_ticks) - INTERVAL 1 HOUR
),
sym AS (
  SELECT symbol, sector, first(avg_price ORDER BY window_start DESC, avg_price DESC) - avg(avg_price) AS momentum
  FROM enriched GROUP BY symbol, sector
), groups AS (
  SELECT sector AS group_key, 'avg_price_by_sector' AS metric_type, avg(avg_price) AS metric_value FROM enriched GROUP BY sector
  UNION ALL
  SELECT sector, 'avg_momentum_by_sector', avg(momentum) FROM sym GROUP BY sector
  UNION ALL
  SELECT sector, 'symbol_count_by_sector', count(DISTINCT symbol)::DOUBLE FROM sym GROUP BY sector
)
SELECT * FROM groups
