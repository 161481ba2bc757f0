-- Group metrics of one-hour windows starting every five minutes.
WITH windowed AS (
  SELECT symbol, type, avg_price, window_start,
         time_bucket(INTERVAL 5 MINUTE, window_start) - k * INTERVAL 5 MINUTE AS window_start_at
  FROM price_ticks, (SELECT unnest(range(12)) AS k)
  WHERE avg_price IS NOT NULL
), crypto AS (
  SELECT t.window_start_at, t.symbol, t.window_start, t.avg_price,
    coalesce(m.quote, CASE WHEN suffix(t.symbol, 'USDT') THEN 'USDT' WHEN suffix(t.symbol, 'BTC') THEN 'BTC'
                           WHEN suffix(t.symbol, 'ETH') THEN 'ETH' ELSE 'UNKNOWN' END) AS quote,
    coalesce(m.category, CASE WHEN suffix(t.symbol, 'USDT') OR suffix(t.symbol, 'BTC') OR suffix(t.symbol, 'ETH')
                              THEN 'other' ELSE 'unknown' END) AS category
  FROM windowed t LEFT JOIN crypto_pairs m ON m.symbol = t.symbol WHERE t.type = 'crypto'
), crypto_symbols AS (
  SELECT window_start_at, symbol, category, quote,
         first(avg_price ORDER BY window_start DESC, avg_price DESC) - avg(avg_price) AS momentum
  FROM crypto GROUP BY ALL
), stocks AS (
  SELECT t.window_start_at, t.symbol, t.window_start, t.avg_price, coalesce(m.sector, 'unknown') AS sector
  FROM windowed t LEFT JOIN stock_sectors m ON m.symbol = t.symbol WHERE t.type = 'us_stock'
), stock_symbols AS (
  SELECT window_start_at, symbol, sector, first(avg_price ORDER BY window_start DESC, avg_price DESC) - avg(avg_price) AS momentum
  FROM stocks GROUP BY ALL
), groups AS (
  SELECT window_start_at, 'crypto' AS asset_type, category AS group_key, 'avg_price_by_category' AS metric_type, avg(avg_price) AS metric_value
  FROM crypto GROUP BY ALL
  UNION ALL
  SELECT window_start_at, 'crypto', category, 'avg_momentum_by_category', avg(momentum) FROM crypto_symbols GROUP BY ALL
  UNION ALL
  SELECT window_start_at, 'crypto', quote, 'symbol_count_by_quote', count(DISTINCT symbol)::DOUBLE FROM crypto_symbols GROUP BY ALL
  UNION ALL
  SELECT window_start_at, 'us_stock', sector, 'avg_price_by_sector', avg(avg_price) FROM stocks GROUP BY ALL
  UNION ALL
  SELECT window_start_at, 'us_stock', sector, 'avg_momentum_by_sector', avg(momentum) FROM stock_symbols GROUP BY ALL
  UNION ALL
  SELECT window_start_at, 'us_stock', sector, 'symbol_count_by_sector', count(DISTINCT symbol)::DOUBLE FROM stock_symbols GROUP BY ALL
)
SELECT * FROM groups
