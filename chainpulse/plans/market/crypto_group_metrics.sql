-- Category and quote metrics of the trailing day's crypto ticks.
WITH enriched AS (
  SELECT t.symbol, t.window_start, t.avg_price,
    coalesce(m.base, CASE WHEN suffix(t.symbol, 'USDT') THEN left(t.symbol, length(t.symbol) - 4)
                          WHEN suffix(t.symbol, 'BTC') OR suffix(t.symbol, 'ETH') THEN left(t.symbol, length(t.symbol) - 3)
                          ELSE t.symbol END) AS base,
    coalesce(m.quote, CASE WHEN suffix(t.symbol, 'USDT') THEN 'USDT' WHEN suffix(t.symbol, 'BTC') THEN 'BTC'
                           WHEN suffix(t.symbol, 'ETH') THEN 'ETH' ELSE 'UNKNOWN' END) AS quote,
    coalesce(m.category, CASE WHEN suffix(t.symbol, 'USDT') OR suffix(t.symbol, 'BTC') OR suffix(t.symbol, 'ETH')
                              THEN 'other' ELSE 'unknown' END) AS category
  FROM price_ticks t LEFT JOIN crypto_pairs m ON m.symbol = t.symbol
  WHERE t.type = 'crypto' AND t.avg_price IS NOT NULL AND t.window_start >= (SELECT max(window_start) FROM price_ticks) - INTERVAL 1 HOUR
),
sym AS (
  SELECT symbol, category, quote,
         first(avg_price ORDER BY window_start DESC, avg_price DESC) - avg(avg_price) AS momentum
  FROM enriched GROUP BY symbol, category, quote
), groups AS (
  SELECT category AS group_key, 'avg_price_by_category' AS metric_type, avg(avg_price) AS metric_value FROM enriched GROUP BY category
  UNION ALL
  SELECT category, 'avg_momentum_by_category', avg(momentum) FROM sym GROUP BY category
  UNION ALL
  SELECT quote, 'symbol_count_by_quote', count(DISTINCT symbol)::DOUBLE FROM sym GROUP BY quote
)
SELECT * FROM groups
