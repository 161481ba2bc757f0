-- Quote-suffix split of every stored crypto symbol.
SELECT symbol,
  CASE WHEN suffix(symbol, 'USDT') THEN left(symbol, length(symbol) - 4)
       WHEN suffix(symbol, 'BTC') THEN left(symbol, length(symbol) - 3)
       WHEN suffix(symbol, 'ETH') THEN left(symbol, length(symbol) - 3)
       ELSE symbol END AS base,
  CASE WHEN suffix(symbol, 'USDT') THEN 'USDT' WHEN suffix(symbol, 'BTC') THEN 'BTC'
       WHEN suffix(symbol, 'ETH') THEN 'ETH' ELSE 'UNKNOWN' END AS quote,
  CASE WHEN suffix(symbol, 'USDT') OR suffix(symbol, 'BTC') OR suffix(symbol, 'ETH')
       THEN 'other' ELSE 'unknown' END AS category
FROM (SELECT DISTINCT symbol FROM price_ticks WHERE type = 'crypto')
