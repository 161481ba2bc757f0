-- Quote-bus JSON for every priced Hong Kong and index tick.
SELECT symbol, window_start,
       json_object('symbol', symbol, 'price', round_even(avg_price, 3),
                   'timestamp', strftime(window_start, '%Y-%m-%d %H:%M:%S'),
                   'type', CASE WHEN symbol IN (SELECT symbol FROM price_ticks WHERE type = 'index')
                                THEN 'index' ELSE 'hk_stock' END)::VARCHAR AS message
FROM price_ticks
WHERE type IN ('hk_stock', 'index') AND avg_price IS NOT NULL
