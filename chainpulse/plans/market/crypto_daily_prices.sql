-- Daily price statistics per crypto symbol.
SELECT CAST(window_start AS DATE) AS price_date, symbol, type,
       round(avg(avg_price)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS daily_avg_price,
       min(avg_price) AS daily_min_price, max(avg_price) AS daily_max_price,
       count(*) AS price_points, min(window_start) AS first_price_time, max(window_start) AS last_price_time
FROM price_ticks WHERE type = 'crypto'
GROUP BY 1, 2, 3
