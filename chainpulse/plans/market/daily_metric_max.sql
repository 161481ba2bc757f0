-- Daily maximum logged BTCUSDT average price.
SELECT CAST(summary_time AS DATE) AS market_date, max(metric_value) AS value
FROM metric_log WHERE symbol = 'BTCUSDT' AND metric_type = 'avg_price'
GROUP BY 1
