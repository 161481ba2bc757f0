-- Crypto ticks of the trailing day before the newest stored tick.
SELECT * FROM price_ticks
WHERE type = 'crypto' AND window_start >= (SELECT max(window_start) FROM price_ticks) - INTERVAL 1 HOUR
