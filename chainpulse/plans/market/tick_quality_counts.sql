-- Quality counts of the trailing day's crypto ticks.
SELECT count(*) AS scanned,
       count(*) FILTER (avg_price IS NULL) AS bad_price,
       count(*) FILTER (avg_price IS NOT NULL AND symbol NOT IN (SELECT symbol FROM crypto_pairs)) AS missing_metadata,
       count(*) FILTER (avg_price IS NOT NULL) AS kept
FROM price_ticks WHERE type = 'crypto' AND window_start >= (SELECT max(window_start) FROM price_ticks) - INTERVAL 1 HOUR
