-- Satoshi per virtual byte: the mean, and the rates up to which 10, 50 and 90 hundredths of the bytes lie.
WITH rates AS (
  SELECT CAST(block_timestamp AS DATE) AS date, fee * 1e8 / virtual_size AS rate, virtual_size, fee
  FROM btc_tx WHERE NOT is_coinbase AND fee IS NOT NULL AND virtual_size > 0
), placed AS (
  SELECT *, 100 * sum(virtual_size) OVER (PARTITION BY date ORDER BY rate RANGE UNBOUNDED PRECEDING) AS upto,
         sum(virtual_size) OVER (PARTITION BY date) AS total
  FROM rates
)
SELECT date, count(*) AS tx_count, CAST(sum(virtual_size) AS BIGINT) AS total_vbytes,
       sum(fee) * 1e8 / sum(virtual_size) AS mean_rate,
       min(rate) FILTER (upto >= 10 * total) AS rate_p10,
       min(rate) FILTER (upto >= 50 * total) AS rate_p50,
       min(rate) FILTER (upto >= 90 * total) AS rate_p90
FROM placed GROUP BY date
