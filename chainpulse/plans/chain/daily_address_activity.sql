-- Active and new receiving addresses per day, and the largest one's share.
WITH receipts AS (
  SELECT CAST(block_timestamp AS DATE) AS date, o.address AS address, o.value AS value
  FROM (SELECT block_timestamp, unnest(outputs) AS o FROM btc_tx) WHERE o.address IS NOT NULL
), firsts AS (
  SELECT address, min(date) AS date FROM receipts GROUP BY address
), tops AS (
  SELECT date, max(received) AS top
  FROM (SELECT date, address, sum(value) AS received FROM receipts GROUP BY date, address) GROUP BY date
)
SELECT r.date, count(DISTINCT r.address) AS active_addresses,
       (SELECT count(*) FROM firsts f WHERE f.date = r.date) AS new_addresses,
       sum(r.value) AS received_btc, any_value(t.top) / nullif(sum(r.value), 0) AS top_address_share
FROM receipts r JOIN tops t ON t.date = r.date
GROUP BY r.date
