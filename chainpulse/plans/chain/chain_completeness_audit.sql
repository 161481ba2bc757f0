-- Landed transactions against the block file, day by day.
WITH known AS (
  SELECT height, min(CAST(day AS DATE)) AS day, max(n_tx) AS n_tx FROM btc_blocks GROUP BY height
), tx AS (
  SELECT k.day, t.hash, CAST(t.date AS DATE) > CAST(t.block_timestamp AS DATE) AS late
  FROM btc_tx t LEFT JOIN known k ON k.height = t.block_number
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM known
  UNION ALL
  SELECT NULL WHERE EXISTS (SELECT 1 FROM tx WHERE day IS NULL)
), counted AS (
  SELECT d.day,
         (SELECT count(*) FROM known k WHERE k.day = d.day) AS blocks,
         (SELECT count(*) FROM known k WHERE k.day = d.day
            AND k.height NOT IN (SELECT block_number FROM btc_tx)) AS empty_blocks,
         (SELECT coalesce(sum(n_tx), 0)::BIGINT FROM known k WHERE k.day = d.day) AS expected_tx,
         (SELECT count(DISTINCT hash) FROM tx WHERE tx.day IS NOT DISTINCT FROM d.day) AS landed_tx,
         (SELECT count(*) FROM tx WHERE tx.day IS NOT DISTINCT FROM d.day) AS landed_rows,
         (SELECT count(*) FROM tx WHERE tx.day IS NOT DISTINCT FROM d.day AND late) AS late_rows
  FROM days d
)
SELECT day, blocks, empty_blocks, expected_tx, landed_tx, landed_rows - landed_tx AS repeated_rows, late_rows,
       landed_tx / nullif(expected_tx, 0) AS coverage
FROM counted
