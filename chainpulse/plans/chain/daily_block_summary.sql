-- Daily block statistics.
SELECT day,
       count(*) AS daily_block_count,
       sum(n_tx)::BIGINT AS daily_total_n_tx,
       avg(n_tx) AS daily_avg_n_tx,
       max(n_tx) AS daily_max_n_tx,
       avg(size) AS daily_avg_block_size,
       min(height) AS min_height,
       max(height) AS max_height
FROM btc_blocks
GROUP BY day
