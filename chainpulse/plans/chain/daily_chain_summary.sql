-- Daily rollup by the UTC date of the block time.
SELECT CAST(block_timestamp AS DATE) AS date,
       count(*) AS tx_count,
       round(avg(size)::VARCHAR::DECIMAL(38,18), 8)::DOUBLE AS avg_tx_size,
       max(size) AS max_tx_size,
       round(sum(fee::VARCHAR::DECIMAL(38,18)) / count(fee), 8)::DOUBLE AS avg_fee,
       max(fee) AS max_fee,
       sum(fee::VARCHAR::DECIMAL(38,18))::DOUBLE AS total_fee,
       sum(input_value::VARCHAR::DECIMAL(38,18))::DOUBLE AS total_input_value
FROM btc_tx
GROUP BY 1
