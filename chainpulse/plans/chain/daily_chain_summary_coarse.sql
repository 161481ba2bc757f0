-- Coarse daily rollup by landing date with whole-number means.
SELECT CAST(date AS DATE) AS date,
       count(*) AS tx_count,
       round(sum(fee::VARCHAR::DECIMAL(38,18)) / count(fee), 0)::DOUBLE AS avg_fee,
       max(fee) AS max_fee,
       round(avg(size)::VARCHAR::DECIMAL(38,18), 0)::DOUBLE AS avg_tx_size,
       max(size) AS max_tx_size,
       sum(input_value::VARCHAR::DECIMAL(38,18))::DOUBLE AS total_input_value
FROM btc_tx
GROUP BY 1
