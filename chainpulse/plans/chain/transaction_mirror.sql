-- Every landed transaction, tagged with its chain and landing date.
SELECT hash, block_number, block_timestamp, size, fee, input_value, output_value,
       'btc' AS chain, CAST(date AS DATE) AS s3_date
FROM btc_tx
