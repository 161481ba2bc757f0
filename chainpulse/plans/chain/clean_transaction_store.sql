-- Each transaction once, as it landed last, under the day of its block.
SELECT hash, block_hash, block_number, block_timestamp, CAST(CAST(block_timestamp AS DATE) AS VARCHAR) AS date, size,
       virtual_size, version, lock_time, is_coinbase, input_count, output_count, input_value, output_value, fee
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY hash ORDER BY date DESC, block_timestamp DESC, block_number DESC, block_hash DESC, size DESC,
      virtual_size DESC, version DESC, lock_time DESC, is_coinbase DESC, input_count DESC, output_count DESC,
      input_value DESC NULLS LAST, output_value DESC, fee DESC NULLS LAST) AS place
  FROM btc_tx
) WHERE place = 1
