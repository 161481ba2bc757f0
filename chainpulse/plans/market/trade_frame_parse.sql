-- US stock trade ticks from stock frames for the listed stocks, stamped with arrival time.
WITH f AS (
  SELECT frame_id, received_at, payload FROM feed_frames
  WHERE feed = 'stock_ws' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END
), items AS (
  SELECT frame_id, received_at, payload, unnest(range(json_array_length(payload)::BIGINT)) AS position FROM f
)
SELECT frame_id, CAST(position AS INTEGER) AS position,
       json_extract_string(payload, '$[' || position || '].S') AS symbol, 'us_stock' AS type,
       TRY_CAST(json_extract_string(payload, '$[' || position || '].p') AS DOUBLE) AS avg_price,
       make_timestamp(epoch_us(received_at) + position) AS window_start
FROM items
WHERE json_extract_string(payload, '$[' || position || '].T') = 't'
  AND json_extract_string(payload, '$[' || position || '].S') IN (SELECT symbol FROM stock_sectors)
