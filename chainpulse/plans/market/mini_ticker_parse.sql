-- Crypto ticks from mini-ticker frames for the listed pairs.
WITH f AS (
  SELECT frame_id, payload FROM feed_frames
  WHERE feed = 'crypto_ws' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END
), items AS (
  SELECT frame_id, payload, unnest(range(json_array_length(payload)::BIGINT)) AS position FROM f
)
SELECT frame_id, CAST(position AS INTEGER) AS position,
       json_extract_string(payload, '$[' || position || '].s') AS symbol, 'crypto' AS type,
       TRY_CAST(json_extract_string(payload, '$[' || position || '].c') AS DOUBLE) AS avg_price,
       epoch_ms(TRY_CAST(json_extract_string(payload, '$[' || position || '].E') AS BIGINT)) AS window_start
FROM items
WHERE json_extract_string(payload, '$[' || position || '].s') IN (SELECT symbol FROM crypto_pairs)
