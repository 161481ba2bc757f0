-- Every quote-bus frame with its validity and decoded tick.
WITH decoded AS (
  SELECT frame_id, ok AS valid,
         CASE WHEN ok THEN sym END AS symbol, CASE WHEN ok THEN typ END AS type,
         CASE WHEN ok THEN TRY_CAST(price AS DOUBLE) END AS avg_price,
         CASE WHEN ok THEN ts END AS window_start
  FROM (
    SELECT frame_id, sym, typ, price, ts,
           coalesce(is_obj AND length(sym) > 0 AND length(typ) > 0 AND length(tstext) > 0
                    AND regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                    AND TRY_CAST(price AS DOUBLE) <> 0 AND ts IS NOT NULL, false) AS ok
    FROM (
      SELECT frame_id,
             CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_obj,
             CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.symbol') END AS sym,
             CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.type') END AS typ,
             CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.price') END AS price,
             CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.timestamp') END AS tstext,
             try_strptime(CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.timestamp') END,
                          '%Y-%m-%d %H:%M:%S') AS ts
      FROM feed_frames WHERE feed = 'quote_bus'
    )
  )
)
SELECT * FROM decoded
