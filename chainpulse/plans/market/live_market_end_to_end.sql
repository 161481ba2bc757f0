-- Both snapshots of the tick store as all raw feeds leave it.
WITH store AS (
  WITH mini AS (
  SELECT * FROM (WITH m_f AS (
    SELECT frame_id, payload FROM feed_frames
    WHERE feed = 'crypto_ws' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END
  ), m_items AS (
    SELECT frame_id, payload, unnest(range(json_array_length(payload)::BIGINT)) AS position FROM m_f
  )
  SELECT frame_id, CAST(position AS INTEGER) AS position,
         json_extract_string(payload, '$[' || position || '].s') AS symbol, 'crypto' AS type,
         TRY_CAST(json_extract_string(payload, '$[' || position || '].c') AS DOUBLE) AS avg_price,
         epoch_ms(TRY_CAST(json_extract_string(payload, '$[' || position || '].E') AS BIGINT)) AS window_start
  FROM m_items
  WHERE json_extract_string(payload, '$[' || position || '].s') IN (SELECT symbol FROM crypto_pairs))
  ), trades AS (
  SELECT * FROM (WITH t_f AS (
    SELECT frame_id, received_at, payload FROM feed_frames
    WHERE feed = 'stock_ws' AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END
  ), t_items AS (
    SELECT frame_id, received_at, payload, unnest(range(json_array_length(payload)::BIGINT)) AS position FROM t_f
  )
  SELECT frame_id, CAST(position AS INTEGER) AS position,
         json_extract_string(payload, '$[' || position || '].S') AS symbol, 'us_stock' AS type,
         TRY_CAST(json_extract_string(payload, '$[' || position || '].p') AS DOUBLE) AS avg_price,
         make_timestamp(epoch_us(received_at) + position) AS window_start
  FROM t_items
  WHERE json_extract_string(payload, '$[' || position || '].T') = 't'
    AND json_extract_string(payload, '$[' || position || '].S') IN (SELECT symbol FROM stock_sectors))
  ), quotes AS (
  SELECT * FROM (WITH decoded AS (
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
  SELECT * FROM decoded)
  ), ticks AS (
    SELECT frame_id, position, symbol, type, avg_price, window_start FROM mini
    UNION ALL SELECT frame_id, position, symbol, type, avg_price, window_start FROM trades
    UNION ALL SELECT frame_id, 0, symbol, type, avg_price, window_start FROM quotes WHERE valid
  ), batch AS (
    SELECT symbol, type, window_start, arg_min(avg_price, (frame_id, position)) AS avg_price
    FROM ticks WHERE symbol IS NOT NULL AND window_start IS NOT NULL
    GROUP BY symbol, type, window_start
  )
  SELECT symbol, type, avg_price, window_start, window_end FROM price_ticks
  UNION ALL
  SELECT b.symbol, b.type, b.avg_price, b.window_start, NULL::TIMESTAMP FROM batch b
  WHERE NOT EXISTS (SELECT 1 FROM price_ticks p WHERE p.symbol = b.symbol AND p.type = b.type AND p.window_start = b.window_start)
), latest AS (
  SELECT type, max(window_start) AS summary_time FROM store GROUP BY type
), recent AS (
  SELECT l.summary_time, s.* FROM store s JOIN latest l USING (type)
  WHERE s.avg_price IS NOT NULL AND s.window_start >= l.summary_time - INTERVAL 1 HOUR
), crypto AS (
  SELECT t.summary_time, t.symbol, t.window_start, t.avg_price,
    coalesce(m.quote, CASE WHEN suffix(t.symbol, 'USDT') THEN 'USDT' WHEN suffix(t.symbol, 'BTC') THEN 'BTC'
                           WHEN suffix(t.symbol, 'ETH') THEN 'ETH' ELSE 'UNKNOWN' END) AS quote,
    coalesce(m.category, CASE WHEN suffix(t.symbol, 'USDT') OR suffix(t.symbol, 'BTC') OR suffix(t.symbol, 'ETH')
                              THEN 'other' ELSE 'unknown' END) AS category
  FROM recent t LEFT JOIN crypto_pairs m ON m.symbol = t.symbol WHERE t.type = 'crypto'
), crypto_symbols AS (
  SELECT summary_time, symbol, category, quote,
         first(avg_price ORDER BY window_start DESC, avg_price DESC) - avg(avg_price) AS momentum
  FROM crypto GROUP BY ALL
), stocks AS (
  SELECT t.summary_time, t.symbol, t.window_start, t.avg_price, coalesce(m.sector, 'unknown') AS sector
  FROM recent t LEFT JOIN stock_sectors m ON m.symbol = t.symbol WHERE t.type = 'us_stock'
), stock_symbols AS (
  SELECT summary_time, symbol, sector, first(avg_price ORDER BY window_start DESC, avg_price DESC) - avg(avg_price) AS momentum
  FROM stocks GROUP BY ALL
), groups AS (
  SELECT summary_time, 'crypto' AS asset_type, category AS group_key, 'avg_price_by_category' AS metric_type, avg(avg_price) AS metric_value
  FROM crypto GROUP BY ALL
  UNION ALL
  SELECT summary_time, 'crypto', category, 'avg_momentum_by_category', avg(momentum) FROM crypto_symbols GROUP BY ALL
  UNION ALL
  SELECT summary_time, 'crypto', quote, 'symbol_count_by_quote', count(DISTINCT symbol)::DOUBLE FROM crypto_symbols GROUP BY ALL
  UNION ALL
  SELECT summary_time, 'us_stock', sector, 'avg_price_by_sector', avg(avg_price) FROM stocks GROUP BY ALL
  UNION ALL
  SELECT summary_time, 'us_stock', sector, 'avg_momentum_by_sector', avg(momentum) FROM stock_symbols GROUP BY ALL
  UNION ALL
  SELECT summary_time, 'us_stock', sector, 'symbol_count_by_sector', count(DISTINCT symbol)::DOUBLE FROM stock_symbols GROUP BY ALL
), metrics AS (
  SELECT summary_time, type AS asset_type, symbol AS key, avg(avg_price) AS avg_price, max(avg_price) AS max_price,
         min(avg_price) AS min_price, first(avg_price ORDER BY window_start DESC, avg_price DESC) AS latest_price
  FROM recent WHERE type IN ('crypto', 'us_stock') GROUP BY ALL
), wide AS (
  SELECT *, max_price - min_price AS price_range, latest_price - avg_price AS momentum FROM metrics
)
SELECT summary_time, asset_type, 'symbol' AS log, key, metric_type, metric_value
FROM wide UNPIVOT (metric_value FOR metric_type IN (avg_price, max_price, min_price, latest_price, price_range, momentum))
UNION ALL
SELECT summary_time, asset_type, 'group', group_key, metric_type, metric_value FROM groups
