-- Delays of prices per feed and day, without frames that repeat an earlier one.
WITH placed AS (
  SELECT *, CAST(received_at AS DATE) AS date,
         row_number() OVER (PARTITION BY feed, payload ORDER BY received_at, frame_id) > 1 AS replay,
         CASE WHEN json_valid(payload) THEN json_type(payload) END AS kind
  FROM feed_frames
), items AS (
  SELECT feed, date, received_at, unnest(CAST(payload AS JSON[])) AS item
  FROM placed WHERE NOT replay AND kind = 'ARRAY' AND feed IN ('crypto_ws', 'stock_ws')
  UNION ALL
  SELECT feed, date, received_at, CAST(payload AS JSON) FROM placed WHERE NOT replay AND kind = 'OBJECT' AND feed = 'quote_bus'
), delays AS (
  SELECT feed, date, epoch_us(received_at) - CASE feed
    WHEN 'crypto_ws' THEN 1000 * TRY_CAST(item ->> '$.E' AS BIGINT)
    WHEN 'stock_ws' THEN CASE WHEN item ->> '$.T' = 't' THEN epoch_us(TRY_CAST(item ->> '$.t' AS TIMESTAMPTZ)) END
    ELSE epoch_us(try_strptime(item ->> '$.timestamp', '%Y-%m-%d %H:%M:%S')) END AS delay
  FROM items
), late AS (
  SELECT feed, date, count(delay) AS prices, quantile_disc(delay, 0.5) AS delay_p50_us,
         quantile_disc(delay, 0.99) AS delay_p99_us, max(delay) AS delay_max_us
  FROM delays GROUP BY ALL
)
SELECT feed, date, count(*) AS frames, count(*) FILTER (replay) AS replays, coalesce(any_value(prices), 0) AS prices,
       any_value(delay_p50_us) AS delay_p50_us, any_value(delay_p99_us) AS delay_p99_us, any_value(delay_max_us) AS delay_max_us
FROM placed LEFT JOIN late USING (feed, date) GROUP BY feed, date
