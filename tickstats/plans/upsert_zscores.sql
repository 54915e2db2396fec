-- One stored row per (symbol, timestamp, window): from the latest-arriving message.
WITH d AS (
  SELECT u.msg_id, u.symbol, u."timestamp", e->>'$.window' AS "window", TRY_CAST(e->>'$.zscore_price' AS DOUBLE) AS zscore_price,
         u.arrival_time, u.topic_partition, u.topic_offset
  FROM ({usable_zscore_messages}) u, unnest(json_extract(u.arr, '$[*]')) AS t(e)
  WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.window') = 'VARCHAR'
    AND e->>'$.window' IN ('30s', '1m', '5m', '15m', '30m', '1h')
)
SELECT symbol, "timestamp", "window", zscore_price, msg_id FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp", "window"
                               ORDER BY arrival_time DESC, topic_partition DESC, topic_offset DESC, zscore_price DESC NULLS LAST) AS rn
  FROM d) WHERE rn = 1
