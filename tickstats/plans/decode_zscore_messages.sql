-- Flat z-score entries of every usable message.
SELECT msg_id, arrival_time, symbol, "timestamp", e->>'$.window' AS "window", TRY_CAST(e->>'$.zscore_price' AS DOUBLE) AS zscore_price
FROM ({usable_zscore_messages}) u, unnest(json_extract(u.arr, '$[*]')) AS t(e)
WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.window') = 'VARCHAR'
