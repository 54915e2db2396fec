-- Flat statistics entries of every usable message.
SELECT msg_id, arrival_time, symbol, "timestamp", e->>'$.window' AS "window",
       TRY_CAST(e->>'$.avg_price' AS DOUBLE) AS avg_price, TRY_CAST(e->>'$.std_price' AS DOUBLE) AS std_price
FROM ({usable_stats_messages}) u, unnest(json_extract(u.arr, '$[*]')) AS t(e)
WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.window') = 'VARCHAR'
