-- Usable statistics messages: a JSON object with a string symbol, an accepted timestamp
-- text and an array of statistics entries.
SELECT msg_id, topic_partition, topic_offset, arrival_time, j->>'$.symbol' AS symbol,
       CAST(CASE WHEN regexp_matches(j->>'$.timestamp', '(Z|\+00:00)$') THEN j->>'$.timestamp' ELSE (j->>'$.timestamp') || '+00:00' END AS TIMESTAMPTZ) AS "timestamp",
       j->'$.stats' AS arr
FROM (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM stats_messages)
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.symbol') = 'VARCHAR' AND json_type(j, '$.timestamp') = 'VARCHAR'
  AND json_type(j, '$.stats') = 'ARRAY'
  AND regexp_matches(j->>'$.timestamp', '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|\+00:00)$|^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
