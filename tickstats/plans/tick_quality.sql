-- Quarantined tick messages with the first failing reason.
WITH messages AS (SELECT DISTINCT ON (topic_partition, topic_offset) * FROM ticks),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY arrival_time, topic_partition, topic_offset) AS position FROM messages)
SELECT topic_partition, topic_offset, tick_id,
       CASE WHEN symbol IS NULL THEN 'null_symbol' WHEN event_time IS NULL THEN 'null_event_time'
            WHEN price IS NULL THEN 'null_price' ELSE 'repeat' END AS reason
FROM ranked WHERE symbol IS NULL OR event_time IS NULL OR price IS NULL OR position > 1
