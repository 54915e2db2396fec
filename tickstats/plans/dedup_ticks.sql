-- First arrival of every tick id, all columns unchanged.
SELECT tick_id, symbol, price, event_time, arrival_time, topic_partition, topic_offset
FROM (SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY arrival_time, topic_partition, topic_offset) AS rn FROM ticks)
WHERE rn = 1
