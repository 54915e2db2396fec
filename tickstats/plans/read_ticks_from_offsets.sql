-- Tick messages at or after each partition's median offset (rounded down), repeats once.
WITH m AS (SELECT DISTINCT ON (topic_partition, topic_offset) * FROM ticks),
s AS (SELECT topic_partition, CAST(floor(quantile_cont(topic_offset, 0.5)) AS BIGINT) AS start FROM m GROUP BY topic_partition)
SELECT m.tick_id, m.symbol, m.price, m.event_time, m.arrival_time, m.topic_partition, m.topic_offset
FROM m JOIN s USING (topic_partition) WHERE m.topic_offset >= s.start
