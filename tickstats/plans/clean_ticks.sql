-- Clean tick view: usable rows (symbol, price, event time present), the earliest arrival
-- per tick_id; us = event time in epoch microseconds.
SELECT tick_id, symbol, price, event_time, epoch_us(event_time) AS us
FROM (
  SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY arrival_time, topic_partition, topic_offset) AS rn
  FROM ticks
  WHERE symbol IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL
) WHERE rn = 1
