-- Ticks each window length would lose under several lateness allowances.
WITH clean AS (
  SELECT epoch_us(event_time) AS us, epoch_us(arrival_time) - epoch_us(arrival_time) % 60000000 AS batch
  FROM (SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY arrival_time, topic_partition, topic_offset) AS rn
        FROM ticks WHERE symbol IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL) WHERE rn = 1
),
per_batch AS (SELECT batch, max(us) AS mx FROM clean GROUP BY batch),
marks AS (SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w_us FROM per_batch),
specs("window", len) AS (VALUES ('30s', 30000000), ('1m', 60000000), ('5m', 300000000), ('15m', 900000000), ('30m', 1800000000), ('1h', 3600000000)),
allowances(lateness_s) AS (VALUES (0), (10), (30), (60), (300))
SELECT a.lateness_s, s."window",
       count(*) FILTER (WHERE c.us - c.us % s.len + s.len <= m.w_us - a.lateness_s * 1000000) AS late_ticks,
       count(*) AS ticks
FROM clean c JOIN marks m USING (batch) CROSS JOIN specs s CROSS JOIN allowances a
GROUP BY a.lateness_s, s."window"
