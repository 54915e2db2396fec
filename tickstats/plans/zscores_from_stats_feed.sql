-- Boundary prices scored against the latest usable landed statistics record of each second.
WITH clean AS ({clean_ticks}),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date_trunc('second', "timestamp") ORDER BY arrival_time DESC, topic_partition DESC, topic_offset DESC) AS rn
    FROM ({usable_stats_messages})) WHERE rn = 1
),
entries AS (
  SELECT l.symbol, epoch_us(date_trunc('second', l."timestamp")) AS end_us, e->>'$.window' AS "window",
         TRY_CAST(e->>'$.avg_price' AS DOUBLE) AS avg_price, TRY_CAST(e->>'$.std_price' AS DOUBLE) AS std_price
  FROM latest l, unnest(json_extract(l.arr, '$[*]')) AS t(e)
  WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.window') = 'VARCHAR'
    AND e->>'$.window' IN ('30s', '1m', '5m', '15m', '30m', '1h')
),
sec AS (SELECT symbol, us - us % 1000000 AS sec_us, avg(price) AS price FROM clean GROUP BY ALL)
SELECT en.symbol, make_timestamp(en.end_us) AS "timestamp",
       list({'window': en."window", 'zscore_price': CASE WHEN en.std_price <> 0 THEN (s.price - en.avg_price) / en.std_price END}
            ORDER BY CASE en."window" WHEN '30s' THEN 0 WHEN '1m' THEN 1 WHEN '5m' THEN 2 WHEN '15m' THEN 3 WHEN '30m' THEN 4 ELSE 5 END,
                     CASE WHEN en.std_price <> 0 THEN (s.price - en.avg_price) / en.std_price END) AS z_scores
FROM entries en JOIN sec s ON en.symbol = s.symbol AND en.end_us = s.sec_us
GROUP BY en.symbol, en.end_us
