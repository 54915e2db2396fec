-- Per symbol and UTC hour: ticks, active 20-second buckets and the busiest bucket's ticks.
WITH clean AS ({clean_ticks}),
b AS (SELECT symbol, us - us % 3600000000 AS hour_us, us - us % 20000000 AS bucket, count(*) AS n FROM clean GROUP BY ALL)
SELECT symbol, make_timestamp(hour_us) AS hour, sum(n)::BIGINT AS ticks, count(*) AS active_buckets, max(n) AS max_bucket_ticks
FROM b GROUP BY symbol, hour_us
