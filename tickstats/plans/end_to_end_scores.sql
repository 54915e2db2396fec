-- Flat z-scores computed from the valid poller responses (fetch_id as tick id).
WITH clean AS (SELECT fetch_id AS tick_id, symbol, price, epoch_us(received_at) AS us FROM ({classified_quotes}) WHERE reason IS NULL),
specs(ord, "window", len) AS (VALUES (0, '30s', 30000000), (1, '1m', 60000000), (2, '5m', 300000000),
                                      (3, '15m', 900000000), (4, '30m', 1800000000), (5, '1h', 3600000000)),
flat AS (
  SELECT symbol, ord, "window", us - us % len + len AS end_us, avg(price) AS avg_price, stddev_samp(price) AS std_price
  FROM clean, specs GROUP BY ALL
),
sec AS (SELECT symbol, us - us % 1000000 AS sec_us, avg(price) AS price FROM clean GROUP BY ALL)
SELECT f.symbol, make_timestamp(f.end_us) AS "timestamp", f."window",
       CASE WHEN f.std_price <> 0 THEN (s.price - f.avg_price) / f.std_price END AS zscore_price
FROM flat f JOIN sec s ON f.symbol = s.symbol AND f.end_us = s.sec_us
