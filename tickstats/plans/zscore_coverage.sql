-- Share of closed windows that get a z-score, per symbol and window label.
WITH clean AS ({clean_ticks}),
specs(ord, "window", len) AS (VALUES (0, '30s', 30000000), (1, '1m', 60000000), (2, '5m', 300000000),
                                      (3, '15m', 900000000), (4, '30m', 1800000000), (5, '1h', 3600000000)),
flat AS (
  SELECT symbol, "window", us - us % len + len AS end_us, stddev_samp(price) AS std_price
  FROM clean, specs GROUP BY symbol, "window", us - us % len + len
),
sec AS (SELECT DISTINCT symbol, us - us % 1000000 AS sec_us FROM clean)
SELECT f.symbol, f."window", count(*) AS windows, count(s.sec_us) AS scored,
       count(*) FILTER (WHERE s.sec_us IS NOT NULL AND f.std_price IS NOT NULL AND f.std_price <> 0) AS defined,
       count(s.sec_us)::DOUBLE / count(*) AS coverage
FROM flat f LEFT JOIN sec s ON f.symbol = s.symbol AND f.end_us = s.sec_us
GROUP BY f.symbol, f."window"
