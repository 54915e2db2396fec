-- Tumbling statistics at six resolutions as flat labelled rows.
WITH clean AS ({clean_ticks}),
specs(ord, "window", len) AS (VALUES (0, '30s', 30000000), (1, '1m', 60000000), (2, '5m', 300000000),
                                      (3, '15m', 900000000), (4, '30m', 1800000000), (5, '1h', 3600000000))
SELECT symbol, "window", make_timestamp(us - us % len) AS window_start, make_timestamp(us - us % len + len) AS window_end,
       avg(price) AS avg_price, stddev_samp(price) AS std_price
FROM clean, specs
GROUP BY symbol, "window", us - us % len, len
