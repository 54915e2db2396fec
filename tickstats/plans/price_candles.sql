-- Open, high, low and close price per symbol, window length and window.
WITH clean AS ({clean_ticks}),
specs("window", len) AS (VALUES ('30s', 30000000), ('1m', 60000000), ('5m', 300000000),
                                 ('15m', 900000000), ('30m', 1800000000), ('1h', 3600000000))
SELECT symbol, "window", make_timestamp(us - us % len) AS window_start, make_timestamp(us - us % len + len) AS window_end,
       first(price ORDER BY us, tick_id) AS "open", max(price) AS high, min(price) AS low,
       last(price ORDER BY us, tick_id) AS "close", count(*) AS ticks
FROM clean, specs
GROUP BY symbol, "window", us - us % len, len
