-- Statistics per symbol and 30-second tumbling window.
WITH clean AS ({clean_ticks})
SELECT symbol, make_timestamp(us - us % 30000000) AS window_start, make_timestamp(us - us % 30000000 + 30000000) AS window_end,
       avg(price) AS avg_price, stddev_samp(price) AS std_price
FROM clean GROUP BY symbol, us - us % 30000000
