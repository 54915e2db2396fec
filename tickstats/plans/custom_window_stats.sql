-- Multi-resolution records for the windows 10s, 45s, 2m and 1d.
WITH clean AS ({clean_ticks}),
specs(ord, "window", len) AS (VALUES (0, '10s', 10000000), (1, '45s', 45000000), (2, '2m', 120000000), (3, '1d', 86400000000)),
flat AS (
  SELECT symbol, ord, "window", us - us % len + len AS end_us, avg(price) AS avg_price, stddev_samp(price) AS std_price
  FROM clean, specs GROUP BY ALL
)
SELECT symbol, make_timestamp(end_us) AS "timestamp",
       list({'window': "window", 'avg_price': avg_price, 'std_price': std_price} ORDER BY ord) AS stats
FROM flat GROUP BY symbol, end_us
