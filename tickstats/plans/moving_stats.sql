-- One multi-resolution record per symbol and window end, entries ordered by length.
WITH clean AS ({clean_ticks}),
specs(ord, "window", len) AS (VALUES (0, '30s', 30000000), (1, '1m', 60000000), (2, '5m', 300000000),
                                      (3, '15m', 900000000), (4, '30m', 1800000000), (5, '1h', 3600000000)),
flat AS (
  SELECT symbol, ord, "window", us - us % len + len AS end_us, avg(price) AS avg_price, stddev_samp(price) AS std_price
  FROM clean, specs GROUP BY ALL
)
SELECT symbol, make_timestamp(end_us) AS "timestamp",
       list({'window': "window", 'avg_price': avg_price, 'std_price': std_price} ORDER BY ord) AS stats
FROM flat GROUP BY symbol, end_us
