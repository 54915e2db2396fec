-- Windows that lost ticks to lateness: statistics without and with those ticks.
WITH late AS ({late_ticks}), c AS ({clean_ticks}),
lengths("window", len) AS (VALUES ('30s', 30000000), ('1m', 60000000), ('5m', 300000000),
                                   ('15m', 900000000), ('30m', 1800000000), ('1h', 3600000000)),
entries AS (
  SELECT c.symbol, make_timestamp(c.us - c.us % len + len) AS timestamp, lengths."window", c.price, late.tick_id IS NOT NULL AS missed
  FROM c CROSS JOIN lengths LEFT JOIN late ON late.tick_id = c.tick_id AND late."window" = lengths."window")
SELECT symbol, timestamp, "window", count(*) AS ticks, count(*) FILTER (missed) AS late_ticks,
       avg(price) FILTER (NOT missed) AS live_avg_price, stddev_samp(price) FILTER (NOT missed) AS live_std_price,
       avg(price) AS avg_price, stddev_samp(price) AS std_price
FROM entries GROUP BY symbol, timestamp, "window" HAVING count(*) FILTER (missed) > 0
