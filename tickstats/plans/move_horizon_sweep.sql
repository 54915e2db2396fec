-- Per symbol and horizon (1, 5, 20, 60 s): ticks, and how many find a strictly higher,
-- a strictly lower, and both prices within the horizon (brute force over 60 s).
WITH clean AS ({clean_ticks}),
d AS (
  SELECT a.tick_id, a.symbol,
         min(b.us - a.us) FILTER (WHERE b.price > a.price) AS up,
         min(b.us - a.us) FILTER (WHERE b.price < a.price) AS down
  FROM clean a LEFT JOIN clean b
    ON a.symbol = b.symbol AND b.us BETWEEN a.us AND a.us + 60000000 AND (b.us > a.us OR b.tick_id > a.tick_id)
  GROUP BY a.tick_id, a.symbol
),
h(horizon_s) AS (VALUES (1), (5), (20), (60))
SELECT symbol, horizon_s, count(*) AS ticks,
       count(*) FILTER (WHERE up <= horizon_s * 1000000) AS higher_found,
       count(*) FILTER (WHERE down <= horizon_s * 1000000) AS lower_found,
       count(*) FILTER (WHERE up <= horizon_s * 1000000 AND down <= horizon_s * 1000000) AS both_found
FROM d CROSS JOIN h GROUP BY symbol, horizon_s
