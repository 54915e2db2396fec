-- Times to move after extreme and ordinary boundary scores.
WITH scores AS ({zscores_flat}), moves AS ({time_to_move}),
entries AS (
  SELECT s."window", s.zscore_price AS z, m.*
  FROM scores s JOIN moves m ON m.symbol = s.symbol AND m.timestamp >= s.timestamp AND m.timestamp < s.timestamp + INTERVAL 1 SECOND
  WHERE s.zscore_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.symbol, s.timestamp, s."window" ORDER BY m.timestamp, m.tick_id) = 1)
SELECT "window", CASE WHEN z >= 3 - 1e-6 THEN 'up' WHEN z <= -3 + 1e-6 THEN 'down' ELSE 'none' END AS alert, count(*) AS scores,
       count(*) FILTER (higher_found) AS higher_found, count(*) FILTER (lower_found) AS lower_found,
       avg(higher_window) FILTER (higher_found) AS mean_higher, avg(lower_window) FILTER (lower_found) AS mean_lower
FROM entries GROUP BY ALL
