-- Hourly per-symbol counts and mean delays of found moves.
WITH m AS ({time_to_move})
SELECT symbol, make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 3600000000) AS hour, count(*) AS ticks,
       count(*) FILTER (WHERE higher_found) AS higher_found, count(*) FILTER (WHERE lower_found) AS lower_found,
       avg(higher_window) FILTER (WHERE higher_found) AS mean_higher, avg(lower_window) FILTER (WHERE lower_found) AS mean_lower
FROM m GROUP BY ALL
