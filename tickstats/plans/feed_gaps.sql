-- Consecutive ticks of a symbol that lie more than 30 s apart.
WITH clean AS ({clean_ticks}),
pairs AS (SELECT symbol, us, lead(us) OVER (PARTITION BY symbol ORDER BY us, tick_id) AS next_us FROM clean)
SELECT symbol, make_timestamp(us) AS gap_start, make_timestamp(next_us) AS gap_end, (next_us - us) / 1e6 AS gap_s,
       next_us // 30000000 - us // 30000000 - 1 AS empty_windows
FROM pairs WHERE next_us - us > 30000000
