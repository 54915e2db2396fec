-- Per-symbol position of each clean tick in (event_time, tick_id) order.
WITH clean AS ({clean_ticks})
SELECT tick_id, symbol, event_time, price, row_number() OVER (PARTITION BY symbol ORDER BY us, tick_id) AS seq FROM clean
