-- Lower half of the brute-force look-ahead.
SELECT tick_id, symbol, "timestamp", lower_window, lower_found FROM ({time_to_move})
