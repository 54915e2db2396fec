-- Higher half of the brute-force look-ahead.
SELECT tick_id, symbol, "timestamp", higher_window, higher_found FROM ({time_to_move})
