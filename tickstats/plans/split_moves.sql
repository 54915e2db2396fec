-- Time-to-move rows as one row per tick and direction.
WITH m AS ({time_to_move})
SELECT tick_id, symbol, "timestamp", 'higher' AS direction, higher_window AS "window", higher_found AS found FROM m
UNION ALL
SELECT tick_id, symbol, "timestamp", 'lower', lower_window, lower_found FROM m
