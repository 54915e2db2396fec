-- Stored rows: entries of usable messages whose label is one of the six.
SELECT msg_id, symbol, "timestamp", "window", zscore_price FROM ({decode_zscore_messages})
WHERE "window" IN ('30s', '1m', '5m', '15m', '30m', '1h')
