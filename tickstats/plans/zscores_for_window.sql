-- Stored z-scores of the 1h collection.
SELECT symbol, "timestamp", zscore_price, msg_id FROM ({upsert_zscores}) WHERE "window" = '1h'
