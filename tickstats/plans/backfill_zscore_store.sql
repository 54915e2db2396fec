-- Stored scores, and recomputed ones where none is stored.
WITH stored AS ({upsert_zscores}), computed AS ({zscores_flat})
SELECT symbol, "timestamp", "window", zscore_price, 'stored' AS source FROM stored
UNION ALL
SELECT symbol, "timestamp", "window", zscore_price, 'backfilled' FROM computed ANTI JOIN stored USING (symbol, "timestamp", "window")
