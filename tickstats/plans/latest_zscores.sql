-- Newest stored z-score per symbol and window label.
SELECT symbol, "window", "timestamp", zscore_price, msg_id FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, "window" ORDER BY "timestamp" DESC) AS rn FROM ({upsert_zscores})
) WHERE rn = 1
