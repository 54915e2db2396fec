-- Defined boundary z-scores at least 3 deviations from the window mean.
SELECT symbol, "timestamp", "window", zscore_price, CASE WHEN zscore_price > 0 THEN 'up' ELSE 'down' END AS direction
FROM ({zscores_flat}) WHERE zscore_price IS NOT NULL AND abs(zscore_price) >= 3.0
