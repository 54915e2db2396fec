-- Daily z-score distribution per symbol and window label.
SELECT symbol, "window", CAST(make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 86400000000) AS DATE) AS day,
       count(*) AS scored, count(*) FILTER (WHERE zscore_price IS NULL) AS undefined, avg(zscore_price) AS mean_z,
       max(abs(zscore_price)) AS max_abs_z, count(*) FILTER (WHERE abs(zscore_price) >= 3) AS beyond_3
FROM ({zscores_flat}) GROUP BY ALL
