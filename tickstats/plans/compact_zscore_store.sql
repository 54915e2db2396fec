-- Stored scores per label, and those that remain with one per symbol and boundary.
WITH stored AS ({load_zscores})
SELECT "window", count(*) AS stored_rows, count(DISTINCT (symbol, timestamp)) AS kept_rows,
       count(*) - count(DISTINCT (symbol, timestamp)) AS removed_rows
FROM stored GROUP BY "window"
