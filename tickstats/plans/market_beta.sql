-- Each symbol's minute changes against those of the symbol with the most ticks.
WITH clean AS ({clean_ticks}),
leader AS (SELECT symbol FROM clean GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1),
closes AS (SELECT symbol, us // 60000000 AS minute, ln(last(price ORDER BY us, tick_id)) AS own FROM clean GROUP BY ALL),
both_ AS (
  SELECT c.symbol, c.own - lag(c.own) OVER w AS x, l.own - lag(l.own) OVER w AS y
  FROM closes c JOIN closes l ON c.minute = l.minute AND l.symbol = (FROM leader)
  WINDOW w AS (PARTITION BY c.symbol ORDER BY c.minute)
),
sums AS (
  SELECT s.symbol, count(x) AS changes, covar_samp(x, y) AS together, var_samp(x) AS own, var_samp(y) AS lead_
  FROM (SELECT DISTINCT symbol FROM clean) s LEFT JOIN both_ USING (symbol) GROUP BY s.symbol
)
SELECT symbol, (FROM leader) AS leader, changes,
       CASE WHEN changes > 1 AND lead_ >= 1e-18 THEN together / lead_ END AS beta,
       CASE WHEN changes > 1 AND lead_ >= 1e-18 AND own >= 1e-18 THEN together / sqrt(own * lead_) END AS correlation
FROM sums WHERE symbol <> (FROM leader)
