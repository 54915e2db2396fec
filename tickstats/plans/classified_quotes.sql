-- Every poller response with its decoded symbol and price and the first failing check.
WITH f AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS j FROM quote_fetches),
c AS (SELECT *, json_type(j, '$.symbol') AS st, json_type(j, '$.price') AS pt, j->>'$.symbol' AS sym, j->>'$.price' AS ptext FROM f),
r AS (
  SELECT *, CASE
      WHEN pt IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(ptext AS DOUBLE)
      WHEN pt = 'VARCHAR' AND regexp_matches(ptext, '^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(ptext, E' \t\n\r') AS DOUBLE)
    END AS price_v
  FROM c
)
SELECT fetch_id, poller, request_symbol, received_at, http_status, elapsed_ms, sym AS symbol, price_v AS price,
  CASE WHEN http_status IS NULL THEN 'no_response'
       WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_status'
       WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
       WHEN st IS DISTINCT FROM 'VARCHAR' OR regexp_matches(sym, '^\s*$') THEN 'missing_symbol'
       WHEN pt IS NULL OR pt = 'NULL' THEN 'missing_price'
       WHEN price_v IS NULL AND NOT (pt = 'VARCHAR' AND regexp_matches(ptext, '^\s*[+-]?(?i:nan|inf|infinity)\s*$')) THEN 'bad_price'
       WHEN price_v IS NULL OR isnan(price_v) OR isinf(price_v) THEN 'non_finite_price'
  END AS reason
FROM r
