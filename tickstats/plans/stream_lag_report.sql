-- Watermark lag, input, late and state rows of every streaming job and micro-batch.
WITH j AS (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS doc FROM stream_progress),
usable AS (
  SELECT doc->>'$.id' AS job_id, (doc->>'$.batchId')::BIGINT AS batch_id, (doc->>'$.timestamp')::TIMESTAMPTZ AS started_at, doc, landed_at, record_id
  FROM j
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.id') = 'VARCHAR' AND json_type(doc, '$.batchId') IN ('BIGINT', 'UBIGINT')
    AND regexp_full_match(doc->>'$.timestamp', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
),
latest AS (
  SELECT *, nullif((doc->>'$.eventTime.watermark')::TIMESTAMPTZ, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS watermark FROM usable
  QUALIFY row_number() OVER (PARTITION BY job_id, batch_id ORDER BY started_at DESC, landed_at DESC, record_id DESC) = 1
)
SELECT job_id, doc->>'$.name' AS job, batch_id, started_at, watermark, (epoch_us(started_at) - epoch_us(watermark)) / 1000000.0 AS lag_s,
  (doc->>'$.numInputRows')::BIGINT AS input_rows,
  coalesce(list_sum((doc->'$.stateOperators[*].numRowsDroppedByWatermark')::BIGINT[]), 0)::BIGINT AS late_rows,
  coalesce(list_sum((doc->'$.stateOperators[*].numRowsTotal')::BIGINT[]), 0)::BIGINT AS state_rows
FROM latest
