-- Batch keys read back as JSON {key, window_start, window_end}; fields null when unreadable.
WITH b AS (SELECT DISTINCT key, "partition", "offset" FROM delivery_batches),
j AS (SELECT *, CASE WHEN json_valid(key) AND json_type(key) = 'OBJECT' THEN key END AS k FROM b)
SELECT "partition", "offset", key AS batch_key,
       json_extract_string(k, '$.key') AS queue,
       TRY_CAST(json_extract_string(k, '$.window_start') AS TIMESTAMPTZ) AS window_start,
       TRY_CAST(json_extract_string(k, '$.window_end') AS TIMESTAMPTZ) AS window_end
FROM j
