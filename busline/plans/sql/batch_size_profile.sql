-- Complete batch sizes per queue from the topic compacted to its latest record per key.
WITH m AS (SELECT DISTINCT * FROM delivery_batches WHERE key IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS rn FROM m),
latest AS (SELECT key, value FROM r WHERE rn = 1 AND value IS NOT NULL),
s AS (
  SELECT CASE WHEN json_valid(key) AND json_type(key) = 'OBJECT' THEN json_extract_string(key, '$.key') END AS queue,
         CASE WHEN NOT json_valid(value) THEN NULL
              WHEN json_type(value) = 'ARRAY' THEN json_array_length(value)
              WHEN json_type(value) = 'OBJECT' THEN 1 END AS size
  FROM latest)
SELECT queue, count(*) AS windows, sum(size) AS items, max(size)::INTEGER AS max_items,
       sum(size) / count(*) AS avg_items
FROM s WHERE queue IS NOT NULL AND size IS NOT NULL GROUP BY queue
