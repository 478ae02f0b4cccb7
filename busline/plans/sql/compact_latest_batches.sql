-- Latest batch record per partition and key; a null value deletes the key.
WITH m AS (SELECT DISTINCT * FROM delivery_batches WHERE key IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS rn FROM m)
SELECT key, "partition", "offset", ts, value FROM r WHERE rn = 1 AND value IS NOT NULL
