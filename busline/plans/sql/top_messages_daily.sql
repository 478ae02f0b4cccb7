-- Ten most frequent texts per UTC day, ties by text.
WITH m AS (SELECT DISTINCT * FROM messages),
c AS (
  SELECT DATE '1970-01-01' + (epoch_us(ts) // 86400000000)::INTEGER AS day, value, count(*) AS records
  FROM m WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY records DESC, value) AS rank FROM c)
SELECT day, rank, value, records FROM r WHERE rank <= 10
