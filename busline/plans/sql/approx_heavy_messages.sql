-- Texts making up at least 1% of their UTC day's non-null messages, with exact counts.
WITH m AS (SELECT DISTINCT * FROM messages),
c AS (
  SELECT DATE '1970-01-01' + (epoch_us(ts) // 86400000000)::INTEGER AS day, value, count(*) AS n
  FROM m WHERE value IS NOT NULL GROUP BY ALL),
d AS (SELECT day, sum(n) AS total FROM c GROUP BY day)
SELECT c.day, c.value, c.n AS est_records FROM c JOIN d USING (day) WHERE c.n >= d.total * 0.01
