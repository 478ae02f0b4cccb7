-- Printed lines of final 1 min concatenations with 1 s grace.
WITH m AS (SELECT DISTINCT * FROM messages),
t AS (
  SELECT value, epoch_us(ts) AS us,
         max(epoch_us(ts)) OVER (PARTITION BY "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM m),
w AS (SELECT value, us // 60000000 * 60000000 AS ws, st FROM t WHERE value IS NOT NULL),
g AS (
  SELECT value, ws, count(*) AS n FROM w
  WHERE NOT coalesce(ws + 61000000 <= st, false)
  GROUP BY value, ws)
SELECT value, make_timestamp(ws) AS window_start,
       '[' || value || '@' || (ws // 1000)::VARCHAR || '/' || ((ws + 60000000) // 1000)::VARCHAR
           || '], ' || repeat(value, n::INTEGER) AS line
FROM g
WHERE ws + 61000000 <= (SELECT max(epoch_us(ts)) FROM messages)
