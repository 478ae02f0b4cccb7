-- Running count of each kept record within its value's 10 s window, in arrival order.
WITH m AS (SELECT DISTINCT * FROM messages),
t AS (
  SELECT *, epoch_us(ts) AS us,
         max(epoch_us(ts)) OVER (PARTITION BY "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM m),
w AS (SELECT *, us // 10000000 * 10000000 AS ws FROM t WHERE value IS NOT NULL),
k AS (SELECT * FROM w WHERE NOT coalesce(ws + 10000000 + 86390000000 <= st, false))
SELECT "partition", "offset", value, make_timestamp(ws) AS window_start,
       row_number() OVER (PARTITION BY value, ws ORDER BY us, "partition", "offset") AS running_count
FROM k
