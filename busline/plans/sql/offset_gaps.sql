-- Maximal runs of absent offsets inside each topic partition.
WITH ids AS (
  SELECT DISTINCT 'messages' AS topic, "partition", "offset" FROM messages
  UNION SELECT DISTINCT 'delivery_requests', "partition", "offset" FROM delivery_requests
  UNION SELECT DISTINCT 'delivery_batches', "partition", "offset" FROM delivery_batches),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM ids)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
