-- Volume, ranges, nulls and out-of-order records per topic partition.
WITH m AS (
  SELECT DISTINCT 'messages' AS topic, * FROM messages
  UNION ALL SELECT DISTINCT 'delivery_requests', * FROM delivery_requests
  UNION ALL SELECT DISTINCT 'delivery_batches', * FROM delivery_batches),
t AS (
  SELECT *, epoch_us(ts) AS us,
         max(epoch_us(ts)) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM m)
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, min(ts) AS min_ts, max(ts) AS max_ts,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE us < st) AS late,
       max((st - us) / 1e6) FILTER (WHERE us < st) AS max_lateness_s
FROM t GROUP BY topic, "partition"
