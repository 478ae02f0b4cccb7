-- Latest committed position per consumer partition, partition end and records still to read.
WITH c AS (SELECT DISTINCT * FROM committed_offsets),
p AS (
  SELECT application_id, topic, "partition", "offset" AS position, committed_at AS last_commit_at
  FROM (SELECT *, row_number() OVER (PARTITION BY application_id, topic, "partition"
                                     ORDER BY committed_at DESC, "offset" DESC) AS rn FROM c)
  WHERE rn = 1),
ids AS (
  SELECT DISTINCT 'messages' AS topic, "partition", "offset" FROM messages
  UNION SELECT DISTINCT 'delivery_requests', "partition", "offset" FROM delivery_requests
  UNION SELECT DISTINCT 'delivery_batches', "partition", "offset" FROM delivery_batches),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM ids GROUP BY ALL),
r AS (
  SELECT p.application_id, p.topic, p."partition", count(i."offset") AS pending
  FROM p LEFT JOIN ids i
    ON i.topic = p.topic AND i."partition" = p."partition"
   AND (p.position = -1 OR i."offset" >= p.position)
  GROUP BY ALL)
SELECT p.application_id, p.topic, p."partition", p.position, p.last_commit_at, e.end_offset,
       r.pending
FROM p LEFT JOIN e USING (topic, "partition") JOIN r USING (application_id, topic, "partition")
