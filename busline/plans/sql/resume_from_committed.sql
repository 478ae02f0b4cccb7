-- Messages at or past the text-counter's latest committed position per partition.
WITH c AS (SELECT DISTINCT * FROM committed_offsets
           WHERE application_id = 'text-counter' AND topic = 'messages'),
p AS (
  SELECT "partition", "offset" AS position
  FROM (SELECT *, row_number() OVER (PARTITION BY "partition"
                                     ORDER BY committed_at DESC, "offset" DESC) AS rn FROM c)
  WHERE rn = 1)
SELECT m.* FROM (SELECT DISTINCT * FROM messages) m LEFT JOIN p USING ("partition")
WHERE p.position IS NULL OR p.position = -1 OR m."offset" >= p.position
