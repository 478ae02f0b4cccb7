-- Commits whose offset is below the previous commit of the same consumer partition.
WITH c AS (SELECT DISTINCT * FROM committed_offsets),
l AS (
  SELECT *, lag("offset") OVER (PARTITION BY application_id, topic, "partition"
                                ORDER BY committed_at, "offset") AS previous_offset
  FROM c)
SELECT application_id, topic, "partition", committed_at, "offset", previous_offset,
       previous_offset - "offset" AS replayed
FROM l WHERE "offset" < previous_offset
