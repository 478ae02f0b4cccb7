-- Messages from the first offset per partition stamped at or after 2024-03-07 00:00 UTC.
WITH m AS (SELECT DISTINCT * FROM messages),
s AS (SELECT "partition", min("offset") AS start FROM m
      WHERE ts >= TIMESTAMPTZ '2024-03-07 00:00:00+00' GROUP BY ALL)
SELECT m.* FROM m JOIN s USING ("partition") WHERE m."offset" >= s.start
