-- Per topic partition of both record tables: offsets present, range, gaps, re-reads.
WITH rows AS (
  SELECT topic, "partition", "offset" FROM tweet_records
  UNION ALL
  SELECT topic, "partition", "offset" FROM result_records
)
SELECT topic, "partition",
  count(DISTINCT "offset") AS records,
  min("offset") AS first_offset,
  max("offset") AS last_offset,
  max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
  count(*) - count(DISTINCT "offset") AS repeated_rows
FROM rows GROUP BY topic, "partition"
