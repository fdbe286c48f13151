-- Tag occurrences per UTC day of record time over the distinct post records.
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS v FROM tweet_records
), posts AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
    CASE WHEN try(json_type(v)) = 'OBJECT' THEN json_extract_string(v, '$.text') END AS text
  FROM rec
), tokens AS (
  SELECT day, unnest(string_split(text, ' ')) AS token FROM posts WHERE text IS NOT NULL
)
SELECT day, regexp_replace(token, '[^A-Za-z0-9_]', '', 'g') AS word, count(*) AS count
FROM tokens WHERE contains(replace(token, '#_', ''), '#') GROUP BY 1, 2
