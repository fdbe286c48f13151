-- The distinct post records parsed once, with their UTC day and tags.
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS v FROM tweet_records
), parsed AS (
  SELECT topic, "partition", "offset", "timestamp",
    CASE WHEN try(json_type(v)) = 'OBJECT' THEN json_extract_string(v, '$.id') END AS id,
    CASE WHEN try(json_type(v)) = 'OBJECT' THEN json_extract_string(v, '$.text') END AS text
  FROM rec
)
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", id, text,
  CASE WHEN text IS NOT NULL THEN list_transform(
    list_filter(string_split(text, ' '), lambda t: contains(replace(t, '#_', ''), '#')),
    lambda t: regexp_replace(t, '[^A-Za-z0-9_]', '', 'g')) END AS tags,
  CAST(timezone('UTC', "timestamp") AS DATE) AS day
FROM parsed
