-- Occurrences of every cleaned tag over the distinct post records.
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS v FROM tweet_records
), posts AS (
  SELECT "partition", "offset",
    CASE WHEN try(json_type(v)) = 'OBJECT' THEN json_extract_string(v, '$.text') END AS text
  FROM rec
), toks AS (
  SELECT "partition", "offset", string_split(text, ' ') AS t FROM posts WHERE text IS NOT NULL
), tokens AS (
  SELECT "partition", "offset", unnest(range(len(t)))::BIGINT AS pos, unnest(t) AS token FROM toks
)
SELECT regexp_replace(token, '[^A-Za-z0-9_]', '', 'g') AS word, count(*) AS count FROM tokens WHERE contains(replace(token, '#_', ''), '#') GROUP BY 1
