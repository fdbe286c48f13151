-- Per tag, the ten tags whose records overlap most with its own, by shared / either.
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS v FROM tweet_records
), posts AS (
  SELECT topic, "partition", "offset",
    CASE WHEN try(json_type(v)) = 'OBJECT' THEN json_extract_string(v, '$.text') END AS text
  FROM rec
), tokens AS (
  SELECT topic, "partition", "offset", unnest(string_split(text, ' ')) AS token FROM posts WHERE text IS NOT NULL
), held AS (
  SELECT DISTINCT topic, "partition", "offset", regexp_replace(token, '[^A-Za-z0-9_]', '', 'g') AS word
  FROM tokens WHERE contains(replace(token, '#_', ''), '#')
), counts AS (
  SELECT word, count(*) AS posts FROM held GROUP BY 1
), pairs AS (
  SELECT a.word, b.word AS related, count(*) AS shared
  FROM held a JOIN held b USING (topic, "partition", "offset") WHERE a.word <> b.word GROUP BY 1, 2
), compared AS (
  SELECT p.word, related, shared, shared / (a.posts + b.posts - shared) AS similarity
  FROM pairs p JOIN counts a ON a.word = p.word JOIN counts b ON b.word = p.related
), ranked AS (
  SELECT word, row_number() OVER (PARTITION BY word ORDER BY similarity DESC, related) AS rank, related, shared, similarity
  FROM compared
)
SELECT word, rank, related, shared, similarity FROM ranked WHERE rank <= 10
