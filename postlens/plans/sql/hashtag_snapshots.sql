-- After each UTC day of records (batch 0 = first day present), the top ten tags so far.
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS v FROM tweet_records
), posts AS (
  SELECT floor(epoch_us("timestamp") / 86400000000)::BIGINT AS day,
    CASE WHEN try(json_type(v)) = 'OBJECT' THEN json_extract_string(v, '$.text') END AS text
  FROM rec
), batches AS (
  SELECT day, (row_number() OVER (ORDER BY day) - 1)::BIGINT AS batch_id FROM (SELECT DISTINCT day FROM posts)
), tokens AS (
  SELECT day, unnest(string_split(text, ' ')) AS token FROM posts WHERE text IS NOT NULL
), daily AS (
  SELECT day, regexp_replace(token, '[^A-Za-z0-9_]', '', 'g') AS word, count(*) AS n
  FROM tokens WHERE contains(replace(token, '#_', ''), '#') GROUP BY 1, 2
), running AS (
  SELECT b.batch_id, d.word, sum(d.n)::BIGINT AS count
  FROM batches b JOIN daily d ON d.day <= b.day GROUP BY 1, 2
), ranked AS (
  SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY count DESC, word) AS rank, word, count
  FROM running
)
SELECT batch_id, rank, word, count FROM ranked WHERE rank <= 10
