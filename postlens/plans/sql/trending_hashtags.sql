-- Per hour of record time, the ten tags with the highest 24 * count - count of the 24 hours before.
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS v FROM tweet_records
), posts AS (
  SELECT floor(epoch_us("timestamp") / 3600000000)::BIGINT AS hour,
    CASE WHEN try(json_type(v)) = 'OBJECT' THEN json_extract_string(v, '$.text') END AS text
  FROM rec
), tokens AS (
  SELECT hour, unnest(string_split(text, ' ')) AS token FROM posts WHERE text IS NOT NULL
), hourly AS (
  SELECT hour, regexp_replace(token, '[^A-Za-z0-9_]', '', 'g') AS word, count(*) AS n
  FROM tokens WHERE contains(replace(token, '#_', ''), '#') GROUP BY 1, 2
), compared AS (
  SELECT a.hour, a.word, a.n AS count, coalesce(sum(b.n), 0)::BIGINT AS previous
  FROM hourly a LEFT JOIN hourly b ON b.word = a.word AND b.hour BETWEEN a.hour - 24 AND a.hour - 1
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY 24 * count - previous DESC, word) AS rank
  FROM compared WHERE 24 * count > previous
)
SELECT make_timestamptz(hour * 3600000000) AS hour, rank, word, count, previous FROM ranked WHERE rank <= 10
