-- Top ten tags over every row of the bounded post table.
WITH toks AS (
  SELECT unnest(string_split(text, ' ')) AS token FROM tweet_archive WHERE text IS NOT NULL
), counts AS (
  SELECT regexp_replace(token, '[^A-Za-z0-9_]', '', 'g') AS word, count(*) AS count
  FROM toks WHERE contains(replace(token, '#_', ''), '#') GROUP BY 1
)
SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 10
