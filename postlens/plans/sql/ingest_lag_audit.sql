-- Per UTC hour of receipt: lines, messages, posts, posts on the posts topic and receipt-to-topic delay.
WITH lines AS (
  SELECT DISTINCT line_id, received_at, trim(raw, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t
  FROM feed_lines
), checked AS (
  SELECT line_id, received_at, t,
    CASE
      WHEN t IS NULL OR t = '' THEN 'blank'
      WHEN coalesce(try(json_type(t)), '') <> 'OBJECT' THEN 'not_json'
      WHEN json_exists(t, '$.errors') AND NOT json_exists(t, '$.data') THEN 'error'
      WHEN NOT json_exists(t, '$.data') OR json_type(t, '$.data') <> 'OBJECT' THEN 'no_data'
    END AS reason
  FROM lines
), received AS (
  SELECT line_id, received_at, coalesce(t <> '', false) AS is_message, reason IS NULL AS yields_post,
    CASE WHEN reason IS NULL THEN json_extract_string(t, '$.data.id') END AS id
  FROM checked
), first_record AS (
  SELECT id, min("timestamp") AS published_at FROM (
    SELECT CASE WHEN try(json_type(decode(value))) = 'OBJECT' THEN json_extract_string(decode(value), '$.id') END AS id,
      "timestamp"
    FROM tweet_records
  ) WHERE id IS NOT NULL GROUP BY id
), joined AS (
  SELECT CAST(timezone('UTC', r.received_at) AS DATE) AS day,
    CAST(hour(timezone('UTC', r.received_at)) AS INTEGER) AS hour,
    r.is_message, r.yields_post,
    CASE WHEN r.yields_post AND f.published_at IS NOT NULL
      THEN epoch_us(f.published_at) - epoch_us(r.received_at) END AS lag
  FROM received r LEFT JOIN first_record f ON f.id = r.id
)
SELECT day, hour, count(*) AS lines, count(*) FILTER (WHERE is_message) AS messages,
  count(*) FILTER (WHERE yields_post) AS posts, count(lag) AS forwarded,
  CAST(sum(lag) AS BIGINT) AS lag_us_sum, max(lag) AS lag_us_max
FROM joined GROUP BY day, hour
