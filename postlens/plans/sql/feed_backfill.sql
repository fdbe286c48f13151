-- Every distinct feed line that yields a post, unwrapped to its post fields.
WITH lines AS (
  SELECT DISTINCT line_id, trim(raw, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t FROM feed_lines
), checked AS (
  SELECT line_id, t,
    CASE
      WHEN t IS NULL OR t = '' THEN 'blank'
      WHEN coalesce(try(json_type(t)), '') <> 'OBJECT' THEN 'not_json'
      WHEN json_exists(t, '$.errors') AND NOT json_exists(t, '$.data') THEN 'error'
      WHEN NOT json_exists(t, '$.data') OR json_type(t, '$.data') <> 'OBJECT' THEN 'no_data'
    END AS reason
  FROM lines
), posts AS (
  SELECT line_id,
    json_extract_string(t, '$.data.id') AS id,
    json_extract_string(t, '$.data.text') AS text,
    CASE WHEN json_type(t, '$.data.edit_history_tweet_ids') = 'ARRAY'
      THEN json_extract_string(t, '$.data.edit_history_tweet_ids[*]') END AS edit_history_tweet_ids
  FROM checked WHERE reason IS NULL
)
SELECT * FROM posts
