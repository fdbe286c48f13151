-- Posts and the ten most frequent tags of each filter rule that the feed's envelopes list.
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
), matched AS (
  SELECT DISTINCT line_id, json_extract_string(rule, '$.id') AS rule_id, json_extract_string(rule, '$.tag') AS rule_tag
  FROM (
    SELECT line_id, unnest(json_extract(t, '$.matching_rules[*]')) AS rule FROM checked
    WHERE reason IS NULL AND json_type(t, '$.matching_rules') = 'ARRAY'
  ) WHERE json_type(rule) = 'OBJECT' AND json_extract_string(rule, '$.id') IS NOT NULL
), toks AS (
  SELECT line_id, unnest(string_split(json_extract_string(t, '$.data.text'), ' ')) AS token FROM checked WHERE reason IS NULL
), counts AS (
  SELECT rule_id, rule_tag, regexp_replace(token, '[^A-Za-z0-9_]', '', 'g') AS word, count(*) AS n
  FROM matched JOIN toks USING (line_id) WHERE contains(replace(token, '#_', ''), '#') GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rule_id, rule_tag ORDER BY n DESC, word) AS place FROM counts
), tops AS (
  SELECT rule_id, rule_tag, list(word ORDER BY place) AS hashtags FROM ranked WHERE place <= 10 GROUP BY ALL
), posts AS (
  SELECT rule_id, rule_tag, count(*) AS posts FROM matched GROUP BY ALL
)
SELECT p.rule_id, p.rule_tag, p.posts, coalesce(t.hashtags, []) AS hashtags
FROM posts p LEFT JOIN tops t ON p.rule_id = t.rule_id AND p.rule_tag IS NOT DISTINCT FROM t.rule_tag
