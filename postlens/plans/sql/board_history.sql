-- The affected board right after each valid message.
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM result_records
), dec AS (
  SELECT topic, "partition", "offset", value,
    CASE WHEN value IS NOT NULL AND try(json_type(decode(value))) = 'VARCHAR'
      THEN json_extract_string(decode(value), '$') END AS content
  FROM rec
), parts AS (
  SELECT *,
    CASE WHEN contains(content, '@@') THEN split_part(content, '@@', 1) END AS prefix,
    CASE WHEN contains(content, '@@') THEN substr(content, strpos(content, '@@') + 2) END AS payload,
    replace(CASE WHEN contains(content, '@@') THEN substr(content, strpos(content, '@@') + 2) END, '''', '"') AS jp
  FROM dec
), objects AS (
  SELECT *, payload <> '' AND coalesce(try(json_type(jp)), '') = 'OBJECT' AS is_object FROM parts
), entries AS (
  SELECT o.topic, o."partition", o."offset", e.id AS entry_id, e.key, e.value, e.type
  FROM objects o, LATERAL json_each(CASE WHEN o.is_object THEN o.jp ELSE '{}' END) e
), bad_entries AS (
  SELECT DISTINCT topic, "partition", "offset" FROM entries
  WHERE NOT (type = 'BIGINT' OR (type = 'UBIGINT' AND value::UBIGINT <= 9223372036854775807))
), checked AS (
  SELECT o.topic, o."partition", o."offset", o.jp,
    CASE o.prefix WHEN 'hashtag_result' THEN 'hashtag' WHEN 'classification_result' THEN 'classification'
      WHEN 'emotion_result' THEN 'emotion' END AS kind,
    CASE
      WHEN o.value IS NULL THEN 'null_value'
      WHEN o.content IS NULL THEN 'unquoted'
      WHEN NOT contains(o.content, '@@') THEN 'no_delimiter'
      WHEN o.prefix NOT IN ('hashtag_result', 'classification_result', 'emotion_result') THEN 'unknown_prefix'
      WHEN NOT o.is_object OR b."offset" IS NOT NULL THEN 'bad_payload'
    END AS reason
  FROM objects o LEFT JOIN bad_entries b USING (topic, "partition", "offset")
), valid AS (
  SELECT * FROM checked WHERE reason IS NULL
), valid_entries AS (
  SELECT v.topic, v."partition", v."offset", v.kind,
    (row_number() OVER (PARTITION BY v.topic, v."partition", v."offset" ORDER BY e.entry_id) - 1)::BIGINT AS position,
    e.key, e.value::BIGINT AS count
  FROM valid v JOIN entries e USING (topic, "partition", "offset")
), domains AS (
  SELECT * FROM (VALUES
    ('classification', 0, 'Family & Relationships'), ('classification', 1, 'Society & Culture'),
    ('classification', 2, 'Entertainment & Music'), ('classification', 3, 'Business & Finance'),
    ('classification', 4, 'Health'), ('classification', 5, 'Sports'),
    ('classification', 6, 'Education & Reference'), ('classification', 7, 'Politics & Government'),
    ('classification', 8, 'Science & Mathematics'), ('classification', 9, 'Computers & Internet'),
    ('emotion', 0, 'anger'), ('emotion', 1, 'disgust'), ('emotion', 2, 'fear'),
    ('emotion', 3, 'joy'), ('emotion', 4, 'neutral'), ('emotion', 5, 'sadness'),
    ('emotion', 6, 'surprise')
  ) d(kind, position, label)
), last_hashtag AS (
  SELECT topic, "partition", "offset" FROM valid WHERE kind = 'hashtag'
  ORDER BY "offset" DESC, "partition" DESC, topic DESC LIMIT 1
), hashtag_board AS (
  SELECT (e.position + 1)::BIGINT AS rank, e.key AS word, e.count
  FROM valid_entries e JOIN last_hashtag USING (topic, "partition", "offset")
), label_latest AS (
  SELECT kind, key AS label, count FROM (
    SELECT kind, key, count, row_number() OVER (
      PARTITION BY kind, key ORDER BY "offset" DESC, "partition" DESC, topic DESC, position DESC) AS rn
    FROM valid_entries WHERE kind <> 'hashtag'
  ) WHERE rn = 1
), label_boards AS (
  SELECT d.kind, d.position::BIGINT AS position, d.label, coalesce(l.count, 0)::BIGINT AS count
  FROM domains d LEFT JOIN label_latest l ON l.kind = d.kind AND l.label = d.label
)
, last_entries AS (
  SELECT topic, "partition", "offset", key, arg_max(count, position) AS count
  FROM valid_entries GROUP BY topic, "partition", "offset", key
), grid AS (
  SELECT v.topic, v."partition", v."offset", v.kind, d.position, d.label, e.count
  FROM valid v JOIN domains d ON d.kind = v.kind
  LEFT JOIN last_entries e ON e.topic = v.topic AND e."partition" = v."partition" AND e."offset" = v."offset" AND e.key = d.label
)
SELECT topic, "partition", "offset", kind, position, key AS label, count FROM valid_entries WHERE kind = 'hashtag'
UNION ALL
SELECT topic, "partition", "offset", kind, position::BIGINT, label,
  coalesce(last_value(count IGNORE NULLS) OVER (
    PARTITION BY kind, label ORDER BY "offset", "partition", topic ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT AS count
FROM grid
