-- Posts with two or more usable hand labels of a kind, and how many carry one label only.
WITH labels AS (
  SELECT 'classification' AS kind, id, annotator, labeled_at, lower(trim(topic)) AS l FROM tweet_labels
  WHERE lower(trim(topic)) IN ('family & relationships', 'society & culture', 'entertainment & music',
    'business & finance', 'health', 'sports', 'education & reference', 'politics & government',
    'science & mathematics', 'computers & internet')
  UNION ALL
  SELECT 'emotion', id, annotator, labeled_at, lower(trim(emotion)) FROM tweet_labels
  WHERE lower(trim(emotion)) IN ('anger', 'disgust', 'fear', 'joy', 'neutral', 'sadness', 'surprise')
), per_post AS (
  SELECT kind, id, count(*) AS n, count(DISTINCT l) AS labels
  FROM (SELECT DISTINCT kind, id, annotator, labeled_at, l FROM labels) GROUP BY kind, id
)
SELECT k.kind, count(p.id) AS posts, count(p.id) FILTER (WHERE p.labels = 1) AS agreeing
FROM (VALUES ('classification'), ('emotion')) k(kind)
LEFT JOIN per_post p ON p.kind = k.kind AND p.n >= 2
GROUP BY k.kind
