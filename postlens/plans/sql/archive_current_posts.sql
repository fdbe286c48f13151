-- Each post of the archive in its latest version; versions share the first id of their history.
WITH versions AS (
  SELECT DISTINCT ON (id) coalesce(edit_history_tweet_ids[1], id) AS original_id, id, text, len(edit_history_tweet_ids) AS edits
  FROM tweet_archive
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY original_id) AS versions,
    row_number() OVER (PARTITION BY original_id ORDER BY edits DESC, length(id) DESC, id DESC) AS place
  FROM versions
)
SELECT original_id, id, text, versions FROM ranked WHERE place = 1
