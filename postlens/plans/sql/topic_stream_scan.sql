-- One row per distinct record of the posts topic, key and value as text, time in UTC.
SELECT DISTINCT topic, "partition", "offset", decode(key) AS key, decode(value) AS value,
  timezone('UTC', "timestamp") AS "timestamp"
FROM tweet_records
