-- Each post table row published keyed by id, read back as key, id, text.
SELECT id AS key, id, text FROM tweet_archive
