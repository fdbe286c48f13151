-- Every row of the bounded post table as (id, text).
SELECT id, text FROM tweet_archive
