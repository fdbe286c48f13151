-- Distinct post records without usable text, with the first reason.
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS v FROM tweet_records
), r AS (
  SELECT "partition", "offset",
    CASE
      WHEN v IS NULL THEN 'null_value'
      WHEN coalesce(try(json_type(v)), '') <> 'OBJECT' THEN 'not_json'
      WHEN json_extract_string(v, '$.text') IS NULL THEN 'no_text'
    END AS reason
  FROM rec
)
SELECT * FROM r WHERE reason IS NOT NULL
