WITH versions AS (
  SELECT id, count(*) AS copies
  FROM discarded_items
  WHERE id IS NOT NULL
  GROUP BY id, date_collected, retailer_type, retailer_detail, food_type, food_detail, label_type,
    label_language, label_date, approximate_dollar_value, image_id, collection_lat, collection_long,
    label_explanation
), per_id AS (
  SELECT id, sum(copies) AS rows, count(*) AS versions
  FROM versions
  GROUP BY id
)
SELECT id, CAST(rows AS BIGINT) AS rows, CAST(versions AS BIGINT) AS versions,
  CASE WHEN versions = 1 THEN 'exact_repeat' ELSE 'reused_id' END AS kind
FROM per_id
WHERE rows > 1
