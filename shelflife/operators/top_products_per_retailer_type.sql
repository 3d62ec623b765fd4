WITH counts AS (
  SELECT retailer_type, food_detail, count(*) AS items
  FROM published_items
  WHERE retailer_type IS NOT NULL AND food_detail IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY retailer_type ORDER BY items DESC, food_detail) AS position
  FROM counts
)
SELECT retailer_type, CAST(position AS INTEGER) AS position, food_detail, CAST(items AS BIGINT) AS items
FROM ranked WHERE position <= 3
