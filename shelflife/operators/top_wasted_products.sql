WITH counts AS (
  SELECT food_detail, count(*) AS items FROM published_items WHERE food_detail IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY items DESC, food_detail) AS INTEGER) AS position,
  food_detail, CAST(items AS BIGINT) AS items
FROM counts
ORDER BY items DESC, food_detail
LIMIT 10
