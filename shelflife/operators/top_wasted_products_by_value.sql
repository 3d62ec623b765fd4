WITH totals AS (
  SELECT food_detail, sum(approximate_dollar_value) AS total_value, count(*) AS items
  FROM published_items WHERE food_detail IS NOT NULL GROUP BY 1
  HAVING count(approximate_dollar_value) > 0
)
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, food_detail) AS INTEGER) AS position,
  food_detail, total_value, CAST(items AS BIGINT) AS items
FROM totals
ORDER BY total_value DESC, food_detail
LIMIT 10
