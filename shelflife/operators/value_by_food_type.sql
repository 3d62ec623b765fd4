SELECT food_type, CAST(count(*) AS BIGINT) AS items,
  CAST(count(approximate_dollar_value) AS BIGINT) AS valued_items,
  sum(approximate_dollar_value) AS total_value,
  sum(approximate_dollar_value) / count(approximate_dollar_value) AS avg_value
FROM published_items WHERE food_type IS NOT NULL GROUP BY food_type
