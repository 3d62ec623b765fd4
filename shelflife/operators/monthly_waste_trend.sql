SELECT CAST(date_trunc('month', date_collected) AS DATE) AS month, food_type,
  CAST(count(*) AS BIGINT) AS items, sum(approximate_dollar_value) AS total_value
FROM published_items WHERE date_collected IS NOT NULL GROUP BY 1, 2
