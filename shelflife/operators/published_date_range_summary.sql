SELECT food_type, CAST(count(*) AS BIGINT) AS items,
  sum(approximate_dollar_value) AS total_value, avg(no_days_untill_expire) AS mean_days
FROM published_items
WHERE date_collected BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY food_type
