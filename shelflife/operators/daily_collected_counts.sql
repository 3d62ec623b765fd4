SELECT date_collected, CAST(count(*) AS BIGINT) AS items,
  sum(approximate_dollar_value) AS total_value
FROM published_items GROUP BY date_collected
