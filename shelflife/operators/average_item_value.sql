SELECT CAST(count(approximate_dollar_value) AS BIGINT) AS valued_items,
  sum(approximate_dollar_value) / count(approximate_dollar_value) AS avg_value
FROM published_items
