SELECT retailer_type, CAST(count(*) AS BIGINT) AS items,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () * 100 AS pct,
  sum(approximate_dollar_value) AS total_value,
  sum(approximate_dollar_value) / count(approximate_dollar_value) AS avg_value
FROM published_items WHERE retailer_type IS NOT NULL GROUP BY retailer_type
