SELECT food_type, CAST(count(*) AS BIGINT) AS items,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () * 100 AS pct
FROM published_items WHERE food_type IS NOT NULL GROUP BY food_type
