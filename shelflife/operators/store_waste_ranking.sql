WITH g AS (
  SELECT retailer_detail, count(*) AS items, sum(approximate_dollar_value) AS total_value
  FROM published_items WHERE retailer_detail IS NOT NULL GROUP BY 1
)
SELECT retailer_detail, CAST(items AS BIGINT) AS items,
  CAST(items AS DOUBLE) / sum(items) OVER () * 100 AS pct, total_value,
  CAST(row_number() OVER (ORDER BY items DESC, retailer_detail) AS INTEGER) AS position
FROM g
