WITH g AS (
  SELECT food_type AS food_type, CASE WHEN no_days_untill_expire > 0 THEN 'before' WHEN no_days_untill_expire = 0 THEN 'on' WHEN no_days_untill_expire < 0 THEN 'after' ELSE 'unknown' END AS timing, count(*) AS items,
         sum(no_days_untill_expire) AS days_sum, count(no_days_untill_expire) AS days_n
  FROM published_items
  WHERE food_type IS NOT NULL
  GROUP BY 1, 2
)
SELECT food_type, timing, CAST(items AS BIGINT) AS items,
  CAST(items AS DOUBLE) / sum(items) OVER (PARTITION BY food_type) * 100 AS pct
FROM g
