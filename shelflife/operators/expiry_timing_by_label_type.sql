WITH g AS (
  SELECT label_type AS label_type, CASE WHEN no_days_untill_expire > 0 THEN 'before' WHEN no_days_untill_expire = 0 THEN 'on' WHEN no_days_untill_expire < 0 THEN 'after' ELSE 'unknown' END AS timing, count(*) AS items,
         sum(no_days_untill_expire) AS days_sum, count(no_days_untill_expire) AS days_n
  FROM published_items
  WHERE label_type IS NOT NULL
  GROUP BY 1, 2
)
SELECT label_type, timing, CAST(items AS BIGINT) AS items,
  CAST(items AS DOUBLE) / sum(items) OVER (PARTITION BY label_type) * 100 AS pct,
  sum(days_sum) OVER (PARTITION BY label_type) / sum(days_n) OVER (PARTITION BY label_type) AS mean_days
FROM g
