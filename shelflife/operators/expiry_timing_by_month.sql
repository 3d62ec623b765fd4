WITH g AS (
  SELECT CAST(date_trunc('month', date_collected) AS DATE) AS month, CASE WHEN no_days_untill_expire > 0 THEN 'before' WHEN no_days_untill_expire = 0 THEN 'on' WHEN no_days_untill_expire < 0 THEN 'after' ELSE 'unknown' END AS timing, count(*) AS items,
         sum(no_days_untill_expire) AS days_sum, count(no_days_untill_expire) AS days_n
  FROM published_items
  WHERE date_collected IS NOT NULL
  GROUP BY 1, 2
)
SELECT month, timing, CAST(items AS BIGINT) AS items,
  CAST(items AS DOUBLE) / sum(items) OVER (PARTITION BY month) * 100 AS pct
FROM g
