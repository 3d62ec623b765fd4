WITH buckets(timing) AS (VALUES ('before'), ('on'), ('after'), ('unknown')),
g AS (SELECT CASE WHEN no_days_untill_expire > 0 THEN 'before' WHEN no_days_untill_expire = 0 THEN 'on' WHEN no_days_untill_expire < 0 THEN 'after' ELSE 'unknown' END AS timing, count(*) AS items FROM published_items GROUP BY 1),
n AS (SELECT count(*) AS all_items FROM published_items)
SELECT b.timing, CAST(coalesce(g.items, 0) AS BIGINT) AS items,
  CAST(coalesce(g.items, 0) AS DOUBLE) / n.all_items * 100 AS pct
FROM buckets b LEFT JOIN g USING (timing), n
