WITH statuses(status) AS (VALUES ('missing'), ('zero'), ('swapped'), ('ok')),
classified AS (
  SELECT CASE
    WHEN collection_lat IS NULL OR collection_long IS NULL THEN 'missing'
    WHEN collection_lat = 0 OR collection_long = 0 THEN 'zero'
    WHEN sign(collection_lat) = -1 AND sign(collection_long) = 1 THEN 'swapped'
    ELSE 'ok' END AS status
  FROM discarded_items
),
g AS (SELECT status, count(*) AS items FROM classified GROUP BY status),
n AS (SELECT count(*) AS all_items FROM discarded_items)
SELECT s.status, CAST(coalesce(g.items, 0) AS BIGINT) AS items,
  CAST(coalesce(g.items, 0) AS DOUBLE) / n.all_items * 100 AS pct
FROM statuses s LEFT JOIN g USING (status), n
